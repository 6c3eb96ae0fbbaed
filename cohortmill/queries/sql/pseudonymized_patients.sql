-- uses: curate_patients, curate_encounters, curate_diagnoses, curate_injections, curate_measurements, new_user_cohort
-- The cohort is taken from the unshifted tables, which gives the same unless a date lies in the calendar's first year.
WITH events AS (
    SELECT patient_id, count(*) AS n_events, max(day) AS last_day FROM (
        SELECT patient_id, encounter_date AS day FROM curate_encounters
        UNION ALL SELECT patient_id, diagnosis_date FROM curate_diagnoses
        UNION ALL SELECT patient_id, injection_date FROM curate_injections
        UNION ALL SELECT patient_id, measurement_date FROM curate_measurements
    ) GROUP BY patient_id
), people AS (
    SELECT *, (1 + ('0x' || sha256('demo|shift|' || patient_id)[:8])::BIGINT % 365)::INT AS shift FROM curate_patients
)
SELECT sha256('demo|id|' || patient_id) AS pseudonym, people.site_id, birth_date - shift AS birth_date,
    coalesce(n_events, 0) AS n_events, last_day - shift AS last_event_date, index_date - shift AS index_date,
    treatment, age_at_index, logmar_change
FROM people LEFT JOIN events USING (patient_id) LEFT JOIN new_user_cohort USING (patient_id)
