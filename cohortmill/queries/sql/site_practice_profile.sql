-- uses: curate_encounters
WITH per_patient AS (
    SELECT site_id, count(*) AS n, count(*) FILTER (encounter_type = 'inpatient') AS inpatient
    FROM curate_encounters GROUP BY site_id, patient_id
), volume AS (
    SELECT site_id, sum(n)::BIGINT AS n_encounters, count(*) AS n_patients, sum(inpatient)::BIGINT AS n_inpatient,
        max(n) AS max_per_patient
    FROM per_patient GROUP BY site_id
), gaps AS (
    SELECT site_id,
        encounter_date - lag(encounter_date) OVER (PARTITION BY site_id, patient_id ORDER BY encounter_date) AS gap
    FROM (SELECT DISTINCT site_id, patient_id, encounter_date FROM curate_encounters)
)
SELECT volume.*, count(gap) AS n_gaps, avg(gap) AS mean_gap_days, median(gap::DOUBLE) AS median_gap_days
FROM volume JOIN gaps USING (site_id) GROUP BY ALL
