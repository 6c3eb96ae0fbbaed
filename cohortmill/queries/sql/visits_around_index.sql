-- uses: index_treatment, curate_encounters
SELECT patient_id, index_date, count(*) FILTER (day BETWEEN -365 AND -1) AS visits_before,
    count(*) FILTER (day BETWEEN 0 AND 365) AS visits_yr1,
    count(*) FILTER (day BETWEEN 0 AND 365 AND encounter_type = 'inpatient') AS inpatient_yr1,
    min(day) AS first_visit_day, max(day) AS last_visit_day
FROM (
    SELECT *, (encounter_date - index_date)::INT AS day
    FROM index_treatment LEFT JOIN curate_encounters USING (patient_id)
)
GROUP BY ALL
