-- The exact counts that the sketched ones approximate.
-- uses: typed_encounters
SELECT site_id, period, count(*) AS n_rows, count(DISTINCT patient_id) AS n_patients
FROM (
    SELECT *, unnest([strftime(encounter_date, '%Y-%m'), 'all']) AS period FROM typed_encounters
    WHERE encounter_date IS NOT NULL AND patient_id <> ''
)
GROUP BY site_id, period
