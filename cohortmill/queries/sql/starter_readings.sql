-- Each starter's usable acuities, by day since the index date.
-- uses: index_treatment, curate_measurements
SELECT patient_id, measurement_date, eye, logmar, (measurement_date - index_date)::INT AS day
FROM index_treatment JOIN curate_measurements USING (patient_id)
WHERE logmar IS NOT NULL
