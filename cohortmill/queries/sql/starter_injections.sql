-- Each starter's study injections, by day since the index date.
-- uses: index_treatment, curate_injections
SELECT patient_id, index_date, treatment, medication, (injection_date - index_date)::INT AS day
FROM index_treatment JOIN curate_injections USING (patient_id)
WHERE medication IN ('Drug A', 'Drug B')
