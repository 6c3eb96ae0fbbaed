-- uses: index_treatment, exposure_windows, curate_patients
SELECT patient_id, index_date, treatment, sex, race, site_id, birth_date,
    (index_date - birth_date) / 365.25::DOUBLE AS age_at_index, has_prior_use
FROM index_treatment JOIN exposure_windows USING (patient_id, index_date) JOIN curate_patients USING (patient_id)
