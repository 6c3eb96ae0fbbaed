-- uses: curate_patients, first_qualifying_event, cohort_base, baseline_measure, followup_measure
SELECT patient_id, p.site_id,
    CASE
        WHEN first_dme_date IS NULL THEN 'no_diagnosis'
        WHEN index_date IS NULL THEN 'no_index'
        WHEN p.birth_date IS NULL THEN 'unknown_birth_date'
        WHEN age_at_index < 18 OR age_at_index >= 95 THEN 'age'
        WHEN p.sex IS NULL THEN 'unknown_sex'
        WHEN has_prior_use = 1 THEN 'prior_use'
        WHEN baseline_date IS NULL THEN 'no_baseline'
        WHEN followup_date IS NULL THEN 'no_followup'
        ELSE 'included'
    END AS reason
FROM curate_patients p
LEFT JOIN first_qualifying_event USING (patient_id) LEFT JOIN cohort_base USING (patient_id)
LEFT JOIN baseline_measure USING (patient_id) LEFT JOIN followup_measure USING (patient_id)
