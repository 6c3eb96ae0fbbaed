-- Those who meet every criterion of the cohort, whether or not they have a follow-up measurement.
-- uses: cohort_base, baseline_measure, followup_measure
SELECT patient_id, site_id, index_date, treatment, age_at_index, sex, race, has_prior_use, baseline_logmar,
    followup_logmar, baseline_logmar - followup_logmar AS logmar_change, (logmar_change >= 0.1)::INT AS improved_12mo
FROM cohort_base JOIN baseline_measure USING (patient_id) LEFT JOIN followup_measure USING (patient_id)
WHERE age_at_index >= 18 AND age_at_index < 95 AND sex IS NOT NULL AND has_prior_use = 0
