-- uses: curate_diagnoses
SELECT patient_id, min(diagnosis_date) AS first_dme_date FROM curate_diagnoses
WHERE diagnosis_code IN ('E11.311', 'E11.321', 'E11.331', 'E11.341', 'E11.351', 'H35.81')
GROUP BY patient_id
