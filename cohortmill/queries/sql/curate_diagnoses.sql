-- uses: raw_rows, standardize_icd10
SELECT patient_id, diagnosis_code, parsed_date AS diagnosis_date, site_id
FROM raw_rows JOIN standardize_icd10 USING (row_seq)
WHERE table_name = 'diagnoses' AND known AND parsed_date IS NOT NULL AND diagnosis_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patient_id, diagnosis_code, parsed_date ORDER BY row_seq) = 1
