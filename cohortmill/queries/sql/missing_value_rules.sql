-- uses: row_rule_findings
SELECT * FROM row_rule_findings WHERE rule IN ('missing_patient_id', 'missing_birth_date', 'missing_sex')
