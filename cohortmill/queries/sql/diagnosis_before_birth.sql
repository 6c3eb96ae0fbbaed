-- uses: row_rule_findings
SELECT * FROM row_rule_findings WHERE rule = 'diagnosis_before_birth'
