-- uses: row_rule_findings
SELECT * FROM row_rule_findings WHERE rule IN ('va_out_of_range', 'followup_beyond_data_cutoff', 'implausible_age')
