-- The whole quality report, without its explanations in words.
-- uses: row_rule_findings, raw_landing
SELECT * FROM row_rule_findings
UNION ALL
SELECT 'schema_drift', 'structural', table_name, status, len(missing_columns) + len(unexpected_columns),
    len(column_names) + len(missing_columns) - len(unexpected_columns), 0, NULL, NULL, []
FROM raw_landing
