WITH sent (table_name, n_rows, names, required) AS (
    SELECT 'patients', count(*), (SELECT list(column_name) FROM (DESCRIBE patients)),
        ['patient_id', 'birth_date', 'sex', 'race', 'site_id'] FROM patients
    UNION ALL SELECT 'encounters', count(*), (SELECT list(column_name) FROM (DESCRIBE encounters)),
        ['encounter_id', 'patient_id', 'encounter_date', 'encounter_type', 'site_id'] FROM encounters
    UNION ALL SELECT 'diagnoses', count(*), (SELECT list(column_name) FROM (DESCRIBE diagnoses)),
        ['patient_id', 'diagnosis_code', 'diagnosis_date', 'site_id'] FROM diagnoses
    UNION ALL SELECT 'injections', count(*), (SELECT list(column_name) FROM (DESCRIBE injections)),
        ['patient_id', 'medication', 'injection_date', 'eye', 'site_id'] FROM injections
    UNION ALL SELECT 'visual_acuity', count(*), (SELECT list(column_name) FROM (DESCRIBE visual_acuity)),
        ['patient_id', 'va_snellen', 'measurement_date', 'eye', 'site_id'] FROM visual_acuity
), checked AS (
    SELECT table_name, n_rows, list_sort([c FOR c IN names IF c <> 'row_seq']) AS column_names,
        sha256(list_aggregate(column_names, 'string_agg', '|'))[:12] AS schema_fingerprint,
        list_sort([c FOR c IN required IF NOT list_contains(names, c)]) AS missing_columns,
        [c FOR c IN column_names IF NOT list_contains(required, c)] AS unexpected_columns,
        CASE WHEN missing_columns <> [] THEN 'FAIL' WHEN unexpected_columns <> [] THEN 'WARN' ELSE 'PASS' END AS status
    FROM sent
)
SELECT *, CASE WHEN bool_or(status = 'FAIL') OVER () THEN 'FAIL' ELSE 'PASS' END AS overall_status FROM checked
