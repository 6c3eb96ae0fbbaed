WITH cells AS (
    SELECT 'patients' AS table_name, row_seq, coalesce(birth_date, '') AS raw_value FROM patients
    UNION ALL SELECT 'encounters', row_seq, coalesce(encounter_date, '') FROM encounters
    UNION ALL SELECT 'diagnoses', row_seq, coalesce(diagnosis_date, '') FROM diagnoses
    UNION ALL SELECT 'injections', row_seq, coalesce(injection_date, '') FROM injections
    UNION ALL SELECT 'visual_acuity', row_seq, coalesce(measurement_date, '') FROM visual_acuity
), trimmed AS (
    SELECT *, regexp_replace(raw_value, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g') AS t FROM cells
)
SELECT table_name, row_seq, raw_value,
    CASE WHEN NOT contains(t, '0000') THEN coalesce(
        CASE WHEN regexp_full_match(t, '\d{4}-\d\d?-\d\d?') THEN try_strptime(t, '%Y-%m-%d') END,
        CASE WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{4}') THEN try_strptime(t, '%m/%d/%Y') END,
        CASE WHEN regexp_full_match(t, '\d\d?-[A-Za-z]{3}-\d{4}') THEN try_strptime(t, '%d-%b-%Y') END,
        CASE WHEN regexp_full_match(t, '\d{4}/\d\d?/\d\d?') THEN try_strptime(t, '%Y/%m/%d') END,
        CASE WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{4}') THEN try_strptime(t, '%d/%m/%Y') END
    )::DATE END AS parsed_date
FROM trimmed
