SELECT row_seq, raw_code,
    CASE
        WHEN bare IN ('', 'NAN', 'NONE') THEN NULL
        WHEN length(bare) > 3 THEN bare[:3] || '.' || bare[4:]
        ELSE bare
    END AS diagnosis_code
FROM (
    SELECT row_seq, coalesce(diagnosis_code, '') AS raw_code,
        regexp_replace(upper(raw_code), '[^A-Z0-9]', '', 'g') AS bare
    FROM diagnoses
)
