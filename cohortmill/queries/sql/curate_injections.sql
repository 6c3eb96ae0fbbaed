-- uses: raw_rows
WITH typed AS (
    SELECT row_seq, r.patient_id,
        regexp_replace(coalesce(i.medication, ''), '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g') AS medication,
        parsed_date AS injection_date, coalesce(i.eye, '') AS eye, r.site_id, coalesce(i.lot_number, '') AS lot_number
    FROM raw_rows r JOIN injections i USING (row_seq)
    WHERE table_name = 'injections' AND known AND parsed_date IS NOT NULL
)
SELECT * EXCLUDE (row_seq) FROM typed
QUALIFY row_number() OVER (PARTITION BY patient_id, medication, injection_date, eye ORDER BY row_seq) = 1
