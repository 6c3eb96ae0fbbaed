-- uses: raw_rows, snellen_to_logmar
SELECT r.patient_id, parsed_date AS measurement_date, coalesce(v.eye, '') AS eye, s.va_snellen,
    CASE WHEN s.logmar BETWEEN -0.3 AND 3.0 THEN s.logmar END AS logmar, r.site_id
FROM raw_rows r JOIN visual_acuity v USING (row_seq) JOIN snellen_to_logmar s USING (row_seq)
WHERE table_name = 'visual_acuity' AND known AND parsed_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.patient_id, parsed_date, coalesce(v.eye, '') ORDER BY row_seq) = 1
