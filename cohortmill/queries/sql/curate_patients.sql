-- uses: raw_rows, standardize_sex
SELECT r.patient_id, r.parsed_date AS birth_date, s.sex, coalesce(p.race, '') AS race, r.site_id
FROM raw_rows r JOIN patients p USING (row_seq) JOIN standardize_sex s USING (row_seq)
WHERE table_name = 'patients'
QUALIFY row_number() OVER (PARTITION BY r.patient_id ORDER BY row_seq) = 1
