-- uses: typed_encounters
SELECT * EXCLUDE (row_seq, known) FROM typed_encounters
WHERE known AND encounter_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY row_seq) = 1
