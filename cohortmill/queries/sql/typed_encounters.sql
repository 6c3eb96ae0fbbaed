-- Every raw encounter with a parsed date and no null text.
-- uses: raw_rows
SELECT row_seq, coalesce(e.encounter_id, '') AS encounter_id, r.patient_id, parsed_date AS encounter_date,
    coalesce(e.encounter_type, '') AS encounter_type, r.site_id, known
FROM raw_rows r JOIN encounters e USING (row_seq)
WHERE table_name = 'encounters'
