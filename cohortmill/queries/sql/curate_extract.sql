-- uses: raw_rows, snellen_to_logmar, quarantine_orphans
-- uses: curate_patients, curate_encounters, curate_diagnoses, curate_injections, curate_measurements
WITH kept AS (
    SELECT 'patients' AS table_name, count(*) AS rows_out, count(DISTINCT site_id) AS n_sites FROM curate_patients
    UNION ALL SELECT 'encounters', count(*), count(DISTINCT site_id) FROM curate_encounters
    UNION ALL SELECT 'diagnoses', count(*), count(DISTINCT site_id) FROM curate_diagnoses
    UNION ALL SELECT 'injections', count(*), count(DISTINCT site_id) FROM curate_injections
    UNION ALL SELECT 'visual_acuity', count(*), count(DISTINCT site_id) FROM curate_measurements
), nulled AS (
    SELECT count(*) FROM raw_rows JOIN snellen_to_logmar USING (row_seq)
    WHERE table_name = 'visual_acuity' AND known AND logmar NOT BETWEEN -0.3 AND 3.0
)
SELECT table_name, count(row_seq) AS rows_in, rows_out, rows_in - rows_out AS rows_dropped, n_sites,
    CASE WHEN table_name = 'encounters' THEN (SELECT count(*) FROM quarantine_orphans) END AS quarantined_orphans,
    CASE WHEN table_name = 'visual_acuity' THEN (FROM nulled) END AS nulled_implausible
FROM kept LEFT JOIN raw_rows USING (table_name)
GROUP BY table_name, rows_out, n_sites
