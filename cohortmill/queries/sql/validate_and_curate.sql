-- uses: graded_findings, quality_gate, curate_extract
SELECT c.table_name, rows_in, count(*) FILTER (status = 'WARN') AS n_warn, count(*) FILTER (status = 'FAIL') AS n_fail,
    gate, gate <> 'FAIL' AS curated, CASE WHEN gate <> 'FAIL' THEN c.rows_out END AS rows_out
FROM (SELECT *, (SELECT gate FROM quality_gate) AS gate FROM curate_extract) c
JOIN graded_findings f ON split_part(f.table_name, '.', 1) = c.table_name
GROUP BY c.table_name, rows_in, c.rows_out, gate
