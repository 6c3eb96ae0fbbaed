-- uses: rule_verdicts
SELECT site_id, rule, table_name, count(*) FILTER (flagged) AS n_flagged, count(*) AS n_total,
    n_flagged / n_total AS rate,
    CASE WHEN rate > threshold_fail THEN 'FAIL' WHEN rate > threshold_warn THEN 'WARN' ELSE 'PASS' END AS status
FROM rule_verdicts GROUP BY site_id, rule, table_name, threshold_warn, threshold_fail
