-- uses: graded_findings
SELECT count(*) AS n_rules_evaluated, count(*) FILTER (status = 'PASS') AS n_pass,
    count(*) FILTER (status = 'WARN') AS n_warn, count(*) FILTER (status = 'FAIL') AS n_fail,
    CASE WHEN n_fail > 0 THEN 'FAIL' WHEN n_warn > 0 THEN 'WARN' ELSE 'PASS' END AS gate,
    coalesce(list_sort(list(DISTINCT rule) FILTER (status = 'FAIL')), []) AS failing_rules,
    coalesce(list_sort(list(DISTINCT rule) FILTER (status = 'WARN')), []) AS warning_rules
FROM graded_findings
