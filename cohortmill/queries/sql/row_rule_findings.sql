-- The graded findings of all row rules, for tables that have rows.
-- uses: rule_verdicts
WITH counted AS (
    SELECT rule, tier, table_name, threshold_warn, threshold_fail,
        count(*) FILTER (flagged) AS n_flagged, count(*) AS n_total,
        coalesce((list(example ORDER BY row_seq) FILTER (flagged AND example IS NOT NULL))[:5], []) AS examples
    FROM rule_verdicts GROUP BY ALL
)
SELECT rule, tier, table_name,
    CASE
        WHEN n_flagged / n_total > threshold_fail THEN 'FAIL'
        WHEN n_flagged / n_total > threshold_warn THEN 'WARN'
        ELSE 'PASS'
    END AS status,
    n_flagged, n_total, round_even(n_flagged * 1000000 / n_total, 0) / 1000000 AS rate,
    threshold_warn, threshold_fail, examples
FROM counted
