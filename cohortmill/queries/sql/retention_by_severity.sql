-- uses: eligible_starters
SELECT baseline_quartile, treatment, count(*) AS n_eligible, count(followup_logmar) AS n_retained,
    100 * n_retained / n_eligible AS retained_pct
FROM (
    SELECT *, (1 + 4 * (rank() OVER (ORDER BY baseline_logmar) - 1) // count(*) OVER ())::INT AS baseline_quartile
    FROM eligible_starters
)
GROUP BY baseline_quartile, treatment
