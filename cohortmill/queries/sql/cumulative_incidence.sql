-- uses: kaplan_meier
WITH banded AS (
    SELECT *, 1.959964 * sqrt(
        sum(n_events / nullif(n_at_risk * (n_at_risk - n_events), 0)) OVER (PARTITION BY treatment ORDER BY days)
    ) AS h
    FROM kaplan_meier
)
SELECT treatment, days, 1 - survival AS incidence,
    CASE WHEN survival > 0 THEN greatest(0, 1 - survival * exp(h)) END AS ci_low,
    CASE WHEN survival > 0 THEN 1 - survival * exp(-h) END AS ci_high
FROM banded
