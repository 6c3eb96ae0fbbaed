-- uses: eligible_starters
WITH scenarios (scenario, assumed_a, assumed_b) AS (
    VALUES ('complete_case', NULL, NULL), ('none_improved', 0, 0), ('all_improved', 1, 1),
        ('favours_a', 1, 0), ('favours_b', 0, 1)
)
SELECT scenario, count(*) FILTER (treatment = 'Drug A') AS n_a, count(*) FILTER (treatment = 'Drug B') AS n_b,
    avg(coalesce(improved_12mo, assumed_a)) FILTER (treatment = 'Drug A') AS risk_a,
    avg(coalesce(improved_12mo, assumed_b)) FILTER (treatment = 'Drug B') AS risk_b,
    risk_a - risk_b AS risk_difference
FROM scenarios LEFT JOIN eligible_starters ON improved_12mo IS NOT NULL OR assumed_a IS NOT NULL
GROUP BY scenario
