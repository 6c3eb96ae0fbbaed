-- uses: cohort_publish
WITH labels AS (
    UNPIVOT cohort_publish ON sex, race, site_volume_tertile INTO NAME characteristic VALUE level
), cells AS (
    SELECT treatment, characteristic, found.level, (labels.level = found.level)::DOUBLE AS x
    FROM labels JOIN (SELECT DISTINCT characteristic, level FROM labels) found USING (characteristic)
    UNION ALL
    SELECT treatment, unnest(['age_at_index', 'baseline_logmar', 'injection_count_yr1', 'improved_12mo']), '',
        unnest([age_at_index, baseline_logmar, injection_count_yr1, improved_12mo])
    FROM cohort_publish
), arms AS (
    SELECT characteristic, level, if(treatment = 'Drug A', x, NULL) AS a, if(treatment = 'Drug B', x, NULL) AS b
    FROM cells
)
SELECT characteristic, level, count(a) AS n_a, count(b) AS n_b, avg(a) AS mean_a, avg(b) AS mean_b,
    stddev_samp(a) AS sd_a, stddev_samp(b) AS sd_b,
    if(var_pop(a) + var_pop(b) = 0, 0, abs(avg(a) - avg(b)) / sqrt((var_pop(a) + var_pop(b)) / 2)) AS smd
FROM arms GROUP BY characteristic, level
