-- uses: cohort_publish
WITH labels AS (
    SELECT patient_id, unnest(['sex', 'race', 'site_volume_tertile']) AS covariate,
        unnest([sex, race, c.site_volume_tertile]) AS label
    FROM cohort_publish c
), levels AS (
    SELECT covariate, label AS level FROM labels GROUP BY covariate, label
    QUALIFY row_number() OVER (PARTITION BY covariate ORDER BY label) > 1
)
SELECT patient_id, unnest(['exposed', 'age_at_index', 'baseline_logmar']) AS term,
    unnest([(treatment <> 'Drug B')::DOUBLE, age_at_index, baseline_logmar]) AS term_value
FROM cohort_publish
UNION ALL
SELECT patient_id, covariate || '=' || level, (label = level)::DOUBLE FROM labels JOIN levels USING (covariate)
