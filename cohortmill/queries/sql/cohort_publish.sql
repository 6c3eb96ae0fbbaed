-- uses: new_user_cohort, site_volume_tertile
SELECT c.*, t.site_volume_tertile,
    CASE
        WHEN age_at_index < 55 THEN '<55' WHEN age_at_index < 65 THEN '55-64' WHEN age_at_index < 75 THEN '65-74'
        ELSE '75+'
    END AS age_group
FROM new_user_cohort c JOIN site_volume_tertile t USING (site_id)
