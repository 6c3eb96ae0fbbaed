-- uses: new_user_cohort
WITH ranked AS (
    SELECT site_id, count(*) AS n_patients, (row_number() OVER (ORDER BY count(*), site_id) - 1)::INT AS site_rank,
        count(*) OVER () AS n_sites
    FROM new_user_cohort GROUP BY site_id
)
SELECT site_id, n_patients, site_rank,
    CASE WHEN site_rank < n_sites // 3 THEN 'low' WHEN site_rank < 2 * n_sites // 3 THEN 'mid' ELSE 'high' END
        AS site_volume_tertile
FROM ranked
