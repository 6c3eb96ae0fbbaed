-- uses: starter_injections
SELECT patient_id, index_date, bool_or(day BETWEEN -365 AND -1)::INT AS has_prior_use,
    count(*) FILTER (day BETWEEN 0 AND 365) AS injection_count_yr1
FROM starter_injections GROUP BY ALL
