-- The attrition ladder, without its descriptions in words.
-- uses: curate_patients, first_qualifying_event, curate_injections, new_user_cohort
WITH steps (step_no, n) AS (
    SELECT 1, count(*) FROM curate_patients
    UNION ALL SELECT 2, count(*) FROM first_qualifying_event
    UNION ALL SELECT 3, count(*) FROM first_qualifying_event
        WHERE patient_id IN (SELECT patient_id FROM curate_injections WHERE medication IN ('Drug A', 'Drug B'))
    UNION ALL SELECT 4, count(*) FROM new_user_cohort
)
SELECT step_no, n, lag(n) OVER ladder - n AS excluded,
    round_even(1000 * n / nullif(lag(n) OVER ladder, 0), 0) / 10 AS pct_retained
FROM steps WINDOW ladder AS (ORDER BY step_no)
