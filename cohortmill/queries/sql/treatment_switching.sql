-- uses: new_user_cohort, starter_injections
SELECT patient_id, treatment,
    count(*) FILTER (day BETWEEN 1 AND 365 AND medication = treatment) AS n_same_drug,
    count(*) FILTER (day BETWEEN 1 AND 365 AND medication <> treatment) AS n_other_drug,
    n_other_drug > 0 AS switched,
    min(day) FILTER (day BETWEEN 1 AND 365 AND medication <> treatment) AS days_to_switch
FROM new_user_cohort JOIN starter_injections USING (patient_id, treatment)
GROUP BY patient_id, treatment
