-- uses: baseline_measure, starter_readings
SELECT patient_id, min(day) FILTER (baseline_logmar - logmar >= 0.1) AS days_to_improve, max(day) AS days_last_obs,
    coalesce(days_to_improve, days_last_obs) AS time_to_event_days, (days_to_improve IS NOT NULL)::INT AS event_observed
FROM baseline_measure JOIN starter_readings USING (patient_id)
WHERE day BETWEEN 1 AND 455
GROUP BY patient_id
