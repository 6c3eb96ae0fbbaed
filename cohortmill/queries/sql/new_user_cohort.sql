-- uses: eligible_starters, exposure_windows, time_to_event
SELECT e.*, injection_count_yr1, days_to_improve, time_to_event_days, event_observed
FROM eligible_starters e JOIN exposure_windows USING (patient_id) JOIN time_to_event USING (patient_id)
WHERE followup_logmar IS NOT NULL
