-- uses: new_user_cohort
SELECT treatment, days, count(*) FILTER (time_to_event_days >= days) AS n_at_risk,
    count(*) FILTER (time_to_event_days < days AND event_observed = 1) AS n_events_before,
    count(*) FILTER (time_to_event_days < days AND event_observed = 0) AS n_censored_before
FROM (SELECT *, unnest([0, 100, 200, 300, 400]) AS days FROM new_user_cohort WHERE time_to_event_days > 0)
GROUP BY treatment, days
