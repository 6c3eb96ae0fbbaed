-- Rebuilds the cohort in full for every combination.
-- uses: cohort_base, starter_injections, starter_readings
WITH grid AS (
    SELECT unnest([5, 15]) AS gain_letters, * FROM (
        SELECT unnest([60, 90]) AS tolerance_days, * FROM (
            SELECT unnest([14, 30]) AS baseline_days, * FROM (SELECT unnest([180, 365]) AS washout_days)))
), measured AS (
    SELECT grid.*, patient_id,
        first(logmar ORDER BY day DESC, eye) FILTER (day <= 0)
            - first(logmar ORDER BY abs(day - 365), day, eye) FILTER (day > 0) AS gain
    FROM grid JOIN starter_readings ON day BETWEEN -baseline_days AND 0 OR abs(day - 365) <= tolerance_days
    GROUP BY ALL
), members AS (
    SELECT m.*, treatment, gain >= 0.02 * gain_letters AS improved
    FROM measured m JOIN cohort_base USING (patient_id)
    WHERE gain IS NOT NULL AND age_at_index >= 18 AND age_at_index < 95 AND sex IS NOT NULL AND NOT EXISTS (
        FROM starter_injections i WHERE i.patient_id = m.patient_id AND i.day BETWEEN -m.washout_days AND -1)
)
SELECT washout_days, baseline_days, tolerance_days, gain_letters,
    count(*) FILTER (treatment = 'Drug A') AS n_a, count(*) FILTER (treatment = 'Drug B') AS n_b,
    count(*) FILTER (treatment = 'Drug A' AND improved) AS improved_a,
    count(*) FILTER (treatment = 'Drug B' AND improved) AS improved_b,
    nullif(improved_a * (n_b - improved_b), 0) / nullif(improved_b * (n_a - improved_a), 0) AS crude_or
FROM grid LEFT JOIN members USING (washout_days, baseline_days, tolerance_days, gain_letters)
GROUP BY washout_days, baseline_days, tolerance_days, gain_letters
