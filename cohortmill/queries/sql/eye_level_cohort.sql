-- uses: first_qualifying_event, curate_patients, curate_injections, curate_measurements
WITH doses AS (
    FROM curate_injections WHERE medication IN ('Drug A', 'Drug B') AND eye IN ('OD', 'OS')
), starts AS (
    SELECT patient_id, eye, injection_date AS index_date, medication AS treatment
    FROM doses JOIN first_qualifying_event USING (patient_id) WHERE injection_date >= first_dme_date
    QUALIFY row_number() OVER (PARTITION BY patient_id, eye ORDER BY injection_date, medication) = 1
), exposure AS (
    SELECT patient_id, eye, bool_or(injection_date - index_date BETWEEN -365 AND -1) AS prior_use,
        count(*) FILTER (injection_date - index_date BETWEEN 0 AND 365) AS injection_count_yr1
    FROM starts JOIN doses USING (patient_id, eye) GROUP BY ALL
), readings AS (
    SELECT patient_id, eye, logmar, measurement_date - index_date AS day
    FROM starts JOIN curate_measurements USING (patient_id, eye) WHERE logmar IS NOT NULL
), measured AS (
    SELECT patient_id, eye, first(logmar ORDER BY day DESC) FILTER (day BETWEEN -30 AND 0) AS baseline_logmar,
        first(logmar ORDER BY abs(day - 365), day) FILTER (day BETWEEN 275 AND 455) AS followup_logmar
    FROM readings GROUP BY ALL
)
SELECT patient_id, eye, index_date, treatment, (index_date - birth_date) / 365.25::DOUBLE AS age_at_index,
    baseline_logmar, followup_logmar, baseline_logmar - followup_logmar AS logmar_change,
    (logmar_change >= 0.1)::INT AS improved_12mo, injection_count_yr1
FROM starts JOIN exposure USING (patient_id, eye) JOIN measured USING (patient_id, eye)
JOIN curate_patients USING (patient_id)
WHERE age_at_index >= 18 AND age_at_index < 95 AND sex IS NOT NULL AND NOT prior_use AND logmar_change IS NOT NULL
