-- uses: first_qualifying_event, curate_injections
SELECT patient_id, injection_date AS index_date, medication AS treatment
FROM first_qualifying_event JOIN curate_injections USING (patient_id)
WHERE medication IN ('Drug A', 'Drug B') AND injection_date >= first_dme_date
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY injection_date, medication) = 1
