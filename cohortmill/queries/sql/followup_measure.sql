-- uses: starter_readings
SELECT patient_id, measurement_date AS followup_date, logmar AS followup_logmar FROM starter_readings
WHERE day BETWEEN 275 AND 455
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY abs(day - 365), day, eye) = 1
