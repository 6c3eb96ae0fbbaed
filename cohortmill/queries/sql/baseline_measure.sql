-- uses: starter_readings
SELECT patient_id, measurement_date AS baseline_date, logmar AS baseline_logmar FROM starter_readings
WHERE day BETWEEN -30 AND 0
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY day DESC, eye) = 1
