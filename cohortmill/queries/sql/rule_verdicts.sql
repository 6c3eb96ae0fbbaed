-- One row for every rule and raw row that it tests, with the rule's tier and thresholds.
-- uses: raw_rows, standardize_icd10, snellen_to_logmar, curate_patients
WITH record_keys AS (
    SELECT 'patients' AS table_name, row_seq, [patient_id] AS parts FROM patients
    UNION ALL SELECT 'encounters', row_seq, [encounter_id] FROM encounters
    UNION ALL SELECT 'injections', row_seq, [patient_id, medication, injection_date, eye] FROM injections
    UNION ALL SELECT 'visual_acuity', row_seq, [patient_id, measurement_date, eye] FROM visual_acuity
), dated AS (
    SELECT *, table_name || '.' || CASE table_name
        WHEN 'patients' THEN 'birth_date' WHEN 'encounters' THEN 'encounter_date' WHEN 'diagnoses' THEN 'diagnosis_date'
        WHEN 'injections' THEN 'injection_date' ELSE 'measurement_date' END AS label
    FROM raw_rows
), first_diagnosis AS (
    SELECT patient_id, min(parsed_date) AS diagnosed FROM raw_rows JOIN standardize_icd10 USING (row_seq)
    WHERE table_name = 'diagnoses'
        AND diagnosis_code IN ('E11.311', 'E11.321', 'E11.331', 'E11.341', 'E11.351', 'H35.81')
    GROUP BY patient_id
), verdicts (rule, table_name, site_id, row_seq, example, flagged) AS (
    SELECT 'missing_patient_id', table_name, site_id, row_seq, NULL, regexp_full_match(patient_id, '[\t-\r\x85\p{Z}]*')
    FROM raw_rows
    UNION ALL
    SELECT 'missing_birth_date', table_name, site_id, row_seq, patient_id, parsed_date IS NULL
    FROM raw_rows WHERE table_name = 'patients'
    UNION ALL
    SELECT 'missing_sex', 'patients', coalesce(site_id, ''), row_seq, coalesce(sex, ''),
        NOT regexp_full_match(coalesce(sex, ''), '[\t-\r\x85\p{Z}]*[MFmf][\t-\r\x85\p{Z}]*')
    FROM patients
    UNION ALL
    SELECT 'duplicate_records', table_name, site_id, row_seq, coalesce(parts[1], ''),
        row_number() OVER (PARTITION BY table_name, [coalesce(part, '') FOR part IN parts] ORDER BY row_seq) > 1
    FROM raw_rows JOIN record_keys USING (table_name, row_seq)
    UNION ALL
    SELECT 'orphan_encounters', table_name, site_id, row_seq, patient_id, NOT known
    FROM raw_rows WHERE table_name <> 'patients'
    UNION ALL
    SELECT 'unparseable_dates', label, site_id, row_seq, raw_value,
        parsed_date IS NULL AND NOT regexp_full_match(raw_value, '[\t-\r\x85\p{Z}]*')
    FROM dated
    UNION ALL
    SELECT 'treatment_before_diagnosis', table_name, site_id, row_seq, patient_id, parsed_date < diagnosed
    FROM raw_rows LEFT JOIN first_diagnosis USING (patient_id) WHERE table_name = 'injections'
    UNION ALL
    SELECT 'diagnosis_before_birth', table_name, r.site_id, row_seq, patient_id, parsed_date < birth_date
    FROM raw_rows r LEFT JOIN curate_patients USING (patient_id) WHERE table_name = 'diagnoses'
    UNION ALL
    SELECT 'va_out_of_range', table_name, site_id, row_seq, va_snellen,
        logmar IS NULL OR logmar NOT BETWEEN -0.3 AND 3.0
    FROM raw_rows JOIN snellen_to_logmar USING (row_seq) WHERE table_name = 'visual_acuity'
    UNION ALL
    SELECT 'followup_beyond_data_cutoff', label, site_id, row_seq, raw_value, parsed_date > DATE '2025-12-31'
    FROM dated WHERE table_name IN ('encounters', 'injections', 'visual_acuity')
    UNION ALL
    SELECT 'implausible_age', table_name, site_id, row_seq, patient_id,
        (DATE '2025-12-31' - parsed_date) / 365.25 NOT BETWEEN 0 AND 120
    FROM raw_rows WHERE table_name = 'patients'
), levels (rule, tier, warn, fail) AS (
    VALUES ('missing_patient_id', 'structural', 0, 0.001), ('missing_birth_date', 'structural', 0.01, 0.05),
        ('missing_sex', 'structural', 0.01, 0.05), ('duplicate_records', 'structural', 0.005, 0.03),
        ('orphan_encounters', 'structural', 0.001, 0.01), ('unparseable_dates', 'structural', 0.001, 0.01),
        ('treatment_before_diagnosis', 'clinical', 0.01, 0.05), ('diagnosis_before_birth', 'clinical', 0, 0.001),
        ('va_out_of_range', 'clinical', 0.005, 0.02), ('followup_beyond_data_cutoff', 'clinical', 0, 0.001),
        ('implausible_age', 'clinical', 0, 0.001)
)
SELECT verdicts.*, tier, warn::DOUBLE AS threshold_warn, fail::DOUBLE AS threshold_fail
FROM verdicts JOIN levels USING (rule)
