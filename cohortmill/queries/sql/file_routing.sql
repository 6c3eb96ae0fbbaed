SELECT file_id, object_key,
    [
        part FOR part IN string_split(object_key, '/')
        IF part IN ('patients', 'encounters', 'diagnoses', 'injections', 'visual_acuity')
    ][1] AS table_name,
    CASE WHEN table_name IS NULL THEN 'recognised_table' WHEN object_key NOT ILIKE '%.csv' THEN 'file_extension' END
        AS failed_check,
    CASE WHEN failed_check IS NULL THEN 'PASS' ELSE 'FAIL' END AS status
FROM landed_files
