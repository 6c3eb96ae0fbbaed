WITH documents AS (
    SELECT *, CASE WHEN json_valid(manifest_json) THEN manifest_json::JSON END AS doc FROM run_manifests
), entries AS (
    SELECT *, unnest(json_extract(doc, '$.stages[*]')) AS entry,
        generate_subscripts(json_extract(doc, '$.stages[*]'), 1) AS entry_no
    FROM documents
)
SELECT run_id, entry ->> 'stage' AS stage, manifest_id,
    doc ->> '$.study.id' AS study_id, doc ->> '$.study.version' AS study_version,
    doc ->> '$.pins.config_sha256' AS config_sha256,
    CASE stage WHEN 'ingest' THEN entry ->> 'status' WHEN 'validate' THEN entry ->> 'gate' END AS status,
    CASE
        WHEN stage = 'ingest' THEN list_sum(json_extract(entry, '$.tables.*')::BIGINT[])
        WHEN stage = 'transform' THEN list_sum(json_extract(entry, '$.row_counts.*.out')::BIGINT[])
        WHEN stage IN ('cohort', 'analyze') THEN (entry ->> 'n')::BIGINT
    END::BIGINT AS n_rows,
    list_sort([
        pair.key || '=' || pair.value FOR pair IN map_entries(json_extract(entry, 'fingerprints')::MAP(TEXT, TEXT))
    ]) AS fingerprints,
    (entry ->> 'crude_or')::DOUBLE AS crude_or, (entry ->> 'adjusted_or')::DOUBLE AS adjusted_or,
    (entry ->> 'iptw_or')::DOUBLE AS iptw_or, (entry ->> 'cox_hr')::DOUBLE AS cox_hr
FROM entries WHERE stage <> ''
QUALIFY row_number() OVER (PARTITION BY run_id, stage ORDER BY written_at DESC, manifest_id DESC, entry_no DESC) = 1
