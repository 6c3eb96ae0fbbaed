-- uses: run_audit
WITH runs AS (
    SELECT a.run_id, a.study_id, written_at, manifest_json::JSON ->> '$.pins.code_git_sha' AS code, a.config_sha256,
        i.fingerprints, i.n_rows AS volume, a.n_rows, a.crude_or, a.adjusted_or, a.iptw_or, a.cox_hr
    FROM run_audit a JOIN run_manifests USING (manifest_id)
    LEFT JOIN run_audit i ON i.run_id = a.run_id AND i.stage = 'ingest'
    WHERE a.stage = 'analyze' AND a.study_id IS NOT NULL
), ordered AS (
    SELECT *, lag(run_id) OVER (PARTITION BY study_id ORDER BY written_at, run_id) AS previous_run_id FROM runs
)
SELECT r.run_id, r.study_id, r.previous_run_id, r.code <> p.code AS code_changed,
    r.config_sha256 <> p.config_sha256 AS config_changed, r.fingerprints <> p.fingerprints AS schema_changed,
    r.volume <> p.volume AS volume_changed,
    (abs(r.crude_or - p.crude_or) > 1e-6)::INT + (abs(r.adjusted_or - p.adjusted_or) > 1e-6)::INT
        + (abs(r.iptw_or - p.iptw_or) > 1e-6)::INT + (abs(r.cox_hr - p.cox_hr) > 1e-6)::INT > 0 AS estimates_changed,
    r.n_rows - p.n_rows AS cohort_n_change, r.adjusted_or - p.adjusted_or AS adjusted_or_change,
    CASE WHEN p.run_id IS NOT NULL THEN
        (estimates_changed AND NOT (code_changed OR config_changed OR schema_changed OR volume_changed)) IS TRUE
    END AS unexplained
FROM ordered r LEFT JOIN runs p ON p.run_id = r.previous_run_id
