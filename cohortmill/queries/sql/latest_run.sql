-- uses: run_audit
WITH timed AS (
    SELECT a.*, max(written_at) OVER (PARTITION BY study_id, study_version, a.run_id) AS run_time
    FROM run_audit a JOIN run_manifests USING (manifest_id)
    WHERE study_id IS NOT NULL AND study_version IS NOT NULL
)
SELECT study_id, study_version, count(DISTINCT run_id) AS n_runs,
    count(*) FILTER (stage = 'validate' AND status = 'FAIL') AS n_gate_failures,
    last(run_id ORDER BY run_time, run_id) AS latest_run_id,
    last(run_id ORDER BY run_time, run_id) FILTER (stage = 'analyze') AS result_run_id,
    last(n_rows ORDER BY run_time, run_id) FILTER (stage = 'analyze') AS cohort_n,
    last(adjusted_or ORDER BY run_time, run_id) FILTER (stage = 'analyze') AS adjusted_or,
    last(cox_hr ORDER BY run_time, run_id) FILTER (stage = 'analyze') AS cox_hr
FROM timed GROUP BY study_id, study_version
