"""DuckDB reference queries for the experiment tracking reports."""

from modelkeel.plans.shared_sql import CURRENT_METRICS

_RUNS_WITH_EXPERIMENTS = "(FROM runs JOIN experiments USING (experiment_id))"


def _latest_metric_sql(key: str) -> str:
    return f"(SELECT run_id, metric_value AS {key} FROM {CURRENT_METRICS} WHERE metric_key = '{key}')"


REQUESTED_RUNS = """
WITH wanted AS (
    SELECT execution_id, experiment_id, min(requested_at) AS requested_at
    FROM run_requests JOIN experiments USING (experiment_name) GROUP BY ALL
)
SELECT execution_id, experiment_id, run_id IS NULL AS is_new,
       coalesce(run_id, md5(concat_ws('/', 'requested run', execution_id, experiment_id))) AS run_id,
       coalesce(run_status, 'RUNNING') AS run_status, coalesce(started_at, requested_at) AS started_at
FROM wanted LEFT JOIN runs USING (execution_id, experiment_id)
QUALIFY row_number() OVER (PARTITION BY execution_id, experiment_id
                           ORDER BY runs.started_at DESC, runs.run_id DESC) = 1"""

METRIC_HISTORY = """
SELECT run_id, metric_key,
       row_number() OVER (PARTITION BY run_id, metric_key ORDER BY step_no, logged_at, metric_value) AS entry_no,
       metric_value, step_no, logged_at
FROM (SELECT DISTINCT * FROM run_metrics)"""

LATEST_RUN_METRICS = f"SELECT run_id, metric_key, metric_value, step_no, logged_at, n_entries FROM {CURRENT_METRICS}"

RETRAIN_DECISIONS = f"""
SELECT run_id, drift_detected,
       CASE WHEN drift_detected IS NULL THEN 'missing_metric' WHEN drift_detected = 0 THEN 'end_run'
            ELSE 'start_retrain' END AS next_step
FROM {_RUNS_WITH_EXPERIMENTS} LEFT JOIN {_latest_metric_sql("drift_detected")} USING (run_id)
WHERE experiment_name = 'DATA_DRIFT_DETECTION'"""

EARLIEST_RUN_PARAMS = """
SELECT run_id, param_key, first(param_value ORDER BY logged_at, param_value) AS param_value,
       min(logged_at) AS logged_at, count(DISTINCT param_value) - 1 AS n_conflicts
FROM run_params WHERE param_value IS NOT NULL GROUP BY run_id, param_key"""

INPUT_LINEAGE = """
WITH traced AS (
    SELECT *, (SELECT file_id FROM csv_files WHERE file_uri = dataset_uri AND uploaded_at <= logged_at
               ORDER BY uploaded_at DESC, file_id DESC LIMIT 1) AS upload
    FROM (SELECT DISTINCT * FROM run_inputs)
)
SELECT run_id, input_context, dataset_uri, logged_at, upload AS file_id,
       if(upload IS NULL, NULL,
          (SELECT count(*) FROM csv_lines
           WHERE csv_lines.file_id = upload AND line_no > 1 AND line_text != '')) AS n_lines,
       if(upload IS NULL, NULL,
          EXISTS (FROM csv_files WHERE file_uri = dataset_uri AND uploaded_at > logged_at)) AS is_replaced
FROM traced"""

BEST_RUNS_BY_EXPERIMENT = f"""
SELECT experiment_name,
       (row_number() OVER (PARTITION BY experiment_name ORDER BY f1_score DESC, started_at, run_id))::INT AS run_rank,
       run_id, f1_score, accuracy, param_value AS data_version
FROM {_RUNS_WITH_EXPERIMENTS}
JOIN {_latest_metric_sql("f1_score")} USING (run_id)
LEFT JOIN {_latest_metric_sql("accuracy")} USING (run_id)
LEFT JOIN (FROM ({EARLIEST_RUN_PARAMS}) WHERE param_key = 'data_version') USING (run_id)
WHERE run_status = 'FINISHED' AND isfinite(f1_score)
QUALIFY run_rank <= 10"""

EXECUTION_OUTCOMES = f"""
WITH executions AS (
    SELECT execution_id,
           first(run_id ORDER BY started_at DESC, run_id DESC)
               FILTER (experiment_name = 'DATA_DRIFT_DETECTION') AS drift_run_id,
           first(run_id ORDER BY started_at DESC, run_id DESC)
               FILTER (experiment_name = 'TRAIN_MODEL' AND run_status = 'FINISHED') AS retrain_run_id
    FROM {_RUNS_WITH_EXPERIMENTS} WHERE execution_id IS NOT NULL GROUP BY execution_id
)
SELECT executions.*,
       CASE WHEN drift_detected IS NULL THEN 'undecided'
            WHEN drift_detected = 0 THEN if(retrain_run_id IS NULL, 'no_drift', 'needless_retrain')
            ELSE if(retrain_run_id IS NULL, 'retrain_due', 'retrained') END AS outcome
FROM executions LEFT JOIN {_latest_metric_sql("drift_detected")} ON run_id = drift_run_id
WHERE drift_run_id IS NOT NULL"""
