"""DuckDB reference queries for the final state of the streaming jobs after all input is processed."""

from modelkeel.plans.shared_sql import (
    CURRENT_METRICS,
    unpivot_categorical_sql,
    unpivot_numeric_sql,
    psi_ctes_sql,
    weighted_metrics_sql,
)
from modelkeel.spec import CHURN

_TEXT_FEATURES = [name for name in CHURN.categorical if name not in CHURN.flags]
_DRIFT_KEYS = ["drift_detected", *[f"psi_{feature}" for feature in CHURN.numeric]]

PENDING_BY_BATCH = """
SELECT batch_month, count(*) AS n_records,
       count(*) FILTER (epoch_us(arrived_at) - epoch_us(observed_at) > 72 * 3600e6) AS n_late,
       count(*) - count(observed_at) AS n_undated, count(*) FILTER (churn IN ('Yes', 'No')) AS n_labelled,
       max(arrived_at) AS last_arrived_at
FROM (SELECT DISTINCT * FROM prod_data) GROUP BY batch_month"""

WEEKLY_PSI = f"""
WITH {psi_ctes_sql(unpivot_numeric_sql("prod_data WHERE observed_at IS NOT NULL", "date_trunc('week', observed_at)::DATE"))}
SELECT grp AS week_start, feature, n_rows, psi FROM scores"""

NEW_CATEGORIES = f"""
SELECT feature, category, count(*) AS n_rows, min(grp) AS first_arrived_at, max(grp) AS last_arrived_at
FROM {unpivot_categorical_sql("prod_data", _TEXT_FEATURES, "arrived_at")} arrived
ANTI JOIN (SELECT DISTINCT feature, category FROM {unpivot_categorical_sql("train_data", _TEXT_FEATURES)})
    USING (feature, category)
WHERE category IS NOT NULL GROUP BY ALL"""

MONTHLY_QUALITY = weighted_metrics_sql("run_id, score_month")

DRIFT_RUN_STATUS = f"""
WITH latest AS (
    SELECT run_id, {", ".join(f"max(metric_value) FILTER (metric_key = '{key}') AS {key}" for key in _DRIFT_KEYS)}
    FROM {CURRENT_METRICS} GROUP BY run_id
)
SELECT latest.*,
       CASE WHEN drift_detected IS NULL THEN 'waiting' WHEN drift_detected = 0 THEN 'end_run'
            ELSE 'start_retrain' END AS next_step,
       last_logged_at
FROM latest JOIN (SELECT run_id, max(logged_at) AS last_logged_at FROM run_metrics
                  WHERE metric_key IN {_DRIFT_KEYS} GROUP BY run_id) USING (run_id)"""

CSV_BATCH_VERDICTS = f"""
WITH {psi_ctes_sql(unpivot_numeric_sql("prod_data", "batch_month"))}
SELECT grp AS batch_month, max(n_rows) AS n_rows,
       (SELECT count(*) FROM prod_data WHERE prod_data.batch_month = grp AND churn IN ('Yes', 'No')) AS n_labelled,
       {", ".join(f"max(psi) FILTER (feature = '{name}') AS psi_{name}" for name in CHURN.numeric)},
       bool_or(psi IS NULL OR psi > 0)::INT AS drift_detected
FROM scores GROUP BY grp"""
