"""DuckDB reference queries for the drift reports."""

from modelkeel.plans.shared_sql import (
    PSI_TERM,
    unpivot_categorical_sql,
    unpivot_numeric_sql,
    psi_ctes_sql,
)
from modelkeel.spec import CHURN

_TRAINING_VALUES = unpivot_numeric_sql("train_data")
_MONTHLY_VALUES = unpivot_numeric_sql("prod_data", "batch_month")
_SEGMENT_KEY = "{'contract': contract, 'internetservice': internetservice}"

# Union each batch's values with its own copy of the baseline values.
_BASELINE_AND_BATCH_VALUES = f"""(
    SELECT false AS is_base, * FROM {_MONTHLY_VALUES}
    UNION ALL
    SELECT true, m.grp, feature, v
    FROM (SELECT DISTINCT grp, feature FROM {_MONTHLY_VALUES}) m JOIN {_TRAINING_VALUES} t USING (feature)
)"""

BASELINE_HISTOGRAM = f"""
WITH {psi_ctes_sql(_TRAINING_VALUES)},
ranges AS (SELECT feature, min(v) AS lo, max(v) AS hi, (hi - lo) / 10 AS width FROM compared GROUP BY feature)
SELECT feature, bucket, bucket * width + lo AS lower_edge,
       if(bucket = 9, hi, (bucket + 1) * width + lo) AS upper_edge, base_rows AS n_rows
FROM bucket_counts JOIN ranges USING (feature)
WHERE lo < hi OR (lo = hi AND bucket = 0)"""

PSI_BY_MONTH = f"""
WITH {psi_ctes_sql(_MONTHLY_VALUES)}
SELECT grp AS batch_month, feature, n_rows, n_missing, n_below, n_above, psi,
       CASE WHEN NOT has_values THEN 'no_values' WHEN psi IS NULL THEN 'no_overlap' ELSE 'ok' END AS psi_status
FROM scores"""

BUCKET_SHARES_BY_MONTH = f"""
WITH {psi_ctes_sql(_MONTHLY_VALUES)}
SELECT grp AS batch_month, feature, bucket, base_rows, batch_rows, p AS base_share, q AS batch_share, term AS psi_term
FROM bucket_terms"""

DRIFT_VERDICTS_BY_THRESHOLD = f"""
WITH {psi_ctes_sql(_MONTHLY_VALUES)}
SELECT grp AS batch_month, threshold,
       coalesce(list(feature ORDER BY feature) FILTER (psi IS NULL OR psi > threshold), []) AS drifted_features,
       (len(drifted_features) > 0)::INT AS drift_detected,
       if(drift_detected = 1, 'start_retrain', 'end_run') AS next_step
FROM (SELECT *, unnest([0, 0.1, 0.25]::DOUBLE[]) AS threshold FROM scores)
GROUP BY grp, threshold"""

PSI_BY_SEGMENT = f"""
WITH {psi_ctes_sql(unpivot_numeric_sql("prod_data", _SEGMENT_KEY), unpivot_numeric_sql("train_data", _SEGMENT_KEY))}
SELECT grp.contract, grp.internetservice, feature, base_rows, n_rows AS prod_rows, psi FROM scores"""

_CURRENT_MONTH_VALUES = unpivot_numeric_sql(
    "prod_data JOIN pairs ON batch_month = later", "later"
)
_PREVIOUS_MONTH_VALUES = unpivot_numeric_sql(
    "prod_data JOIN pairs ON batch_month = earlier", "later"
)
PSI_MONTH_OVER_MONTH = f"""
WITH pairs AS (
    SELECT batch_month AS later, lag(batch_month) OVER (ORDER BY batch_month) AS earlier
    FROM (SELECT DISTINCT batch_month FROM prod_data) QUALIFY earlier IS NOT NULL
), {psi_ctes_sql(_CURRENT_MONTH_VALUES, _PREVIOUS_MONTH_VALUES)}
SELECT grp AS batch_month, feature, earlier AS base_month, base_rows, n_rows AS batch_rows, psi
FROM scores JOIN pairs ON grp = later"""

_ROLLING_WINDOW_VALUES = unpivot_numeric_sql(
    "prod_data JOIN days ON observed_at::DATE BETWEEN last_day - 29 AND last_day",
    "last_day",
)
PSI_ROLLING_WINDOW = f"""
WITH days AS (SELECT DISTINCT observed_at::DATE AS last_day FROM prod_data), {psi_ctes_sql(_ROLLING_WINDOW_VALUES)}
SELECT grp AS window_end, feature, n_rows, psi FROM scores"""

PSI_DECILE_BUCKETS = f"""
WITH cuts AS (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM (SELECT feature, list(v ORDER BY v) AS sorted FROM {_TRAINING_VALUES} WHERE v IS NOT NULL GROUP BY feature)
), counts AS (
    SELECT grp, feature, len([cut FOR cut IN cuts IF cut < v]) AS bucket,
           count(v) FILTER (is_base) AS base_n, count(v) FILTER (NOT is_base) AS n
    FROM {_BASELINE_AND_BATCH_VALUES} LEFT JOIN cuts USING (feature) GROUP BY ALL
)
SELECT grp AS batch_month, feature, sum(n)::BIGINT AS n_values, sum({PSI_TERM}) AS psi
FROM (SELECT *, base_n / nullif(sum(base_n) OVER pair, 0) AS p, n / nullif(sum(n) OVER pair, 0) AS q
      FROM counts WINDOW pair AS (PARTITION BY grp, feature))
GROUP BY ALL"""

KS_DISTANCE_BY_MONTH = f"""
SELECT grp AS batch_month, feature, base_values, batch_values,
       max(abs(base_so_far / nullif(base_values, 0) - batch_so_far / nullif(batch_values, 0))) AS ks_distance
FROM (SELECT grp, feature,
             count(v) FILTER (is_base) OVER pair AS base_values,
             count(v) FILTER (NOT is_base) OVER pair AS batch_values,
             count(v) FILTER (is_base) OVER so_far AS base_so_far,
             count(v) FILTER (NOT is_base) OVER so_far AS batch_so_far
      FROM {_BASELINE_AND_BATCH_VALUES}
      WINDOW pair AS (PARTITION BY grp, feature), so_far AS (PARTITION BY grp, feature ORDER BY v))
GROUP BY ALL"""

CATEGORICAL_PSI_BY_MONTH = f"""
WITH batch AS (
    SELECT *, count(*) AS n FROM {unpivot_categorical_sql("prod_data", CHURN.categorical, "batch_month")} GROUP BY ALL
), base AS (
    SELECT feature, category, count(*) AS base_n FROM {unpivot_categorical_sql("train_data", CHURN.categorical)} GROUP BY ALL
), counts AS (
    SELECT grp, feature, category, coalesce(sum(base_n), 0) AS base_n, coalesce(sum(n), 0) AS n
    FROM (FROM batch UNION ALL BY NAME FROM (SELECT DISTINCT grp, feature FROM batch) JOIN base USING (feature))
    GROUP BY ALL
)
SELECT grp AS batch_month, feature, count(*) AS n_categories, count(*) FILTER (base_n = 0) AS n_new,
       sum({PSI_TERM}) AS psi
FROM (SELECT *, base_n / nullif(sum(base_n) OVER pair, 0) AS p, n / sum(n) OVER pair AS q
      FROM counts WINDOW pair AS (PARTITION BY grp, feature))
GROUP BY ALL"""

LABEL_DRIFT_BY_MONTH = """
WITH counts AS (
    SELECT batch_month, count(*) FILTER (churn IN ('Yes', 'No')) AS n, count(*) FILTER (churn = 'Yes') AS n_yes,
           count(*) FILTER (churn IS NULL) AS n_unknown, count(*) FILTER (churn NOT IN ('Yes', 'No')) AS n_invalid,
           (SELECT count(*) FROM train_data WHERE churn IN ('Yes', 'No')) AS m,
           (SELECT count(*) FROM train_data WHERE churn = 'Yes') AS m_yes
    FROM prod_data GROUP BY batch_month
)
SELECT batch_month, n AS n_labelled, n_unknown, n_invalid,
       n_yes / nullif(n, 0) AS churn_rate, m_yes / nullif(m, 0) AS base_rate,
       CASE WHEN r NOT IN (0, 1) AND n > 0 AND m > 0
            THEN (churn_rate - base_rate) / sqrt(r * (1 - r) * (1 / n + 1 / m)) END AS z_score
FROM (SELECT *, (n_yes + m_yes) / nullif(n + m, 0) AS r FROM counts)"""
