"""DuckDB SQL queries that reproduce the results of the drift job and the monthly workflow."""

from modelkeel.plans.shared_sql import (
    TRAINABLE_FILTER,
    unpivot_numeric_sql,
    psi_ctes_sql,
)
from modelkeel.spec import CHURN

_ALL_PRODUCTION = psi_ctes_sql(unpivot_numeric_sql("prod_data"))
_ANY_DRIFT = "(SELECT coalesce(bool_or(psi IS NULL OR psi > 0), true) FROM scores)"

DRIFT_METRICS = f"""
WITH {_ALL_PRODUCTION}
SELECT 'psi_' || feature AS metric_key, psi AS metric_value
FROM (SELECT unnest({list(CHURN.numeric)}) AS feature) LEFT JOIN scores USING (feature)
UNION ALL
SELECT 'drift_detected', {_ANY_DRIFT}::DOUBLE"""

SINGLE_STEP = f"""
WITH {_ALL_PRODUCTION},
pending AS (SELECT tenure, churn FROM untrained_data UNION ALL SELECT tenure, churn FROM prod_data),
training AS (SELECT tenure, churn FROM train_data UNION ALL FROM pending WHERE {_ANY_DRIFT})
SELECT (SELECT max(psi) FROM scores) AS max_psi, {_ANY_DRIFT}::INT AS drift_detected,
       if({_ANY_DRIFT}, 'start_retrain', 'end_run') AS next_step,
       (SELECT count(*) FROM pending) AS pending_rows, (SELECT count(*) FROM training) AS train_rows,
       if({_ANY_DRIFT}, (SELECT count(*) FROM training WHERE {TRAINABLE_FILTER}), NULL) AS fitted_rows"""

_SCORE_COLUMNS = ", ".join(f"psi_{feature}" for feature in CHURN.numeric)


def _steps(threshold: float, score_columns: str) -> str:
    """Build the query for a workflow that clears its pending set after each promotion.

    The training set is always the initial set plus all batches up to some earlier step. Each batch is therefore scored
    against every candidate baseline, and a recursive CTE selects the one actually used at each step.
    """
    group_key = "{'step': cases.step, 'promoted': promoted}"
    batch_sql = unpivot_numeric_sql(
        "history JOIN cases ON history.step = cases.step", group_key
    )
    baseline_sql = unpivot_numeric_sql(
        "history JOIN cases ON history.step <= promoted", group_key
    )
    pivot_exprs = ", ".join(
        f"max(psi) FILTER (feature = '{name}') AS psi_{name}" for name in CHURN.numeric
    )
    return f"""
    WITH RECURSIVE months AS (
        SELECT batch_month, row_number() OVER (ORDER BY batch_month) AS step
        FROM (SELECT DISTINCT batch_month FROM prod_data)
    ),
    history AS (SELECT 0 AS step, * FROM train_data UNION ALL BY NAME FROM prod_data JOIN months USING (batch_month)),
    cases AS (SELECT step, unnest(range(step)) AS promoted FROM months),
    {psi_ctes_sql(batch_sql, baseline_sql)},
    verdicts AS MATERIALIZED (
        SELECT grp.step, grp.promoted, {pivot_exprs}, max(psi) AS max_psi,
               bool_or(psi IS NULL OR psi > {threshold})::INT AS drift_detected
        FROM scores GROUP BY ALL
    ),
    taken(step, before, after) AS (
        SELECT 0::BIGINT, 0::BIGINT, 0::BIGINT
        UNION ALL
        SELECT verdicts.step, after, if(drift_detected = 1, verdicts.step, after)
        FROM taken JOIN verdicts ON verdicts.step = taken.step + 1 AND promoted = after
    )
    SELECT batch_month, {score_columns}, drift_detected,
           (SELECT count(*) FROM history WHERE history.step > after AND history.step <= taken.step) AS pending_rows,
           (SELECT count(*) FROM history WHERE history.step <= after) AS train_rows
    FROM taken JOIN months USING (step) JOIN verdicts ON verdicts.step = taken.step AND promoted = before"""


STEPS_AT_MODERATE_SHIFT = _steps(0.1, _SCORE_COLUMNS)
STEPS_AT_LARGE_SHIFT = _steps(0.25, "max_psi")
