"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The SQL implements the definitions naively (impute every row, generate every pair, compare every bucket), so it
serves as an independent check on the optimizations in the Spark code.
"""

from modelkeel.spec import CHURN

REQUIRED_COLUMNS = ", ".join(CHURN.required)
TRAINABLE_FILTER = "tenure != 0 AND churn IN ('Yes', 'No')"
SENIOR_AS_TEXT = "if(seniorcitizen = 1, 'Yes', 'No') AS seniorcitizen"
DECIMAL_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
INTEGER_PATTERN = "' *[+-]?[0-9]+ *'"
PSI_TERM = "(q - p) * ln((q + 1e-6) / (p + 1e-6))"


def parse_decimal_sql(expr: str) -> str:
    cast_expr = f"try_cast(trim({expr}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, {DECIMAL_PATTERN}) AND isfinite({cast_expr}) THEN {cast_expr} END"


NUMERIC_EXPRS = {
    "tenure": "tenure::DOUBLE",
    "monthlycharges": "CASE WHEN isfinite(monthlycharges) THEN monthlycharges END",
    "totalcharges": parse_decimal_sql("totalcharges"),
}


def unpivot_numeric_sql(source: str, group_expr: str = "0") -> str:
    """Build a subquery that unpivots numeric features to (grp, feature, v), where v is null for missing values."""
    return f"""(SELECT {group_expr} AS grp, unnest({list(NUMERIC_EXPRS)}) AS feature, unnest([{", ".join(NUMERIC_EXPRS.values())}]) AS v
                FROM {source})"""


def unpivot_categorical_sql(
    source: str, columns: list[str], group_expr: str = "0"
) -> str:
    """Build a subquery that unpivots ``columns`` to (grp, feature, category)."""
    cast_exprs = ", ".join(f"{name}::VARCHAR" for name in columns)
    return f"(SELECT {group_expr} AS grp, unnest({columns}) AS feature, unnest([{cast_exprs}]) AS category FROM {source})"


def psi_ctes_sql(comparison_sql: str, baseline_sql: str | None = None) -> str:
    """Build the CTEs that compute PSI per (grp, feature), ending in ``bucket_terms`` and ``scores``.

    Both inputs have the columns (grp, feature, v). Each group's baseline defaults to all of ``train_data``.
    """
    baseline_sql = baseline_sql or f"""(SELECT g.grp, feature, v
                        FROM (SELECT DISTINCT grp, feature FROM compared) g
                        JOIN {unpivot_numeric_sql("train_data")} t USING (feature))"""
    return f"""
    compared AS (FROM {comparison_sql}),
    sides AS (SELECT true AS is_base, * FROM {baseline_sql} UNION ALL SELECT false, * FROM compared),
    filled AS (
        SELECT is_base, grp, feature, v IS NULL AS missing,
               coalesce(v, if(min(v) OVER side = max(v) OVER side, min(v) OVER side, avg(v) OVER side)) AS x,
               min(v) FILTER (is_base) OVER pair AS lo, max(v) FILTER (is_base) OVER pair AS hi
        FROM sides
        WINDOW side AS (PARTITION BY is_base, grp, feature), pair AS (PARTITION BY grp, feature)
    ),
    bucketed AS (
        SELECT *, CASE WHEN x BETWEEN lo AND hi THEN if(lo = hi, 0, least(9, floor((x - lo) / ((hi - lo) / 10))))
                  END AS own_bucket
        FROM filled
    ),
    bucket_counts AS (
        SELECT grp, feature, bucket::INT AS bucket,
               coalesce(sum(n) FILTER (own_bucket = bucket AND is_base), 0)::BIGINT AS base_rows,
               coalesce(sum(n) FILTER (own_bucket = bucket AND NOT is_base), 0)::BIGINT AS batch_rows
        FROM (SELECT *, unnest(range(10)) AS bucket
              FROM (SELECT is_base, grp, feature, own_bucket, count(*) AS n FROM bucketed GROUP BY ALL))
        GROUP BY ALL
    ),
    bucket_terms AS (
        SELECT *, {PSI_TERM} AS term
        FROM (SELECT *, base_rows / nullif(sum(base_rows) OVER pair, 0) AS p,
                        batch_rows / nullif(sum(batch_rows) OVER pair, 0) AS q
              FROM bucket_counts WINDOW pair AS (PARTITION BY grp, feature))
    ),
    scores AS (
        SELECT sizes.*, psi
        FROM (SELECT grp, feature, count(*) FILTER (is_base) AS base_rows, count(*) FILTER (NOT is_base) AS n_rows,
                     count(*) FILTER (NOT is_base AND missing) AS n_missing,
                     count(*) FILTER (NOT is_base AND x < lo) AS n_below,
                     count(*) FILTER (NOT is_base AND x > hi) AS n_above,
                     count(x + lo) FILTER (NOT is_base) > 0 AS has_values
              FROM bucketed GROUP BY ALL) sizes
        JOIN (SELECT grp, feature, sum(term) AS psi FROM bucket_terms GROUP BY ALL) sums
          ON sizes.grp IS NOT DISTINCT FROM sums.grp AND sizes.feature = sums.feature
    )"""


def weighted_metrics_sql(group_keys: str) -> str:
    """Build a query for accuracy and weighted precision, recall and F1 of ``scored_rows``, per run or run and month."""
    return f"""
    WITH per_class AS (
        SELECT {group_keys}, class, count(*) FILTER (churn = class) AS labelled,
               count(*) FILTER (churn = class AND prediction = class) AS correct,
               coalesce(correct / nullif(count(*) FILTER (prediction = class), 0), 0) AS p,
               coalesce(correct / nullif(labelled, 0), 0) AS r
        FROM (SELECT *, date_trunc('month', scored_at)::DATE AS score_month, unnest(['Yes', 'No']) AS class
              FROM scored_rows WHERE churn IN ('Yes', 'No') AND prediction IN ('Yes', 'No'))
        GROUP BY {group_keys}, class
    )
    SELECT {group_keys}, sum(labelled)::BIGINT AS n_rows, sum(correct) / n_rows AS accuracy,
           sum(labelled * p) / n_rows AS weighted_precision, sum(labelled * r) / n_rows AS weighted_recall,
           sum(labelled * coalesce(2 * p * r / nullif(p + r, 0), 0)) / n_rows AS f1_score
    FROM per_class GROUP BY {group_keys}"""


CURRENT_METRICS = """(
    SELECT *, count(*) OVER (PARTITION BY run_id, metric_key) AS n_entries FROM run_metrics
    QUALIFY row_number() OVER (PARTITION BY run_id, metric_key
                               ORDER BY step_no DESC, logged_at DESC, metric_value DESC) = 1)"""
