"""DuckDB reference queries for the preprocessing steps."""

from modelkeel.plans.shared_sql import (
    NUMERIC_EXPRS,
    REQUIRED_COLUMNS,
    SENIOR_AS_TEXT,
    TRAINABLE_FILTER,
    unpivot_categorical_sql,
    unpivot_numeric_sql,
)
from modelkeel.spec import CHURN

_TRAINABLE_ROWS = (
    f"(SELECT * REPLACE ({SENIOR_AS_TEXT}) FROM train_data WHERE {TRAINABLE_FILTER})"
)
_PRODUCTION_ROWS = f"(SELECT * REPLACE ({SENIOR_AS_TEXT}) FROM prod_data)"


def _format_numeric_columns(template: str) -> str:
    return ", ".join(
        template.format(name=name, number=expr) for name, expr in NUMERIC_EXPRS.items()
    )


CLEAN_TRAINING_ROWS = f"""
SELECT * REPLACE ({SENIOR_AS_TEXT},
                  coalesce({NUMERIC_EXPRS["totalcharges"]}, avg({NUMERIC_EXPRS["totalcharges"]}) OVER ()) AS totalcharges)
FROM (SELECT {REQUIRED_COLUMNS} FROM train_data) QUALIFY tenure != 0"""

IMPUTE_BATCH_MEANS = f"""
SELECT * REPLACE ({_format_numeric_columns("coalesce({number}, avg({number}) OVER (PARTITION BY batch_month)) AS {name}")})
FROM (SELECT record_id, batch_month, {", ".join(CHURN.features)} FROM prod_data)"""

_ALL_NUMERIC_VALUES = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, * FROM {unpivot_numeric_sql(name, 'batch_month')}"
    for name in ("train_data", "untrained_data", "prod_data")
)
PROFILE_NUMERIC_COLUMNS = f"""
SELECT dataset, grp AS batch_month, feature, count(*) AS n_rows, count(*) - count(v) AS n_missing,
       avg(v) AS mean_value, stddev_samp(v) AS stddev_value, min(v) AS min_value, max(v) AS max_value
FROM ({_ALL_NUMERIC_VALUES}) GROUP BY ALL"""

CATEGORY_INDEXES = f"""
SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, category) - 1)::INT AS category_index
FROM (SELECT feature AS column_name, category, count(*) AS n_rows
      FROM {unpivot_categorical_sql(_TRAINABLE_ROWS, [*CHURN.categorical, "churn"])} WHERE category IS NOT NULL GROUP BY ALL)"""

_Z_SCORE_TEMPLATE = """CASE WHEN min({number}) OVER () = max({number}) OVER () THEN 0 * {number}
                   ELSE ({number} - avg({number}) OVER ()) / stddev_samp({number}) OVER () END AS z_{name}"""
STANDARDIZED_NUMERICS = f"SELECT customerid, tenure, {_format_numeric_columns(_Z_SCORE_TEMPLATE)} FROM train_data"

_IMPUTE_TEMPLATE = "coalesce({number}, (SELECT avg({number}) FROM train_data))"
_SCALE_TEMPLATE = f"""coalesce(({_IMPUTE_TEMPLATE} - (SELECT avg({{name}}) FROM filled))
                       / (SELECT if(min({{name}}) < max({{name}}), stddev_samp({{name}}), NULL) FROM filled), 0)"""
_PREPARATION_CTES = f"""
WITH indexes AS MATERIALIZED ({CATEGORY_INDEXES}),
filled AS MATERIALIZED (SELECT {_format_numeric_columns(_IMPUTE_TEMPLATE + " AS {name}")} FROM {_TRAINABLE_ROWS})"""
_INDEX_LOOKUPS = [
    f"(SELECT category_index FROM indexes WHERE column_name = '{name}' AND category = {name})"
    for name in CHURN.categorical
]
_INDEX_LOOKUPS_WITH_FALLBACK = ", ".join(
    f"coalesce({lookup}, (SELECT count(*) FROM indexes WHERE column_name = '{name}'))"
    for name, lookup in zip(CHURN.categorical, _INDEX_LOOKUPS)
)
_FEATURE_VECTOR_EXPR = f"[{_INDEX_LOOKUPS_WITH_FALLBACK}, {_format_numeric_columns(_SCALE_TEMPLATE)}]::DOUBLE[] AS features"

FEATURE_VECTORS = f"""{_PREPARATION_CTES}
SELECT customerid, {_FEATURE_VECTOR_EXPR},
       (SELECT category_index FROM indexes WHERE column_name = 'churn' AND category = churn) AS label
FROM {_TRAINABLE_ROWS}"""

ENCODED_PROD_FEATURES = f"""{_PREPARATION_CTES}
SELECT record_id, {_FEATURE_VECTOR_EXPR}, ({" + ".join(f"({lookup} IS NULL)::INT" for lookup in _INDEX_LOOKUPS)}) AS n_unknown
FROM (SELECT DISTINCT * FROM {_PRODUCTION_ROWS})"""

UNSEEN_CATEGORIES_BY_MONTH = f"""
WITH counts AS (
    SELECT *, count(*) AS n FROM {unpivot_categorical_sql(_PRODUCTION_ROWS, CHURN.categorical, "batch_month")} GROUP BY ALL
), marked AS (
    SELECT counts.*, counts.category IS NOT NULL AND category_index IS NULL AS unseen
    FROM counts LEFT JOIN ({CATEGORY_INDEXES}) known ON column_name = feature AND known.category = counts.category
)
SELECT grp AS batch_month, feature, sum(n)::BIGINT AS n_rows, sum(if(category IS NULL, n, 0))::BIGINT AS n_null,
       sum(if(unseen, n, 0))::BIGINT AS n_unseen, count(*) FILTER (unseen) AS n_unseen_values,
       first(category ORDER BY n DESC, category) FILTER (unseen) AS top_unseen
FROM marked GROUP BY grp, feature"""
