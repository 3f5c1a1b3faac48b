"""DuckDB reference queries for the expected dataset contents after each maintenance operation."""

from pyspark.sql.types import StringType

from modelkeel.plans.shared_sql import REQUIRED_COLUMNS
from modelkeel.spec import CHURN, CHURN_HEADER

_EMPTY_TEXT_AS_NULL = ", ".join(
    f"nullif({field.name}, '') AS {field.name}"
    for field in CHURN.schema_of(CHURN.required)
    if isinstance(field.dataType, StringType)
)


def _append_new_batches_sql(target_table: str, source_table: str) -> str:
    return f"""
    SELECT {REQUIRED_COLUMNS}, batch_month FROM {target_table}
    UNION ALL
    SELECT {REQUIRED_COLUMNS}, batch_month FROM {source_table} ANTI JOIN {target_table} USING (batch_month)"""


MONTHLY_CSV_EXPORT = f"SELECT * REPLACE (nullif(customerid, '') AS customerid, {_EMPTY_TEXT_AS_NULL}) FROM prod_data"

COMBINED_DATASET = f"""
SELECT * REPLACE ({_EMPTY_TEXT_AS_NULL})
FROM (SELECT {REQUIRED_COLUMNS} FROM train_data UNION ALL SELECT {REQUIRED_COLUMNS} FROM untrained_data)"""

ACCUMULATED_PENDING = _append_new_batches_sql("untrained_data", "prod_data")
PROMOTED_TRAINING = _append_new_batches_sql("train_data", "untrained_data")

TRAINING_VERSIONS = """
WITH versions AS (
    SELECT (row_number() OVER (ORDER BY added NULLS FIRST) - 1)::INT AS version_no, added
    FROM (SELECT batch_month AS added FROM prod_data UNION SELECT NULL)
), contents AS (
    SELECT 0 AS since, churn, tenure FROM train_data
    UNION ALL
    SELECT version_no, churn, tenure FROM prod_data JOIN versions ON added = batch_month
)
SELECT version_no, added AS batch_month, count(since) AS n_rows, count(*) FILTER (churn = 'Yes') AS n_churned,
       coalesce(sum(tenure), 0)::BIGINT AS tenure_sum, version_no = (SELECT max(version_no) FROM versions) AS is_current
FROM versions LEFT JOIN contents ON since <= version_no GROUP BY version_no, added"""

UPSERTED_CUSTOMERS = f"""
WITH latest AS (
    FROM prod_data WHERE customerid != ''
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY observed_at DESC NULLS LAST, record_id DESC) = 1
)
SELECT customerid, {REQUIRED_COLUMNS}, 'kept' AS merge_action FROM train_data ANTI JOIN latest USING (customerid)
UNION ALL
SELECT customerid, {REQUIRED_COLUMNS}, 'updated' FROM latest SEMI JOIN train_data USING (customerid)
UNION ALL
SELECT customerid, {REQUIRED_COLUMNS}, 'inserted' FROM latest ANTI JOIN train_data USING (customerid)"""

REPEATED_BATCHES = f"""
WITH stored AS (
    SELECT 'train_data' AS dataset, batch_month, row({REQUIRED_COLUMNS}) AS content FROM train_data
    UNION ALL
    SELECT 'untrained_data', batch_month, row({REQUIRED_COLUMNS}) FROM untrained_data
), shared AS (SELECT batch_month AS month FROM train_data INTERSECT SELECT batch_month FROM untrained_data)
SELECT dataset, batch_month, count(*) AS n_rows, count(DISTINCT content) AS n_distinct, min(occurrences) AS n_copies,
       EXISTS (FROM shared WHERE month = batch_month) AS in_both_sets
FROM (SELECT *, count(*) OVER (PARTITION BY dataset, batch_month, content) AS occurrences FROM stored)
GROUP BY dataset, batch_month"""

_COLUMN_STATS = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, {column_no} AS column_no, '{name}' AS column_name, count(*) AS n_rows,
               count(*) - count(nullif({name}::VARCHAR, '')) AS n_empty,
               if('{name}' = 'MonthlyCharges', NULL, coalesce(sum(length({name}::VARCHAR)), 0))::BIGINT AS n_chars
        FROM {dataset}"""
    for dataset in ("training", "pending")
    for column_no, name in enumerate(CHURN_HEADER, 1)
)
PUBLISHED_CSV_COLUMNS = f"""
WITH pending AS (SELECT {REQUIRED_COLUMNS} FROM untrained_data UNION ALL SELECT {REQUIRED_COLUMNS} FROM prod_data),
training AS (SELECT {REQUIRED_COLUMNS} FROM train_data UNION ALL FROM pending)
{_COLUMN_STATS}"""

REPAIRED_SETS = f"""
WITH stored AS (
    SELECT 'training' AS dataset, {REQUIRED_COLUMNS}, batch_month FROM train_data
    UNION ALL
    SELECT 'pending', {REQUIRED_COLUMNS}, batch_month FROM untrained_data
), counted AS (
    FROM (SELECT *, count(*) AS n FROM stored GROUP BY ALL)
    QUALIFY dataset = max(dataset) OVER (PARTITION BY {REQUIRED_COLUMNS}, batch_month)
), appends AS (
    SELECT dataset, batch_month, list_reduce(list(n), lambda so_far, each: gcd(so_far, each)) AS k
    FROM counted GROUP BY ALL
)
SELECT dataset, {REQUIRED_COLUMNS}, batch_month
FROM (counted LEFT JOIN appends USING (dataset, batch_month)), unnest(range(n // coalesce(k, 1)))"""
