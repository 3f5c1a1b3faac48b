"""DuckDB SQL queries for validating and ingesting CSV uploads."""

from modelkeel.plans.shared_sql import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    parse_decimal_sql,
    psi_ctes_sql,
)
from modelkeel.spec import CHURN

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'

# Parse each line into unquoted fields (null if malformed) and join it to its file's parsed header.
_SPLIT_LINES_CTES = f"""
WITH split AS MATERIALIZED (
    SELECT *, CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*')
                   THEN [if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
                         FOR field IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)] END AS fields
    FROM csv_lines
), headers AS (
    SELECT file_id, line_text AS header, fields AS names FROM split WHERE line_no = 1 AND line_text != ''
), body AS (
    SELECT *, line_text != '' AND line_text != header AND fields IS NOT NULL AS is_record
    FROM split LEFT JOIN headers USING (file_id) WHERE line_no > 1
)"""


def _valid_header_sql(required: list[str]) -> str:
    return f"coalesce(list_sort([name FOR name IN names IF name IN {required}]) = {sorted(required)}, false)"


def _field_text_sql(name: str) -> str:
    return f"nullif(fields[list_position(names, '{name}')], '')"


def _parse_integer_sql(text_expr: str, sql_type: str = "INT") -> str:
    return f"CASE WHEN regexp_full_match({text_expr}, {INTEGER_PATTERN}) THEN try_cast(trim({text_expr}) AS {sql_type}) END"


_PARSED_FIELD_EXPRS = {
    "seniorcitizen": _parse_integer_sql(_field_text_sql("seniorcitizen")),
    "tenure": _parse_integer_sql(_field_text_sql("tenure")),
    "monthlycharges": parse_decimal_sql(_field_text_sql("monthlycharges")),
}

DATASET_URIS = """
WITH located AS (
    SELECT *, regexp_extract(regexp_extract(file_uri, '^[^?#]*'), '(?s)^[A-Za-z0-9]+://([^/]+)/(.*)$',
                             ['bucket', 'path']) AS pieces,
           nullif(ltrim(pieces['path'], '/'), '') AS object_key,
           if(object_key IS NULL, NULL, pieces['bucket']) AS bucket
    FROM csv_files
)
SELECT file_id, bucket, object_key, if(bucket IS NULL, NULL, row_number() OVER uploads) AS version_no,
       if(bucket IS NULL, NULL, lead(uploaded_at) OVER uploads) AS replaced_at,
       bucket IS NOT NULL AND lead(file_id) OVER uploads IS NULL AS is_current
FROM located WINDOW uploads AS (PARTITION BY bucket, object_key ORDER BY uploaded_at, file_id)"""

HEADER_CHECKS = f"""{_SPLIT_LINES_CTES}
SELECT file_id, len(names)::INT AS n_names,
       [wanted FOR wanted IN {sorted(CHURN.required)} IF wanted NOT IN names] AS absent_columns,
       [wanted FOR wanted IN {sorted(CHURN.required)} IF len([1 FOR name IN names IF name = wanted]) > 1]
           AS repeated_columns,
       list_sort(list_distinct([name FOR name IN names IF name NOT IN {CHURN.required}])) AS extra_columns,
       {_valid_header_sql(CHURN.required)} AS accepted
FROM (SELECT file_id, coalesce(names, []) AS names FROM csv_files LEFT JOIN headers USING (file_id))"""

INFERRED_TYPES = f"""{_SPLIT_LINES_CTES}, file_columns AS (
    SELECT file_id, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name FROM headers
), cells AS (
    SELECT file_id, generate_subscripts(fields, 1) AS column_no, nullif(unnest(fields), '') AS cell
    FROM body WHERE is_record
)
SELECT file_id, file_columns.column_no, column_name, count(cell) AS n_values,
       CASE count(cell) WHEN 0 THEN 'string'
                        WHEN count({_parse_integer_sql("cell")}) THEN 'int'
                        WHEN count({_parse_integer_sql("cell", "BIGINT")}) THEN 'bigint'
                        WHEN count(*) FILTER (regexp_full_match(cell, {DECIMAL_PATTERN}) OR cell IN ('NaN', 'Infinity'))
                        THEN 'double' ELSE 'string' END AS inferred_type
FROM file_columns LEFT JOIN cells USING (file_id, column_no) GROUP BY ALL"""

INGESTED_RECORDS = f"""{_SPLIT_LINES_CTES}
SELECT file_id, line_no, {", ".join(f"{_PARSED_FIELD_EXPRS.get(name, _field_text_sql(name))} AS {name}" for name in CHURN.required)}
FROM body WHERE is_record AND {_valid_header_sql(CHURN.required)}"""

_HAS_INVALID_NUMBER = " OR ".join(
    f"trim({_field_text_sql(name)}, ' ') != '' AND {parsed_expr} IS NULL"
    for name, parsed_expr in {
        **_PARSED_FIELD_EXPRS,
        "totalcharges": parse_decimal_sql(_field_text_sql("totalcharges")),
    }.items()
)
QUARANTINED_LINES = f"""{_SPLIT_LINES_CTES}
SELECT file_id, line_no, line_text,
       CASE WHEN NOT {_valid_header_sql(CHURN.required)} THEN 'bad_header'
            WHEN line_text = '' THEN 'empty'
            WHEN line_text = header THEN 'repeated_header'
            WHEN fields IS NULL THEN 'malformed'
            WHEN len(fields) < len(names) THEN 'too_few_fields'
            WHEN len(fields) > len(names) THEN 'too_many_fields'
            WHEN {_HAS_INVALID_NUMBER} THEN 'bad_number' END AS reason
FROM body WHERE reason IS NOT NULL"""

_UPLOADED_VALUES = f"""(
    SELECT file_id AS grp, unnest({list(CHURN.numeric)}) AS feature,
           unnest([{", ".join(parse_decimal_sql(_field_text_sql(name)) for name in CHURN.numeric)}]) AS v
    FROM body WHERE is_record)"""
PSI_BY_UPLOAD = f"""{_SPLIT_LINES_CTES}, {psi_ctes_sql(_UPLOADED_VALUES)}
SELECT file_id, files.feature, coalesce(n_rows, 0) AS n_rows, psi
FROM (SELECT file_id, unnest({list(CHURN.numeric)}) AS feature FROM headers
      WHERE {_valid_header_sql(CHURN.features)}) files
LEFT JOIN scores ON grp = file_id AND scores.feature = files.feature"""


def _run_upload_sql(input_context: str) -> str:
    return f"""(
    SELECT run_id, (SELECT file_id FROM csv_files WHERE file_uri = dataset_uri AND uploaded_at <= logged_at
                    ORDER BY uploaded_at DESC, file_id DESC LIMIT 1) AS file_id
    FROM (FROM run_inputs WHERE input_context = '{input_context}' AND dataset_uri IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC, dataset_uri DESC) = 1))"""


def _upload_values_sql(file_id_col: str) -> str:
    return f"""(SELECT [base_file_id, prod_file_id] AS grp, feature, v
                FROM (SELECT DISTINCT base_file_id, prod_file_id FROM checks)
                JOIN {_UPLOADED_VALUES} uploaded ON uploaded.grp = {file_id_col})"""


REPLAYED_DRIFT_CHECKS = f"""{_SPLIT_LINES_CTES},
usable AS (SELECT file_id FROM headers WHERE {_valid_header_sql(CHURN.features)}),
checks AS (
    SELECT run_id, base.file_id AS base_file_id, prod.file_id AS prod_file_id
    FROM {_run_upload_sql("baseline")} base JOIN {_run_upload_sql("production")} prod USING (run_id)
    WHERE base.file_id IN (FROM usable) AND prod.file_id IN (FROM usable)
), {psi_ctes_sql(_upload_values_sql("prod_file_id"), _upload_values_sql("base_file_id"))}
SELECT run_id, wanted.feature, base_file_id, prod_file_id, coalesce(base_rows, 0) AS base_rows,
       coalesce(n_rows, 0) AS prod_rows, psi
FROM (SELECT *, unnest({list(CHURN.numeric)}) AS feature FROM checks) wanted
LEFT JOIN scores ON grp = [base_file_id, prod_file_id] AND scores.feature = wanted.feature"""
