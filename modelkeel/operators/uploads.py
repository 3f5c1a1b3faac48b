"""Validate and parse uploaded CSV files in bulk.

The input is a table of raw lines (``file_id``, ``line_no``, ``line_text``) in which line 1 is a file's header. Each
line is joined to its file's header and parsed independently, so a large file can be processed by many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_intersect,
    array_position,
    coalesce,
    col,
    count,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    transform,
    trim,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructField

from modelkeel.functions.columns import nested_literal, evaluate_once
from modelkeel.functions.csv_text import unescape_field_sql, parse_header, split_fields
from modelkeel.functions.numbers import (
    TYPES_BY_WIDTH,
    parse_decimal_sql,
    parse_integer_sql,
    type_width,
)
from modelkeel.functions.uris import parse_bucket_and_key
from modelkeel.operators.joins import salted_join
from modelkeel.operators.ordering import add_row_numbers
from modelkeel.operators.psi import Baseline
from modelkeel.spec import CHURN, ROW_WEIGHT_COL, DatasetSpec


def resolve_locations(files: DataFrame) -> DataFrame:
    """Add each upload's ``bucket``, ``object_key``, per-object ``version_no``, ``replaced_at`` and ``is_current``."""
    bucket, object_key = parse_bucket_and_key(col("file_uri"))
    file_locations = files.withColumns({"bucket": bucket, "object_key": object_key})
    versions = add_row_numbers(
        file_locations,
        ["bucket", "object_key"],
        ["uploaded_at", "file_id"],
        "version_no",
        {"replaced_at": "uploaded_at"},
    )
    return versions.selectExpr(
        *file_locations.columns,
        "if(bucket IS NULL, NULL, version_no) AS version_no",
        "if(bucket IS NULL, NULL, replaced_at) AS replaced_at",
        "bucket IS NOT NULL AND replaced_at IS NULL AS is_current",
    )


def check_headers(
    file_ids: DataFrame, lines: DataFrame, required: Sequence[str]
) -> DataFrame:
    """Report each file's missing or duplicate required columns, its extra columns and whether it is ``accepted``."""
    required_names = nested_literal(sorted(required), "array<string>")
    duplicate_names = F.filter(
        "names", lambda name, index: array_position("names", name) <= index
    )
    return (
        file_ids.select("file_id")
        .join(_select_headers(lines), "file_id", "left")
        .withColumn("names", evaluate_once(parse_header(col("header"))))
        .select(
            "file_id",
            size("names").alias("n_names"),
            array_except(required_names, "names").alias("absent_columns"),
            array_intersect(required_names, duplicate_names).alias("repeated_columns"),
            sort_array(array_except("names", required_names)).alias("extra_columns"),
        )
        .withColumn(
            "accepted", F.expr("size(absent_columns) + size(repeated_columns) = 0")
        )
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Return ``n_values`` and the narrowest ``inferred_type`` that fits all values, for each column of each file."""
    headers = _select_headers(lines)
    column_stats = (
        salted_join(lines, headers, ["file_id"], "inner", spread_by=["line_no"])
        .where(_is_data_line())
        .select(
            "file_id",
            posexplode(split_fields(col("line_text"))).alias("place", "value"),
        )
        .where("value != ''")
        .groupBy("file_id", "place")
        .agg(
            count("*").alias("n_values"), F.max(type_width(col("value"))).alias("width")
        )
    )
    return (
        headers.select(
            "file_id",
            posexplode(parse_header(col("header"))).alias("place", "column_name"),
        )
        .join(column_stats, ["file_id", "place"], "left")
        .select(
            "file_id",
            F.expr("place + 1 AS column_no"),
            "column_name",
            F.expr("coalesce(n_values, 0) AS n_values"),
            coalesce(get(lit(list(TYPES_BY_WIDTH)), "width"), lit("string")).alias(
                "inferred_type"
            ),
        )
    )


def parse_records(
    lines: DataFrame, spec: DatasetSpec = CHURN, files: DataFrame | None = None
) -> DataFrame:
    """Parse the well-formed records of accepted files into ``file_id``, ``line_no`` and the spec's required columns.

    Missing fields, empty fields and numbers that do not fit their type become null. Extra fields are ignored.
    If given, ``files`` (one row per ``file_id``) selects the files to read, and its other columns are passed through.
    """
    fields_df = _split_lines(lines, spec.required, files).where(
        _is_data_line() & col("fields").isNotNull()
    )
    return _extract_typed_columns(
        fields_df, spec, [*(["file_id"] if files is None else files.columns), "line_no"]
    )


def get_header_lines(lines: DataFrame) -> DataFrame:
    """Return the header (line 1) of every file, with null ``line_text`` if that line is missing."""
    candidates = lines.selectExpr(
        "file_id", "if(line_no = 1, line_text, NULL) AS line_text"
    ).distinct()
    return candidates.groupBy("file_id").agg(
        lit(1).alias("line_no"), F.max("line_text").alias("line_text")
    )


def classify_lines(
    lines: DataFrame, headers: DataFrame, spec: DatasetSpec = CHURN
) -> DataFrame:
    """Return the ``parse_records`` rows and the lines with invalid quoting (flagged ``is_malformed``) in one pass.

    Only malformed lines keep their ``line_text``. ``headers`` is the output of ``get_header_lines``.
    """
    is_malformed = col("fields").isNull()
    fields_df = _split_lines(lines, spec.required, headers=headers).where(
        _is_data_line() | is_malformed
    )
    flagged_df = fields_df.withColumns(
        {
            "is_malformed": is_malformed,
            "line_text": when(is_malformed, col("line_text")),
        }
    )
    return _extract_typed_columns(flagged_df, spec, [*lines.columns, "is_malformed"])


def faulty_lines(lines: DataFrame, spec: DatasetSpec = CHURN) -> DataFrame:
    """Return lines after the header that a permissive load would drop or corrupt, with the first matching ``reason``."""
    numeric_fields = [
        field
        for field in spec.schema_of(spec.required)
        if field.name in spec.numeric or not isinstance(field.dataType, StringType)
    ]
    fields_df = _split_lines(lines, spec.required).where("line_no > 1")
    raw_df = _extract_columns(
        fields_df, spec.required, [field.name for field in numeric_fields], ["*"]
    )
    reason = (
        when(F.expr("header IS NULL"), "bad_header")
        .when(F.expr("line_text = ''"), "empty")
        .when(F.expr("line_text = header"), "repeated_header")
        .when(F.expr("fields IS NULL"), "malformed")
        .when(F.expr("size(fields) < n_names"), "too_few_fields")
        .when(F.expr("size(fields) > n_names"), "too_many_fields")
    )
    for field in numeric_fields:
        reason = reason.when(
            (trim(field.name) != "") & _parse_number(field).isNull(), "bad_number"
        )
    return raw_df.select(*lines.columns, evaluate_once(reason).alias("reason")).dropna(
        subset="reason"
    )


def score_upload_drift(
    lines: DataFrame, baseline: Baseline, required: Sequence[str]
) -> DataFrame:
    """Compute PSI against the baseline for every file with the ``required`` columns, even if it has no records."""
    return baseline.compare(
        extract_values_by_file(lines, baseline.features, required), ["file_id"]
    )


def extract_values_by_file(
    lines: DataFrame, columns: Sequence[str], required: Sequence[str]
) -> DataFrame:
    """Return ``file_id``, ``ROW_WEIGHT_COL`` and the string values of ``columns`` for each record.

    Only files with the ``required`` columns are included. The header is kept as a zero-weight row so that each of
    these files has at least one row.
    """
    is_record = _is_data_line() & col("fields").isNotNull()
    fields_df = (
        _split_lines(lines, required)
        .dropna(subset="header")
        .withColumns(
            {
                ROW_WEIGHT_COL: is_record.cast("int"),
                "fields": when(is_record, col("fields")),
            }
        )
    )
    return _extract_columns(fields_df, required, columns, ["file_id", ROW_WEIGHT_COL])


def _select_headers(lines: DataFrame) -> DataFrame:
    return lines.where("line_no = 1").selectExpr("file_id", "line_text AS header")


def _is_data_line() -> Column:
    return F.expr("line_no > 1 AND line_text != '' AND line_text != header")


def _split_lines(
    lines: DataFrame,
    required: Sequence[str],
    files: DataFrame | None = None,
    headers: DataFrame | None = None,
) -> DataFrame:
    """Split each line into ``fields``.

    Lines from accepted files also get ``header``, ``n_names`` and ``places`` (the indices of the required columns).
    """
    required_names = nested_literal(list(required), "array<string>")
    indices = transform(
        required_names, lambda name: array_position("names", name).cast("int") - 1
    )
    n_matched = size(
        F.filter("names", lambda name: array_contains(required_names, name))
    )
    valid_headers = (
        _select_headers(lines if headers is None else headers)
        .withColumn("names", evaluate_once(parse_header(col("header"))))
        .where(n_matched == len(required))
        .select(
            "file_id",
            "header",
            size("names").alias("n_names"),
            evaluate_once(indices).alias("places"),
        )
        .where("array_min(places) >= 0")
    )
    if files is not None:
        valid_headers = valid_headers.join(files, "file_id")
    fields = evaluate_once(split_fields(col("line_text")))
    return salted_join(
        lines, valid_headers, ["file_id"], spread_by=["line_no"]
    ).withColumn("fields", fields)


def _extract_columns(
    fields_df: DataFrame,
    required: Sequence[str],
    columns: Sequence[str],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Extract ``columns`` as strings, using their positions in each file's header. Empty values become null."""
    column_exprs = {
        name: unescape_field_sql(f"get(fields, get(places, {required.index(name)}))")
        for name in columns
    }
    return fields_df.selectExpr(
        *keep_cols, *[f"{expr} AS `{name}`" for name, expr in column_exprs.items()]
    )


def _extract_typed_columns(
    fields_df: DataFrame, spec: DatasetSpec, keep_cols: Sequence[str]
) -> DataFrame:
    numeric_fields = [
        field
        for field in spec.schema_of(spec.required)
        if not isinstance(field.dataType, StringType)
    ]
    raw_df = _extract_columns(fields_df, spec.required, spec.required, keep_cols)
    return raw_df.withColumns(
        {field.name: _parse_number(field) for field in numeric_fields}
    )


def _parse_number(field: StructField) -> Column:
    if isinstance(field.dataType, IntegralType):
        return F.expr(
            parse_integer_sql(f"`{field.name}`", field.dataType.simpleString())
        )
    return F.expr(parse_decimal_sql(f"`{field.name}`"))
