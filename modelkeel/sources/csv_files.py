"""Read CSV files with headers without losing records, splitting large files across tasks.

Spark's reader either treats each line as a record, which breaks multiline values, or reads each file in a single task,
where an unbalanced quote consumes the rest of the file. Lines are therefore validated first in a splittable scan.
Files with one record per line are then read in parallel. For the others, the same scan checks that their fragments form
complete records. Small multiline files are read by a single task, and large ones with ``read_multiline_records``.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    from_csv,
    inline,
    left,
    lit,
    min_by,
    octet_length,
    regexp_count,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from modelkeel.errors import MalformedFileError, MissingColumnsError
from modelkeel.functions.columns import evaluate_once
from modelkeel.functions.csv_text import count_fields, parse_header
from modelkeel.sources.csv_records import read_multiline_records
from modelkeel.sources.formats import CSV

# Column holding the path of each row's source file.
SOURCE_FILE_COL = "source_file"

# A multiline file is read by a single task only if all its blocks start before this byte offset.
UNDIVIDED_BYTES = 128 << 20

_LINE_ORDER = ["block", "line_no"]
_EXCERPT_CHARS = 80


class CsvFiles:
    """Validated CSV files that each contain the ``required`` columns, in any order.

    Column matching is case-insensitive unless ``exact_names`` is set. A record with invalid quoting or a different
    field count than its header raises on construction, before any data is loaded or written. Blank lines are skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        required: Sequence[str],
        exact_names: bool = False,
    ):
        self._spark = spark
        self._fold = str if exact_names else str.lower
        self._groups: dict[tuple[tuple[str, ...], Callable], list[str]] = defaultdict(
            list
        )
        paths_to_recheck = defaultdict(list)
        # Check one header first to fail fast on a schema mismatch without a full scan.
        for file in _read_first_line(spark, paths):
            self._require_names(file.header, required, file.path)
        # The other headers are not known yet, but a line with fewer fields than required cannot be a complete record.
        for file in _inspect(spark, paths, required, col("n_fields") < len(required)):
            header = tuple(
                file.header or read_first_header(spark, [to_literal_path(file.path)])
            )
            self._require_names(header, required, file.path)
            self._groups[header, _choose_parser(file)].append(
                to_literal_path(file.path)
            )
            if file.width == len(header):
                _require_well_formed(file, len(header))
            else:
                paths_to_recheck[len(header)].append(to_literal_path(file.path))
        for n_fields, group_paths in paths_to_recheck.items():
            for file in _inspect(
                spark, group_paths, required, col("n_fields") != n_fields
            ):
                _require_well_formed(file, n_fields)

    def __bool__(self) -> bool:
        """Return whether any file has a non-blank line."""
        return bool(self._groups)

    def spelling(self, name: str) -> str:
        """Return a required column's name as it appears in the first file's header."""
        header, _ = next(iter(self._groups))
        return header[self._place(header, name)]

    def read(self, column_names: Sequence[str], keep_empty: bool = False) -> DataFrame:
        """Read the given columns as strings, plus ``SOURCE_FILE_COL``. Columns missing from a file are null.

        Empty fields are read as null. With ``keep_empty``, quoted empty fields are read as empty strings.
        """
        # Spark reads a field as null if it equals ``nullValue``, or if it is empty and unquoted.
        options = {
            **CSV.read_options,
            "enforceSchema": True,
            "nullValue": uuid.uuid4().hex if keep_empty else "",
        }
        dfs = []
        for (header, parse), paths in self._groups.items():
            schema = StructType(
                [
                    StructField(f"_c{index}", StringType())
                    for index in range(len(header))
                ]
            )
            df = parse(self._spark, paths, schema, options)
            indices = [self._place(header, name) for name in column_names]
            select_exprs = [
                "string(NULL)" if index is None else f"_c{index}" for index in indices
            ]
            dfs.append(
                df.selectExpr(*select_exprs, "path").toDF(
                    *column_names, SOURCE_FILE_COL
                )
            )
        return reduce(DataFrame.union, dfs)

    def _require_names(
        self, header: Sequence[str], required: Sequence[str], path: str
    ) -> None:
        if missing := [name for name in required if self._place(header, name) is None]:
            raise MissingColumnsError(missing, unquote(path))

    def _place(self, header: Sequence[str], name: str) -> int | None:
        return next(
            (
                index
                for index, column in enumerate(header)
                if self._fold(column) == self._fold(name)
            ),
            None,
        )


def read_first_header(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    rows = _read_first_line(spark, paths)
    return rows[0].header if rows else []


def to_literal_path(uri: str) -> str:
    """Decode a file URI reported by Spark and escape glob characters so it matches only that file."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri))


def _choose_parser(file: Row) -> Callable[..., DataFrame]:
    """Choose the cheapest parser that won't overload a task. Each parser returns the file's fields and ``path``."""
    if file.is_plain:
        return _parse_by_line
    return _parse_by_file if file.last_block < UNDIVIDED_BYTES else _parse_by_record


def _parse_by_file(
    spark: SparkSession, paths: list[str], layout: StructType, options: dict
) -> DataFrame:
    return spark.read.load(paths, "csv", layout, **options).selectExpr(
        "*", "_metadata.file_path AS path"
    )


def _parse_by_line(
    spark: SparkSession, paths: list[str], layout: StructType, options: dict
) -> DataFrame:
    return _parse_by_file(spark, paths, layout, options | {"multiLine": False})


def _parse_by_record(
    spark: SparkSession, paths: list[str], layout: StructType, options: dict
) -> DataFrame:
    fields = from_csv(
        "record", layout.toDDL(), {name: str(value) for name, value in options.items()}
    )
    return read_multiline_records(spark, paths).select(inline(array(fields)), "path")


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    lines_df = spark.read.text(list(paths), recursiveFileLookup=True).where(
        "trim(value) != ''"
    )
    return lines_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line_no",
        "value AS line",
    ).withColumn("n_fields", evaluate_once(coalesce(count_fields(col("line")), lit(0))))


def _read_first_line(spark: SparkSession, paths: Sequence[str]) -> list[Row]:
    """Return the ``path`` and ``header`` of one file, or an empty list if all files are blank."""
    return (
        _read_lines(spark, paths)
        .select("path", parse_header(col("line")).alias("header"))
        .take(1)
    )


def _inspect(
    spark: SparkSession,
    paths: Sequence[str],
    required: Sequence[str],
    is_fragment: Column,
) -> list[Row]:
    """Return one summary row per file, sorted by ``path``.

    Each row has the ``header`` (if it may contain the ``required`` columns), ``is_plain`` (all lines are records with
    the same field count), ``width`` (the field count of non-fragment lines, if consistent), ``damaged`` (the start of
    the first malformed record) and ``last_block`` (the last block's byte offset). Only fragments and header candidates
    are retained individually, so map-side aggregation collapses all other lines into one row per file and task.
    """
    retained_line = when(
        is_fragment | _may_be_header(col("line"), required), col("line")
    ).alias("line")
    fragment_no = when(is_fragment, col("line_no")).alias("fragment_no")
    grouped_lines = _read_lines(spark, paths).groupBy(
        "path", "block", "n_fields", retained_line, fragment_no
    )
    records_df = _merge_multiline_records(
        grouped_lines.agg(F.min("line_no").alias("line_no"))
    )
    width = F.max(expr("if(record_no IS NULL AND fewest = most, most, NULL)")).over(
        Window.partitionBy("path")
    )
    is_malformed = ~count_fields(col("text")).eqNullSafe(col("width"))
    file_stats_df = (
        records_df.withColumn("width", width)
        .groupBy("path", "width")
        .agg(
            parse_header(F.min("first")["line"]).alias("header"),
            expr("min(fewest) = max(most) AS is_plain"),
            min_by(
                left("text", lit(_EXCERPT_CHARS)), when(is_malformed, col("record_no"))
            ).alias("damaged"),
            F.max("last_block").alias("last_block"),
        )
    )
    return sorted(file_stats_df.collect())


def _may_be_header(line: Column, column_names: Sequence[str]) -> Column:
    """Flag header candidates. The length check lets most records skip the regex search for the longest column name."""
    # Avoid ``lower``, which makes every executor spend seconds loading Unicode tables.
    return (octet_length(line) >= len(",".join(column_names))) & line.rlike(
        rf"(?iu)\Q{max(column_names, key=len)}\E"
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate fragments into ``text`` while a quote is open. A file's other lines share a null ``record_no``."""
    running_window = (
        Window.partitionBy("path")
        .orderBy(*_LINE_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_fragment = col("fragment_no").isNotNull()
    line_struct = struct(*_LINE_ORDER, "line")
    n_quotes = when(is_fragment, regexp_count("line", lit('"')))
    return (
        lines_df.withColumn(
            "begins_record", (F.sum(n_quotes).over(running_window) - n_quotes) % 2 == 0
        )
        .withColumn(
            "record_no",
            when(is_fragment, count_if("begins_record").over(running_window)),
        )
        .groupBy("path", "record_no")
        .agg(
            array_join(
                sort_array(collect_list(when(is_fragment, line_struct)))["line"], "\n"
            ).alias("text"),
            F.min(line_struct).alias("first"),
            F.min("n_fields").alias("fewest"),
            F.max("n_fields").alias("most"),
            F.max("block").alias("last_block"),
        )
    )


def _require_well_formed(file: Row, n_fields: int) -> None:
    if file.damaged is not None:
        raise MalformedFileError(unquote(file.path), file.damaged, n_fields)
