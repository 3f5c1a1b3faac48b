"""Parallel reader for large CSV files with multiline values.

A task that starts mid-file cannot tell on its own whether it is inside a quoted value. It is if and only if an odd
number of quotes precedes its block. Quotes are therefore counted per block, and continuation lines at the start of a
block are reassigned to the block where their record began. Each group holds at most one block plus one record.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    regexp_extract_all,
    sort_array,
    trim,
    when,
)

from modelkeel.sources.workspace import materialize

# Matches text up to the next unquoted carriage return.
_RECORD_PATTERN = r'(?:[^"\r]++|"[^"]*+")++'


def read_multiline_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return ``path`` and ``record`` for every non-header record. The files must have valid quoting.

    Line breaks inside values are preserved, and blank lines are skipped. Files are split on line feeds,
    so a file with CR-only line endings must fit in a single task's memory.
    """
    lines_df = spark.read.text(list(paths), lineSep="\n").selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line_no",
        "value AS line",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1 AS toggles""",
        r"btrim(value, ' \r') = '' AS is_blank",
    )
    # Block boundaries depend on the core count, which can change between scans. Materialize to keep positions stable.
    lines_df = materialize(lines_df, "csv-lines")
    assigned_df = lines_df.join(
        _compute_block_quote_state(lines_df), ["path", "block"]
    ).selectExpr(
        "path",
        "if(starts_open AND line_no <= coalesce(first_toggle, line_no), opened_in, block) AS home",
        "struct(block, line_no, line) AS placed",
        "toggles",
        "line_no <=> header_line AS is_header",
    )
    line_window = Window.partitionBy("path", "home").orderBy(
        "placed.block", "placed.line_no"
    )
    running_window, preceding_window = (
        line_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    merged_df = (
        assigned_df.withColumn(
            "begins_record", count_if("toggles").over(preceding_window) % 2 == 0
        )
        .withColumn("record_no", count_if("begins_record").over(running_window))
        .groupBy("path", "home", "record_no")
        .agg(
            sort_array(collect_list("placed"))["line"].alias("lines"),
            F.max("is_header").alias("has_header"),
        )
    )
    matches = regexp_extract_all(array_join("lines", "\n"), lit(_RECORD_PATTERN), 0)
    records = posexplode(F.filter(matches, lambda record: trim(record) != "")).alias(
        "place", "record"
    )
    return (
        merged_df.select("path", "has_header", records)
        .where("place > 0 OR NOT has_header")
        .select("path", "record")
    )


def _compute_block_quote_state(lines_df: DataFrame) -> DataFrame:
    """Determine whether each block starts inside quotes, where they open and close, and its header line, if any."""
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks_df = lines_df.groupBy("path", "block").agg(
        count_if("toggles").alias("n_toggles"),
        expr("min(line_no) FILTER (WHERE toggles) AS first_toggle"),
        expr("min(line_no) FILTER (WHERE NOT is_blank) AS first_filled"),
    )
    return blocks_df.select(
        "path",
        "block",
        "first_toggle",
        (F.sum("n_toggles").over(preceding_window) % 2 == 1).alias("starts_open"),
        F.max(expr("if(n_toggles > 0, block, NULL)"))
        .over(preceding_window)
        .alias("opened_in"),
        when(
            count("first_filled").over(preceding_window) == 0, col("first_filled")
        ).alias("header_line"),
    )
