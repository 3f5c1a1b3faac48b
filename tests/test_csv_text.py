"""Strict splitting of CSV lines. The damaged lines here are made up for the tests."""

import csv
import re
from itertools import product

from pyspark.sql.functions import coalesce, col, expr, size

from modelkeel.functions.csv_text import (
    count_fields,
    unescape_field_sql,
    parse_header,
    split_fields,
)
from modelkeel.sources.workspace import create_local_df

CSV_FIELD_PATTERN = r'("([^"]|"")*"|[^",]*)'


def split(spark, lines):
    """Map each line to (whether its fields could be counted, its record values, its header names)."""
    line_col = col("line")
    df = create_local_df(spark, [(line,) for line in lines], "line string").withColumn(
        "fields", split_fields(line_col)
    )
    values = expr(f"transform(fields, field -> {unescape_field_sql('field')})")
    has_valid_count = coalesce(
        count_fields(line_col) == size("fields"), count_fields(line_col).isNotNull()
    )
    return {
        row[0]: row[1:]
        for row in df.select(
            line_col, has_valid_count, values, parse_header(line_col)
        ).collect()
    }


def test_split_matches_csv_module_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a,"\\', repeat=length)
    ]

    def compute_expected(line):
        if not re.fullmatch(f"{CSV_FIELD_PATTERN}(,{CSV_FIELD_PATTERN})*", line):
            return False, None, []
        fields = next(csv.reader([line]))
        return True, [field or None for field in fields], fields

    assert split(spark, lines) == {line: compute_expected(line) for line in lines}


def test_parses_multi_megabyte_line_without_truncation(spark):
    note = 'say "hi", ' * 200_000
    valid_line = 'a,"' + note.replace('"', '""') + '"'
    actual = split(spark, [valid_line, valid_line[:-1]])
    assert actual[valid_line] == (True, ["a", note], ["a", note])
    assert actual[valid_line[:-1]] == (False, None, [])
