"""Strict CSV line parsing. A field must either contain no quotes or be fully quoted with inner quotes doubled.

Spark's CSV reader silently repairs bad quoting and assumes a single header for all input, so it can neither detect
malformed lines nor read uploads whose columns differ between files.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on lines of any length.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_FIELD_CONTENT = r'"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?+,'
_QUOTED_FIELD = r'"(?<![^,]")(?:[^"]++|"")*+"(?![^,])'


def split_fields(line: Column) -> Column:
    """Split a line into fields without enclosing quotes, or return null if malformed. Inner quotes stay doubled."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_CONTENT))
    return when(~line.contains('"'), split(line, ",")).when(line.rlike(_LINE), fields)


def count_fields(line: Column) -> Column:
    """Return the number of fields in a line, or null if it is malformed."""

    def count_if_unquoted(text: Column) -> Column:
        n_commas = octet_length(text) - octet_length(replace(text, lit(",")))
        return when(~text.contains('"'), n_commas + 1)

    # A line is well-formed if no quotes remain after stripping its fully quoted fields.
    stripped = array(regexp_replace(line, _QUOTED_FIELD, ""))
    return coalesce(count_if_unquoted(line), transform(stripped, count_if_unquoted)[0])


def unescape_field_sql(field: str) -> str:
    """Build SQL that unescapes a field returned by ``split_fields``. Empty fields become null."""
    return f"""nullif(replace({field}, '""', '"'), '')"""


def parse_header(line: Column) -> Column:
    """Parse column names from a header line. A null, empty or malformed line yields an empty array."""
    names = transform(
        split_fields(line), lambda name: replace(name, lit('""'), lit('"'))
    )
    return coalesce(when(line != "", names), array().cast("array<string>"))
