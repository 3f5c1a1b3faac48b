"""Numeric parsing for dirty columns. Null, non-finite and unparsable values are treated as missing.

The ``*_sql`` functions take and return SQL strings, so that a wide projection is built in a single JVM call.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, lit, log, signum, when
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
)

# A plain cast is too lenient: it also accepts "1d", "0x1p3", "inf" and strings padded with control characters.
DECIMAL_PATTERN = (
    r"^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
INTEGER_PATTERN = r"^ *+[+-]?+[0-9]++ *+\z"

TYPES_BY_WIDTH = ("int", "bigint", "double", "string")

# Matches the error message that an unsafe cast raises inside a task.
UNSAFE_CAST_PATTERN = re.compile(r"unfit value <[^>]*> for <[^>]+>")

_NOT_FINITE = "'NaN', 'Infinity', '-Infinity', 'Inf', '-Inf'"
_BLOCKS_PER_LOG_UNIT = 128
_LOG_OF_SMALLEST_DOUBLE = -745


def finite_sql(value: str) -> str:
    """Build SQL that replaces NaN and infinite doubles with null. Relies on infinity times 0 being NaN."""
    return f"nanvl({value} + {value} * 0, NULL)"


def parse_decimal_sql(text: str) -> str:
    """Build SQL that parses ``text`` as a finite double, or null if invalid.

    Accepts ASCII digits with an optional sign, decimal point and exponent.
    """
    return finite_sql(
        f"if({text} RLIKE r'{DECIMAL_PATTERN}', try_cast({text} AS double), NULL)"
    )


def parse_integer_sql(text: str, integer_type: str = "int") -> str:
    """Build SQL that parses optionally signed ASCII digits as an integer, or null if invalid or out of range."""
    return f"if({text} RLIKE r'{INTEGER_PATTERN}', try_cast({text} AS {integer_type}), NULL)"


def to_double_sql(field: StructField) -> str:
    """Build SQL that converts a string or numeric column to double, with null for missing values."""
    if isinstance(field.dataType, StringType):
        return parse_decimal_sql(f"`{field.name}`")
    value = f"double(`{field.name}`)"
    return value if isinstance(field.dataType, IntegralType) else finite_sql(value)


def safe_cast_sql(field: StructField, target_type: DataType) -> str:
    """Build SQL that casts a column to ``target_type`` without silent data loss.

    Numeric casts accept any decimal notation, so ``7.0`` and `` 7`` both become the integer 7. Non-numeric strings
    become null. The query fails on a number that the integer type cannot represent, or on an invalid date or time.
    """
    name = f"`{field.name}`"
    type_name = target_type.simpleString()
    if field.dataType == target_type or isinstance(target_type, StringType):
        return f"CAST({name} AS {type_name})"
    text = f"string({name})"
    cast_expr = f"try_cast(string({name}) AS {type_name})"
    error_expr = f"raise_error(concat('unfit value <', left({text}, 40), '> for <{field.name} {type_name}>'))"
    if isinstance(target_type, IntegralType):
        decimal_expr = f"try_cast({text} AS decimal(38, 18))"
        integer_expr = (
            f"if({decimal_expr} % 1 = 0, try_cast({decimal_expr} AS {type_name}), NULL)"
        )
        return f"coalesce({cast_expr}, if({text} RLIKE r'{DECIMAL_PATTERN}', coalesce({integer_expr}, {error_expr}), NULL))"
    if isinstance(target_type, NumericType):
        is_number = f"{text} RLIKE r'{DECIMAL_PATTERN}' OR {text} IN ({_NOT_FINITE})"
        return (
            f"if({is_number}, {cast_expr}, NULL)"
            if field.dataType == StringType()
            else f"CAST({name} AS {type_name})"
        )
    return f"if(trim({text}) != '', coalesce({cast_expr}, {error_expr}), NULL)"


def type_width(text: Column) -> Column:
    """Return the index in ``TYPES_BY_WIDTH`` of the narrowest type that can represent ``text``."""
    integer_width = when(text.try_cast("int").isNotNull(), 0).when(
        text.try_cast("bigint").isNotNull(), 1
    )
    # Digits, signs, decimal points and spaces all sort before letters, so most non-numeric strings skip the regex.
    is_decimal = (text < "A") & text.rlike(DECIMAL_PATTERN)
    return (
        when(
            is_decimal,
            coalesce(when(text.rlike(INTEGER_PATTERN), integer_width), lit(2)),
        )
        .when(text.isin("NaN", "Infinity"), 2)
        .otherwise(3)
    )


def magnitude_bin(value: Column) -> Column:
    """Assign a value to a log-scale bin. Bins have a relative width under 1% and are numbered in value order.

    The bin edges are fixed, so no pass over the data is needed to compute them, and all finite doubles map to
    fewer than 400,000 bins.
    """
    abs_bin = ceil((log(F.abs(value)) - _LOG_OF_SMALLEST_DOUBLE) * _BLOCKS_PER_LOG_UNIT)
    return when(value == 0, 0).otherwise(signum(value).cast("bigint") * abs_bin)
