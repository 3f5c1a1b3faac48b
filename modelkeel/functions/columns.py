"""Column expression helpers shared by several operators."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, from_json, lit, trunc


def nested_literal(value: list | tuple | dict, data_type: str) -> Column:
    """Build a single literal from a possibly nested list or dict. ``lit`` would create one plan node per element."""
    return from_json(lit(json.dumps(value)), data_type)


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expression once per row, regardless of how many downstream filters and projections use it.

    Catalyst's predicate pushdown inlines the expressions a filter depends on, which recomputes expensive ones.
    Wrapping the expression in a generator blocks the pushdown.
    """
    return explode(array(expr))


def parameter_columns(*param_sets: Mapping[str, float]) -> Column:
    """Expand numeric parameters into named columns to select alongside others, with one row per parameter set.

    Numeric literals are inlined into generated code, so each model would need its own compilation and JIT warm-up.
    Passing the parameters as columns keeps the generated code identical across models.
    """
    # Casts are nullable. ``coalesce`` removes the resulting null checks from the generated code.
    rows = [
        ", ".join(
            f"coalesce(double('{value}'), 0) AS `{name}`"
            for name, value in params.items()
        )
        for params in param_sets
    ]
    return F.expr(f"inline(array({', '.join(f'struct({row})' for row in rows)}))")


def month_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(col(timestamp_col).cast("date"), "month")


def week_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return trunc(col(timestamp_col).cast("date"), "week")
