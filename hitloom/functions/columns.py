"""General-purpose helpers for building column expressions."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    from_json,
    lit,
    pmod,
    transform,
    when,
)


def alias_columns(**exprs: Column | str) -> list[Column]:
    """Alias each column or SQL expression to its keyword name, for use in ``select`` and ``agg``."""
    return [
        F.expr(f"{expr} AS `{name}`") if isinstance(expr, str) else expr.alias(name)
        for name, expr in exprs.items()
    ]


def first_match(cases: Iterable[tuple[Column, object]], default: object) -> Column:
    """Build a CASE WHEN expression that returns the first matching case's value, or ``default``."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def typed_literal(values: list | dict, data_type: str) -> Column:
    """Convert a small nested Python value to a single literal of the given type."""
    return from_json(lit(json.dumps(values)), data_type)


def null_to_false(condition: Column) -> Column:
    """Replace null with false in a boolean column."""
    return coalesce(condition, lit(False))


def null_to_zero(column: Column | str) -> Column:
    """Replace null with 0 in a numeric column."""
    return coalesce(column, lit(0))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding towards negative infinity. Unlike ``floor(a / b)``, exact for all 64-bit values."""
    return call_function("div", dividend - pmod(dividend, divisor), lit(divisor))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it for each array element."""
    return transform(array(value), lambda x: func(x))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name
