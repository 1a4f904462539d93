"""Building blocks for Spark SQL expressions.

The helpers in this package take and return expressions as SQL strings. These work with ``selectExpr``, ``where`` and
``spark.sql``, and a rule set with hundreds of terms is sent to the JVM in one call instead of thousands.
Values from data or configuration are always escaped with :func:`literal` before being embedded in an expression.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Escape "${...}" too, because Spark applies variable substitution even inside string literals.
_STRING_ESCAPES = (("\\", "\\\\"), ("'", "\\'"), ("${", "\\u0024{"))

_variable_counter = itertools.count()


def literal(value: str | bool | int | float | date | datetime | None) -> str:
    """Convert a Python value to an escaped SQL literal. Datetimes must be timezone-aware."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        for raw, escaped in _STRING_ESCAPES:
            value = value.replace(raw, escaped)
        return f"'{value}'"
    if isinstance(value, datetime):
        if value.tzinfo is None:
            raise ValueError(f"{value} has no time zone")
        return f"TIMESTAMP'{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, float):
        return f"{value!r}D"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"Cannot write a {type(value).__name__} as a constant")


def array_literal(values: Iterable, element_type: str = "string") -> str:
    """Build an array literal that keeps its element type even when empty."""
    return f"cast(array({', '.join(map(literal, values))}) AS array<{element_type}>)"


def struct_array_literal(rows: Iterable[Sequence], schema: str) -> str:
    """Build a literal array of structs for use with ``inline``; ``schema`` lists the ``name type`` fields."""
    structs = ", ".join(f"struct({', '.join(map(literal, row))})" for row in rows)
    return f"cast(array({structs}) AS array<struct<{schema}>>)"


def is_in(value: str, options: Iterable) -> str:
    """Build a null-safe IN predicate; false if ``value`` is null or ``options`` is empty."""
    in_list = ", ".join(map(literal, options))
    if not in_list:
        return "false"
    # Avoid coalesce for plain columns so the predicate can be pushed down to file scans.
    predicate = f"{value} IN ({in_list})"
    return (
        f"({value} IS NOT NULL AND {predicate})"
        if value.isidentifier()
        else f"coalesce({predicate}, false)"
    )


def any_of(conditions: Iterable[str]) -> str:
    """Combine ``conditions`` with OR; false when there are none."""
    return f"({' OR '.join(conditions) or 'false'})"


def all_of(conditions: Iterable[str]) -> str:
    """Combine ``conditions`` with AND; true when there are none."""
    return f"({' AND '.join(conditions) or 'true'})"


def case_when(cases: Iterable[tuple[str, str]], otherwise: str) -> str:
    """Build a CASE expression from ordered ``(condition, result)`` pairs, defaulting to ``otherwise``."""
    branches = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in cases
    )
    return f"(CASE {branches} ELSE {otherwise} END)" if branches else otherwise


def let(value: str, body: Callable[[str], str]) -> str:
    """Bind ``value`` to a variable so it is evaluated once per row, however often ``body`` references it."""
    name = f"_let{next(_variable_counter)}"
    return f"transform(array({value}), {name} -> {body(name)})[0]"


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``select`` and ``agg``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def columns(**expressions: str) -> dict[str, Column]:
    """Convert named SQL expressions to a column mapping for ``withColumns``."""
    return {name: F.expr(expression) for name, expression in expressions.items()}


def computed_once(df: DataFrame, column: str) -> DataFrame:
    """Block predicate pushdown so downstream filters do not re-evaluate an expensive derived ``column``.

    Spark pushes a filter below a projection by inlining the projected expressions. It does not push one
    through a generator, and exploding a single-element array leaves the data unchanged.
    """
    return df.withColumn(column, F.expr(f"explode(array({column}))"))
