"""Helpers for aliasing SQL expressions and for overflow-safe arithmetic."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for use in `select`, `groupBy` or `agg`."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def evaluate_once(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns without letting downstream filters recompute them.

    Predicate pushdown inlines a projection's expressions into every filter that references them,
    but filters on a generator's output stay above it. A generator also starts a new method in
    generated code, which keeps each method under the JVM's size limit for JIT compilation.
    """
    fields = ", ".join(f"'{name}', {sql}" for name, sql in expressions.items())
    return rows.selectExpr("*", f"inline(array(named_struct({fields})))")


def struct(fields: Iterable[str]) -> str:
    """Build a struct expression. Structs compare field by field, with nulls first."""
    return f"struct({', '.join(fields)})"


def quote(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def floor_div(dividend: str, divisor: int) -> str:
    """Divide integers, rounding toward negative infinity."""
    return f"((({dividend}) - pmod({dividend}, {divisor})) div {divisor})"


def safe_abs(expr: str) -> str:
    """Return the absolute value, or null for the minimum bigint, which would overflow."""
    return f"if({expr} < 0, try_subtract(0, {expr}), {expr})"


def to_wide_decimal(expr: str) -> str:
    """Cast a bigint to decimal so that sums and absolute values cannot overflow."""
    return f"cast({expr} AS decimal(20))"


def total(expr: str) -> str:
    """Sum the non-null values, returning 0 if there are none and null if the final sum overflows bigint."""
    return f"try_cast(coalesce(sum({to_wide_decimal(expr)}), 0) AS bigint)"


def sum_partial_totals(subtotal: str) -> str:
    """Sum results of `total`, returning null if any of them is null or the sum overflows bigint."""
    return f"if(count({subtotal}) = count(*), {total(subtotal)}, NULL)"
