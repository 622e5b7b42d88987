"""Exact decimal arithmetic as SQL strings, usable in both DataFrames and view definitions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_exprs(**expressions: str) -> list[Column]:
    """Return one column per SQL expression, aliased to its keyword name."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def ratio(numerator: str, denominator: str, precision: int = 18, scale: int = 2) -> str:
    """Return SQL for the exact quotient, rounded half away from zero; null on division by zero.

    Decimal division rounds, so casting its result would round twice. Truncating one digit past
    ``scale`` keeps exactly the digit that the cast needs.
    """
    digits = scale + 1
    truncated = f"CAST({numerator} AS DECIMAL(28,2)) * {10**digits} DIV nullif({denominator}, 0)"
    return f"CAST(({truncated}) * {Decimal(1).scaleb(-digits):f} AS DECIMAL({precision},{scale}))"


def percent(part: str, total: str, precision: int = 10) -> str:
    """Return SQL for ``part`` as a percentage of ``total`` (2 decimals); null if ``total`` is 0."""
    return ratio(f"100 * ({part})", total, precision)


def percent_of_total(measure: str) -> str:
    """Return SQL for a group's aggregate as a percentage of the grand total.

    Uses an unpartitioned window, so it is only suitable for reports with few groups.
    """
    return percent(measure, f"sum({measure}) OVER ()")


def mean(value: str, precision: int = 10, scale: int = 2) -> str:
    """Return SQL for the exact mean of non-null values. Spark's ``avg`` of integers is a float."""
    return ratio(f"sum({value})", f"count({value})", precision, scale)


def money_total(amount: str) -> str:
    """Return SQL that sums a monetary amount, treating nulls and empty groups as 0."""
    return f"CAST(coalesce(sum({amount}), 0) AS DECIMAL(18,2))"
