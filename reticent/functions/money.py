"""Exact arithmetic on monetary amounts with four decimal places."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(19,4)"
WIDE_MONEY = "decimal(38,4)"
SMALLEST_AMOUNT = "0.0001"


def truncated_mean(total: str, count: str, result_type: str = MONEY) -> Column:
    """Return `total / count` truncated toward zero to four decimals, or null if `count` is zero.

    Spark rounds decimal quotients and its integer division overflows past 64 bits. Subtracting
    the remainder first makes the division exact, which avoids both problems.
    """
    divisor = f"nullif({count}, 0)"
    divisible_total = f"({total}) - ({total}) % ({divisor} * {SMALLEST_AMOUNT})"
    return F.expr(f"CAST(({divisible_total}) / {divisor} AS {result_type})")


def total_difference(mean_a: str, size_a: str, mean_b: str, size_b: str) -> Column:
    """Return group A's total minus group B's, reconstructed from published means and sizes."""
    return F.expr(
        f"CAST(({mean_a}) * ({size_a}) - ({mean_b}) * ({size_b}) AS {WIDE_MONEY})"
    )


def truncation_error(total_size: str) -> Column:
    """Return the error bound for totals reconstructed from truncated means over `total_size` rows."""
    return F.expr(f"CAST(({total_size}) * {SMALLEST_AMOUNT} AS {MONEY})")


def band_number(amount: str, width: int) -> Column:
    """Return the fixed-width bucket index of `amount`. Negative amounts get negative indices."""
    return F.expr(f"CAST(floor(({amount}) / {width}) AS bigint)")


def money_from_double(value: str) -> Column:
    """Cast a floating-point amount to `MONEY`, returning null if it is NaN or out of range."""
    return F.expr(f"if(abs({value}) < 1e14, CAST({value} AS {MONEY}), NULL)")
