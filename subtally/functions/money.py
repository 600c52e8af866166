"""Expressions for monetary amounts. Amounts are always decimal; only ratios use floating point."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, try_divide, when

PRICE_TYPE = "decimal(10,2)"
CHARGE_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(38,2)"


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0 without widening its type."""
    return coalesce(amount, expr("0.00"))


def sum_amount(amount: Column | str, where: Column | None = None) -> Column:
    """Sum the amounts in a group, optionally filtered by `where`. Return 0 if there are none."""
    if where is not None:
        amount = when(where, col(amount) if isinstance(amount, str) else amount)
    return coalesce_zero(F.sum(amount)).cast(TOTAL_TYPE)


def sum_amount_over(amount: Column | str, window: WindowSpec) -> Column:
    """Sum the amounts over a window. Return 0 if there are none."""
    return coalesce_zero(F.sum(amount).over(window)).cast(TOTAL_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0."""
    numerator, denominator = (
        col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return try_divide(numerator.cast("double"), denominator.cast("double"))
