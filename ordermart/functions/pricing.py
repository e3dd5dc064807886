"""Line amounts, margins, ratios and repeatable money sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnLike = str | Column

# Money sums go through this decimal so that the total does not depend on the
# order in which rows meet (a plain double sum does).
SUM_DECIMAL = T.DecimalType(28, 6)


def _c(col: ColumnLike) -> Column:
    return F.col(col) if isinstance(col, str) else col


def gross_amount(quantity: ColumnLike, unit_price: ColumnLike) -> Column:
    """quantity x unit price, DECIMAL(23,2)."""
    return _c(quantity) * _c(unit_price)


def discount_factor(discount_pct: ColumnLike) -> Column:
    """1 - discount/100 as a double; a missing discount counts as 0."""
    return F.lit(1) - F.coalesce(_c(discount_pct), F.lit(0)) / F.lit(100)


def net_amount(gross: ColumnLike, discount_pct: ColumnLike) -> Column:
    """Gross after discount, as a double; a rejected discount means full price."""
    return _c(gross) * discount_factor(discount_pct)


def margin_pct(list_price: ColumnLike, cost_price: ColumnLike) -> Column:
    """(list - cost) / list x 100 rounded to 2 places; NULL when list is 0."""
    lp = _c(list_price)
    return F.round((lp - _c(cost_price)) / F.nullif(lp, F.lit(0)) * F.lit(100), 2)


def effective_margin(margin: ColumnLike, discount_pct: ColumnLike) -> Column:
    return _c(margin) * discount_factor(discount_pct)


def safe_ratio(numerator: ColumnLike, denominator: ColumnLike, scale: float = 1) -> Column:
    """numerator / denominator x scale, NULL when the denominator is 0."""
    ratio = _c(numerator) / F.nullif(_c(denominator), F.lit(0))
    return ratio * F.lit(scale) if scale != 1 else ratio


def money_sum(col: ColumnLike) -> Column:
    """Sum of a double money column, repeatable across partitionings.

    Each value is held to six decimals, summed exactly and returned as a
    double; NULL only when every value is NULL.  A non-finite value cannot be
    held and counts as NULL instead of failing the job.
    """
    return F.sum(_c(col).try_cast(SUM_DECIMAL)).cast(T.DoubleType())


def money_sum_where(cond: Column, col: ColumnLike) -> Column:
    """Sum over rows meeting ``cond``; other rows add 0, so the result is
    NULL only when every row meets ``cond`` with a NULL value."""
    return F.sum(F.when(cond, _c(col).try_cast(SUM_DECIMAL)).otherwise(F.lit(0))).cast(
        T.DoubleType())


def sum_where(cond: Column, col: ColumnLike) -> Column:
    """Exact sum of a decimal or integer column where ``cond`` holds, others adding 0."""
    return F.sum(F.when(cond, _c(col)).otherwise(F.lit(0)))
