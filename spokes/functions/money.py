"""Exact money arithmetic on decimal columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,4)"
LINE_MONEY = "decimal(38,6)"


def line_total() -> Column:
    """unit_price * order_qty * (1 - unit_price_discount), exact (scale 6)."""
    return F.col("unit_price") * F.col("order_qty") * (F.lit(1) - F.col("unit_price_discount"))


def line_amount() -> Column:
    """unit_price * order_qty, ignoring the discount (decimal(30,4))."""
    return (F.col("unit_price") * F.col("order_qty")).cast("decimal(30,4)")


def money_sum(col: Column | str, dtype: str = MONEY) -> Column:
    """Exact sum returned as a wide decimal."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(dtype)
