"""Ordered computations: interval merging, running-sum cutoffs, moving frames.

Ordered work is never done in one task over a whole key: interval merging
first collapses each key to one row per distinct start, and running-sum
cutoffs go through coarse buckets (days) whose sums are independent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(df: DataFrame, key: str, start: Column, end: Column) -> DataFrame:
    """Merge each key's closed intervals that overlap or touch (start <= latest end so far).

    Returns key, period_start, period_end, members. Intervals are first
    collapsed to one row per (key, start), bounding each key's window by the
    number of distinct starts (for dates: calendar days).
    """
    spans = df.groupBy(key, start.alias("_s")).agg(F.max(end).alias("_e"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(key).orderBy("_s")
    reach = F.max("_e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn("_brk", F.when(reach.isNull() | (F.col("_s") > reach), 1).otherwise(0))
    grouped = flagged.withColumn("_period", F.sum("_brk").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy(key, "_period").agg(
        F.min("_s").alias("period_start"), F.max("_e").alias("period_end"), F.sum("_n").alias("members")
    ).drop("_period")


def last_within_budget(
    items: DataFrame,
    budgets: DataFrame,
    key: str,
    bucket: str,
    order: Sequence[str],
    amount: str,
    item_id: str,
    budget: str,
) -> DataFrame:
    """Per key, the last item whose running ``amount`` stays within the key's ``budget``.

    Items are served by ``order`` (``bucket`` must be its leading, coarse part;
    rows tying on the whole order are served together). Two levels keep every
    sort small even for a key holding most items:

    1. amounts per (key, bucket) and a running sum over buckets locate the
       bucket where the budget runs out;
    2. a running sum over that one bucket's items, offset by the earlier
       buckets, finds the item; if none of them fits, the answer is the
       previous bucket's last item.

    Returns key, budget, item_id, and ``covered`` (the running amount). Keys
    whose first item exceeds the budget get no row. Amounts must be >= 0.
    """
    last_item = F.max(F.struct(*[F.col(c) for c in order], F.col(item_id).alias("_id")))
    per_bucket = items.groupBy(key, bucket).agg(F.sum(amount).alias("_units"), last_item.alias("_last"))
    w_bucket = Window.partitionBy(key).orderBy(bucket)
    buckets = per_bucket.join(budgets.select(key, budget), key).select(
        key, bucket, budget,
        (F.sum("_units").over(w_bucket.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_units")).alias("_before"),
        F.lag("_last").over(w_bucket).alias("_prev_last"),
    )
    crossing = (
        buckets.filter(F.col("_before") <= F.col(budget))
        .groupBy(key)
        .agg(F.max_by(F.struct(bucket, "_before", budget, "_prev_last"), F.col(bucket)).alias("_c"))
        .select(key, "_c.*")
    )
    in_bucket = items.join(crossing.select(key, bucket, "_before", budget), [key, bucket])
    w_item = Window.partitionBy(key).orderBy(*order)
    running = in_bucket.withColumn("_covered", F.col("_before") + F.sum(amount).over(w_item))
    best = (
        running.filter(F.col("_covered") <= F.col(budget))
        .groupBy(key)
        .agg(F.max_by(F.struct(F.col(item_id).alias("_id"), "_covered"), F.col("_covered")).alias("_r"))
    )
    return crossing.join(best, key, "left").select(
        key,
        budget,
        F.coalesce(F.col("_r._id"), F.col("_prev_last._id")).alias(item_id),
        F.when(F.col("_r").isNotNull(), F.col("_r._covered"))
        .when(F.col("_prev_last").isNotNull(), F.col("_before"))
        .cast("bigint")
        .alias("covered"),
    ).filter(F.col(item_id).isNotNull())


def moving_sum_rows(df: DataFrame, order: str, value: str, rows: int, alias: str) -> DataFrame:
    """Sum of ``value`` over the current and ``rows - 1`` preceding rows, plus the row position.

    An unpartitioned window: use it only on pre-aggregated input of bounded
    size (one row per day, say).
    """
    w = Window.orderBy(order)
    return df.select(
        "*",
        F.sum(value).over(w.rowsBetween(-(rows - 1), 0)).alias(alias),
        F.row_number().over(w).alias("_position"),
    )
