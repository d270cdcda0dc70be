"""Running values over a sorted table of any size, with no task that sees a whole group.

A window over all rows, or over a key that holds most of them, sorts them in one task. Here rows are dealt out by ranges
of key and order. Each range works out its own running values, and one row per range and key carries the total so far
into the next.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.session import checkpointed


def running(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], sums: Mapping[str, str] | None = None,
    latest: Mapping[str, str] | None = None, before: bool = False,
) -> DataFrame:
    """Add running values per key, in the order given, up to each row (or up to the one ``before`` it).

    ``sums`` and ``latest`` map new columns to the columns that they sum, or whose last non-null value they carry on.
    A sum is 0 before the first value. ``order`` should be unique within a key; otherwise rows that tie are taken in any order.
    """
    sums, latest = dict(sums or {}), dict(latest or {})
    dealt = rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    dealt = checkpointed(dealt.withColumn("_part", F.spark_partition_id()))
    inside = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    own = [F.sum(column).over(inside).alias(name) for name, column in sums.items()]
    own += [F.last(column, ignorenulls=True).over(inside).alias(name) for name, column in latest.items()]

    totals = [F.sum(column).alias(name) for name, column in sums.items()]
    totals += [F.max_by(column, F.when(F.col(column).isNotNull(), F.struct(*order))).alias(name) for name, column in latest.items()]
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = dealt.groupBy("_part", *keys).agg(*totals).select(
        F.col("_part").alias("_p"), *[F.col(key).alias(f"_k{i}") for i, key in enumerate(keys)],
        *[F.sum(name).over(earlier).alias(f"_c_{name}") for name in sums], *[F.last(name, ignorenulls=True).over(earlier).alias(f"_c_{name}") for name in latest],
    )
    same = F.col("_part") == F.col("_p")
    for i, key in enumerate(keys):
        same &= F.col(key).eqNullSafe(F.col(f"_k{i}"))
    zero = F.lit(0)
    return dealt.select("*", *own).join(carried, same).select(
        *rows.columns,
        *[(F.coalesce(name, zero) + F.coalesce(f"_c_{name}", zero)).alias(name) for name in sums],
        *[F.coalesce(name, f"_c_{name}").alias(name) for name in latest],
    )
