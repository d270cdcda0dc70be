"""Relational building blocks: top-k, per-key picks, division, ordered string aggregation.

All of them are plain DataFrame expressions. Per-key picks use ``min_by`` /
``max_by`` aggregates rather than a window, so they combine map-side and a key
holding a large share of the rows does not end up sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows in ``order`` (make it unique to break ties), optionally ranked 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k plus a merge; the rank
    window then runs over at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def pick_per_key(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str], by: Column | str, largest: bool = False
) -> DataFrame:
    """One row per key: the ``fields`` of the row with the smallest (or largest) ``by``."""
    pick = F.max_by if largest else F.min_by
    by_col = F.col(by) if isinstance(by, str) else by
    return df.groupBy(*keys).agg(pick(F.struct(*fields), by_col).alias("_pick")).select(*keys, "_pick.*")


def dense_top_n(df: DataFrame, partition: Sequence[str], order: Column, n: int, rank_col: str) -> DataFrame:
    """Rows whose dense rank within ``partition`` is at most ``n`` (ties share a rank).

    Meant for inputs already aggregated to a bounded number of rows per group.
    """
    ranked = df.withColumn(rank_col, F.dense_rank().over(Window.partitionBy(*partition).orderBy(order)).cast("int"))
    return ranked.filter(F.col(rank_col) <= n)


def covering_keys(pairs: DataFrame, who: str, what: str, catalogue: DataFrame, size_col: str) -> DataFrame:
    """Relational division: ``who`` values whose ``what`` values cover the whole catalogue.

    ``pairs``: (who, what) rows; ``catalogue``: one column ``what``. Pairs are
    cut to the catalogue, deduplicated, counted per ``who`` and compared with
    the catalogue size (a scalar subquery). An empty catalogue gives no rows.
    """
    size = catalogue.agg(F.count(F.lit(1))).scalar()
    hits = pairs.select(who, what).join(catalogue.select(what).distinct(), what, "left_semi").distinct()
    return hits.groupBy(who).agg(F.count(F.lit(1)).alias(size_col)).filter(F.col(size_col) == size)


def string_agg(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    sep: str,
    alias: str,
    order_by: str | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Concatenate ``value`` per key with ``sep``: in ``order_by`` order (default: by value).

    With ``distinct``, each value appears once. The list per key is built from
    already grouped input, so its size is bounded by the distinct values.
    """
    if distinct:
        df = df.select(*keys, value).distinct()
    if order_by is None:
        joined = F.array_join(F.sort_array(F.collect_list(value)), sep)
    else:
        ordered = F.sort_array(F.collect_list(F.struct(F.col(order_by).alias("o"), F.col(value).alias("v"))))
        joined = F.array_join(F.transform(ordered, lambda x: x["v"]), sep)
    return df.groupBy(*keys).agg(joined.alias(alias))
