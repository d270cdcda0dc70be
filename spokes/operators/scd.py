"""Slowly changing dimension loads, one source extract at a time.

Each loader is a pure function from the old dimension (and one extract) to the
new dimension; the caller writes the result as a new snapshot. Every load joins
the extract with the dimension on the business key. Types 2, 4 and 6 keep all
versions in one table, so their loads read and write the whole history.

Both sides of these joins grow with the number of persons, and a stored table takes many times its file size in memory.
So all joins are asked to merge sorted rows; none is sent whole through the driver.

Change detection follows the classic comparison ``old <> new``: a change to or
from NULL is not a change (types 1, 2, 3, 6). Type 4 compares against the
latest history value with NULL read as -1, so a change from NULL is seen and a
change to NULL is not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.operators.keys import assign_surrogate_keys
from spokes.session import work_root


def _src(source: DataFrame, key: str, attrs: Sequence[str], tracked: str) -> DataFrame:
    """One row per key: copies within an extract are identical."""
    return source.select(key, *attrs, tracked).dropDuplicates([key]).hint("merge")


def _differs(old: Column, new: Column) -> Column:
    return old.isNotNull() & new.isNotNull() & (old != new)


def _next_key_base(dim: DataFrame, sk: str) -> Column:
    return F.coalesce(dim.agg(F.max(sk)).scalar(), F.lit(0).cast("bigint"))


def scd0_load(dim: DataFrame, source: DataFrame, key: str, attrs: Sequence[str], tracked: str) -> DataFrame:
    """Type 0: add unseen keys; never change a loaded row."""
    src = _src(source, key, attrs, tracked)
    return dim.unionByName(src.join(dim.select(key), key, "left_anti"))


def scd1_load(dim: DataFrame, source: DataFrame, key: str, attrs: Sequence[str], tracked: str) -> DataFrame:
    """Type 1: add unseen keys; overwrite only the tracked column when it changes."""
    src = _src(source, key, attrs, tracked).alias("s")
    present = F.col("d._present").isNotNull()
    j = dim.withColumn("_present", F.lit(True)).alias("d").join(src, key, "full")
    value = F.when(~present, F.col("s." + tracked)).when(
        _differs(F.col("d." + tracked), F.col("s." + tracked)), F.col("s." + tracked)
    ).otherwise(F.col("d." + tracked))
    return j.select(
        key,
        *[F.when(present, F.col("d." + a)).otherwise(F.col("s." + a)).alias(a) for a in attrs],
        value.alias(tracked),
    )


def scd2_load(
    dim: DataFrame,
    source: DataFrame,
    as_of,
    key: str,
    attrs: Sequence[str],
    tracked: str,
    sk: str = "sk",
) -> DataFrame:
    """Type 2: close the current row on change and open a new current row.

    Columns: sk, key, attrs, tracked, start_date, end_date, is_current.
    """
    src = _src(source, key, attrs, tracked).alias("s")
    at = F.lit(as_of).cast("timestamp_ntz")
    joined = src.join(dim.filter("is_current").alias("d"), key, "left")
    changed = F.col("d." + sk).isNull() | _differs(F.col("d." + tracked), F.col("s." + tracked))
    opened = joined.filter(changed).select(
        F.col(key), *[F.col("s." + a).alias(a) for a in [*attrs, tracked]],
        at.alias("start_date"), F.lit(None).cast("timestamp_ntz").alias("end_date"), F.lit(True).alias("is_current"),
    )
    # Numbering writes the new rows out, so the join above runs once.
    opened = assign_surrogate_keys(opened, sk, [key], _next_key_base(dim, sk))
    closing = F.col("is_current") & F.col("_replaced").isNotNull()
    old = dim.join(opened.select(key, F.lit(True).alias("_replaced")).hint("merge"), key, "left").withColumns(
        {"end_date": F.when(closing, at).otherwise(F.col("end_date")), "is_current": F.col("is_current") & ~closing}
    )
    return old.select(*dim.columns).unionByName(opened.select(*dim.columns))


def scd3_load(
    dim: DataFrame,
    source: DataFrame,
    key: str,
    attrs: Sequence[str],
    tracked: str,
    current: str,
    previous: str,
) -> DataFrame:
    """Type 3: on change, previous takes current and current takes the new value."""
    src = _src(source, key, attrs, tracked).alias("s")
    j = dim.withColumn("_present", F.lit(True)).alias("d").join(src, key, "full")
    present = F.col("d._present").isNotNull()
    changed = present & _differs(F.col("d." + current), F.col("s." + tracked))
    return j.select(
        key,
        *[F.when(present, F.col("d." + a)).otherwise(F.col("s." + a)).alias(a) for a in attrs],
        F.when(~present, F.col("s." + tracked)).when(changed, F.col("s." + tracked))
        .otherwise(F.col("d." + current)).alias(current),
        F.when(~present, F.lit(None).cast("int")).when(changed, F.col("d." + current))
        .otherwise(F.col("d." + previous)).alias(previous),
    )


def scd4_load(
    main: DataFrame,
    history: DataFrame,
    source: DataFrame,
    as_of,
    key: str,
    attrs: Sequence[str],
    tracked: str,
    sk: str = "history_sk",
) -> tuple[DataFrame, DataFrame]:
    """Type 4: a main table of names plus a history table of tracked values.

    New keys enter both tables. A key is Changed when the extract's value is
    non-NULL and differs from the latest (open) history value, NULL read as
    -1: its open history rows are closed, a new one is appended and its names
    are refreshed in the main table.
    """
    work_root(source.sparkSession)
    src = _src(source, key, attrs, tracked).alias("s")
    at = F.lit(as_of).cast("timestamp_ntz")
    latest = history.filter(F.col("end_date").isNull()).groupBy(key).agg(
        F.max_by(F.col(tracked), F.col("start_date")).alias("_latest")
    )
    status = (
        src.join(main.select(key, F.lit(True).alias("_in_main")), key, "left")
        .join(latest.hint("merge"), key, "left")
        .select(
            "*",
            F.when(F.col("_in_main").isNull(), F.lit("New"))
            .when(
                F.col(tracked).isNotNull() & (F.col(tracked) != F.coalesce(F.col("_latest"), F.lit(-1))),
                F.lit("Changed"),
            )
            .alias("_status"),
        )
        .filter(F.col("_status").isNotNull())
        .checkpoint(eager=True)
    )
    changed_keys = status.filter(F.col("_status") == "Changed").select(key, F.lit(True).alias("_closing"))
    closed_history = history.join(changed_keys.hint("merge"), key, "left").select(
        sk, key, tracked, "start_date",
        F.when(F.col("_closing") & F.col("end_date").isNull(), at).otherwise(F.col("end_date")).alias("end_date"),
    )
    appended = status.select(
        key, F.col(tracked), at.alias("start_date"), F.lit(None).cast("timestamp_ntz").alias("end_date")
    )
    appended = assign_surrogate_keys(appended, sk, [key], _next_key_base(history, sk))
    new_history = closed_history.unionByName(appended.select(sk, key, tracked, "start_date", "end_date"))
    refreshed = status.select(key, *[F.col(a).alias("_new_" + a) for a in attrs])
    new_main = (
        main.join(refreshed, key, "full")
        .select(key, *[F.coalesce(F.col("_new_" + a), F.col(a)).alias(a) for a in attrs])
    )
    return new_main, new_history


def scd6_load(
    dim: DataFrame,
    source: DataFrame,
    as_of,
    key: str,
    attrs: Sequence[str],
    tracked: str,
    current: str,
    previous: str,
    sk: str = "sk",
) -> DataFrame:
    """Type 6: type 2 versions that also carry the latest value on every row.

    On change the current row closes, a new current row records the value it
    replaced as ``previous``, and ``current`` is overwritten on all of the
    key's rows.
    """
    src = _src(source, key, attrs, tracked).alias("s")
    at = F.lit(as_of).cast("timestamp_ntz")
    joined = src.join(dim.filter("is_current").alias("d"), key, "left")
    changed = F.col("d." + sk).isNull() | _differs(F.col("d." + current), F.col("s." + tracked))
    opened = joined.filter(changed).select(
        F.col(key), *[F.col("s." + a).alias(a) for a in attrs],
        F.col("s." + tracked).alias(current), F.col("d." + current).alias(previous),
        at.alias("start_date"), F.lit(None).cast("timestamp_ntz").alias("end_date"), F.lit(True).alias("is_current"),
    )
    # Numbering writes the new rows out, so the join above runs once.
    opened = assign_surrogate_keys(opened, sk, [key], _next_key_base(dim, sk))
    # A replaced value is never null, so a null here means that nothing is replaced.
    old = dim.join(opened.select(key, F.col(current).alias("_new")).hint("merge"), key, "left")
    closing = F.col("is_current") & F.col("_new").isNotNull()
    old = old.withColumns({
        current: F.coalesce("_new", current), "end_date": F.when(closing, at).otherwise(F.col("end_date")), "is_current": F.col("is_current") & ~closing,
    })
    return old.select(*dim.columns).unionByName(opened.select(*dim.columns))
