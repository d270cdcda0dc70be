"""Surrogate keys and key audits.

``assign_surrogate_keys`` numbers rows densely after a given start without a
single-task window. The rows are checkpointed before they are counted, so the partition
layout used for counting and for numbering is the same even if an executor is lost and
tasks rerun.

``audit_keys`` reports duplicate, NULL and orphan keys as data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokes.session import checkpointed, tasks_for


def assign_surrogate_keys(df: DataFrame, key: str, order_by: Sequence[str], start_after: Column | int = 0) -> DataFrame:
    """Add ``key`` = start_after + 1, 2, ... in ``order_by`` order (order_by must be unique).

    Rows are dealt out by ranges and checkpointed, each partition counts its rows, and a
    prefix sum of those counts gives every partition its offset, so no task sees more
    than its own range.
    """
    base = F.lit(start_after) if isinstance(start_after, int) else start_after
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = checkpointed(ordered.select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mono")))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # Position within the partition: monotonically_increasing_id is (pid << 33) + position.
    position = F.col("_mono") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    # ``offsets`` has one row per partition.
    return (
        numbered.join(F.broadcast(offsets), "_pid")
        .withColumn(key, (base + F.col("_off") + position + 1).cast("bigint"))
        .drop("_pid", "_mono", "_off")
    )


@dataclass(frozen=True)
class KeyCheck:
    """One key rule: duplicates of a column, or orphans of a column in a parent column."""

    name: str
    table: str
    column: str
    parent_table: str | None = None
    parent_column: str | None = None


AUDIT_SCHEMA = "check string, problem string, key_value bigint, rows bigint"


def audit_key(child: DataFrame, check: KeyCheck, parent: DataFrame | None = None) -> DataFrame:
    """Violations of one rule: (check, problem, key_value, rows).

    Keys that refer to a parent repeat, so they are counted before they are shuffled. Orphans are the counted
    values absent from the parent's keys (an anti join, which keeps nulls too). Keys that should be unique
    are as many as the rows, so these are dealt out to as many tasks as they need.
    """
    keys = child.select(F.col(check.column).alias("key_value"))
    count = F.count(F.lit(1)).alias("rows")
    if parent is None:
        present = keys.filter("key_value is not null").repartition(tasks_for(keys), "key_value")
        found = present.groupBy("key_value").agg(count).filter("rows > 1").unionByName(keys.filter("key_value is null").groupBy("key_value").agg(count))
    else:
        known = parent.select(F.col(check.parent_column).alias("key_value"))
        tasks = max(tasks_for(keys), tasks_for(known))
        counted = keys.groupBy("key_value").agg(count).repartition(tasks, "key_value")
        found = counted.join(known.repartition(tasks, "key_value").hint("merge"), "key_value", "left_anti")
    problem = F.when(F.col("key_value").isNull(), "null").otherwise("duplicate" if parent is None else "orphan")
    return found.select(F.lit(check.name).alias("check"), problem.alias("problem"), F.col("key_value").cast("bigint"), F.col("rows").cast("bigint"))


def audit_keys(tables: dict[str, DataFrame], checks: Sequence[KeyCheck]) -> DataFrame:
    """All violations of all rules as one DataFrame."""
    parts = [
        audit_key(
            tables[c.table].select(c.column),
            c,
            tables[c.parent_table].select(c.parent_column) if c.parent_table else None,
        )
        for c in checks
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
