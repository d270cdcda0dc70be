"""The whole log of order requests, applied to stored order tables.

The tables are first stored in parts by order or product. Applying the log then writes a version of its own that
holds only the parts it touched; its marker names the folders of all others. Both versions stay readable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.operators.replay import replay_requests
from spokes.plans.stored_orders import STORED, stored_tables
from spokes.sources import read_table
from spokes.sources.parts import PartedTable
from spokes.sources.snapshots import SnapshotStore, inputs_state, job_root
from spokes.sources.tables import table_path

def apply_log(spark: SparkSession, data_dir: str) -> tuple[SnapshotStore, int]:
    """Apply all requests and write statuses, order lines, headers and inventory as one version, unless that was done before.

    The marker of the version holds the tables after the log ("tables"), and those before it ("before").
    """
    paths = [table_path(data_dir, name) for name in ("line_requests", "products", *STORED)]
    store, made_from = SnapshotStore(spark, job_root(spark, "order_log", *paths)), {"inputs": inputs_state(spark, *paths)}
    if version := store.latest_made_from(made_from):
        return store, version
    before = stored_tables(spark, data_dir)
    whole = {name: table.read(spark) for name, table in before.items()}
    done = replay_requests(read_table(spark, data_dir, "line_requests"), *whole.values(), read_table(spark, data_dir, "products"))
    version = (store.latest() or 0) + 1
    changes = {
        "order_lines": (done.touched_orders, done.lines_after), "order_headers": (done.effects.filter("action = 'cancel_order'"), done.headers_after),
        "inventory": (done.touched_products, done.stock_after),
    }
    after = {}
    for name, (keys, change) in changes.items():
        parts = before[name].parts_with(keys)
        after[name] = before[name].with_parts(parts, change(before[name].read(spark, parts)), f"{store.version_dir(version)}/{name}", in_ranges=name != "inventory")
    tables = {"before": {name: table.as_info() for name, table in before.items()}, "tables": {name: table.as_info() for name, table in after.items()}}
    store.commit(version, {"statuses": done.statuses}, made_from | tables)
    return store, version


def line_request_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply inserts, updates, deletes, cancellations and look-ups in the order of their ids; one status row per request."""
    store, version = apply_log(spark, data_dir)
    return store.read(version, "statuses")


def order_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which (order, product) the request log changed, with rows, units and amount before and after it.

    Only parts that the log rewrote are read: in all others nothing changed.
    """
    store, version = apply_log(spark, data_dir)
    info = store.info(version)
    before, after = (PartedTable(**info[which]["order_lines"]) for which in ("before", "tables"))
    parts = {part for part in before.folders.keys() | after.folders.keys() if before.folders.get(part) != after.folders.get(part)}
    fields = ["order_qty", "unit_price", "unit_price_discount"]
    held = lambda table, n: table.read(spark, parts).select("sales_order_id", "product_id", *fields, F.lit(n).alias("n_before"), F.lit(1 - n).alias("n_after"))
    # Both versions of an order's lines meet in one task, so that they are shuffled once for all that follows.
    lines = held(before, 1).unionByName(held(after, 0)).repartition("sales_order_id")
    equal_rows = lines.groupBy("sales_order_id", "product_id", *fields).agg(F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after"))
    amount: Column = F.col("unit_price") * F.col("order_qty") * (1 - F.col("unit_price_discount"))
    pairs = equal_rows.groupBy("sales_order_id", "product_id").agg(
        F.bool_or(F.col("n_before") != F.col("n_after")).alias("differs"),
        *[F.sum(f"n_{when}").alias(f"rows_{when}") for when in ("before", "after")],
        *[F.coalesce(F.sum(F.col("order_qty") * F.col(f"n_{when}")), F.lit(0)).alias(f"units_{when}") for when in ("before", "after")],
        *[F.coalesce(F.sum(amount * F.col(f"n_{when}")), F.lit(0)).cast("decimal(38,6)").alias(f"amount_{when}") for when in ("before", "after")],
    )
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    return pairs.filter("differs").select(
        "sales_order_id", "product_id", change.alias("change"), *[f"{what}_{when}" for what in ("rows", "units", "amount") for when in ("before", "after")]
    )
