"""The streaming insert job equals batch processing in request order, across restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from spokes.operators import maintenance as ops
from spokes.plans import maintenance
from spokes.sources import read_table
from spokes.streaming.insert_stream import run_insert_stream


def _statuses(stream, products):
    log, decided = stream.results()
    full = ops.insert_statuses(log, decided, products)
    return sorted((r.request_id, r.status, r.min_stock_after) for r in full.collect())


def test_stream_in_arrival_order_with_restart_equals_batch(spark, odd_dir):
    inv = read_table(spark, odd_dir, "inventory")
    products = read_table(spark, odd_dir, "products")
    reqs = read_table(spark, odd_dir, "line_requests")
    batch = {
        (r.request_id, r.status, r.min_stock_after)
        for r in ops.insert_lines(read_table(spark, odd_dir, "order_lines"), inv, products,
                                  reqs.filter("action = 'insert'"))[0].collect()
    }
    # Split the requests into files by arrival time, and repeat a slice of them
    # to stand for a source that delivers some requests twice.
    scratch = tempfile.mkdtemp(prefix="stream-", dir=os.environ.get("TMPDIR", "/tmp"))
    staged = reqs.withColumn("part", F.ntile(6).over(__import__("pyspark.sql").sql.Window.orderBy("received_at", "request_id")))
    staged = staged.unionByName(staged.filter("part = 2").withColumn("part", F.lit(7)))
    staged.repartition("part").write.partitionBy("part").parquet(f"{scratch}/staged")
    source = f"{scratch}/source"
    os.makedirs(source)
    parts = sorted(os.listdir(f"{scratch}/staged"), key=lambda p: int(p.split("=")[1]) if "=" in p else 0)
    parts = [p for p in parts if p.startswith("part=")]

    def feed(names):
        for name in names:
            spark.read.parquet(f"{scratch}/staged/{name}").write.mode("append").parquet(source)

    root = f"{scratch}/job"
    feed(parts[:3])
    first = run_insert_stream(spark, source, inv, root, max_files_per_trigger=1)
    seen = {r.request_id for r in first.results()[0].collect()}
    assert 0 < len(seen)
    # The job stops here; more requests arrive and it is started again.
    feed(parts[3:])
    second = run_insert_stream(spark, source, inv, root, max_files_per_trigger=1)
    got = set(_statuses(second, products))
    assert got == batch


def test_stream_plan_equals_batch_plan(spark, sf_dir):
    stream = {tuple(r) for r in maintenance.order_line_insert_stream(spark, sf_dir).collect()}
    batch = {(r.request_id, r.status, r.min_stock_after) for r in maintenance.order_line_inserts(spark, sf_dir).collect()}
    assert stream == batch


def test_changed_inventory_decides_anew(spark, odd_dir, tmp_path):
    for name in ("line_requests", "inventory", "products", "order_lines"):
        read_table(spark, odd_dir, name).write.parquet(f"{tmp_path}/{name}.parquet")
    maintenance.order_line_insert_stream(spark, str(tmp_path)).count()
    read_table(spark, odd_dir, "inventory").withColumn("quantity", F.lit(2)).write.mode("overwrite").parquet(f"{tmp_path}/inventory.parquet")
    stream = {tuple(r) for r in maintenance.order_line_insert_stream(spark, str(tmp_path)).collect()}
    batch = {(r.request_id, r.status, r.min_stock_after) for r in maintenance.order_line_inserts(spark, str(tmp_path)).collect()}
    assert stream == batch and all(left is None or left >= 0 for *_, left in stream)
