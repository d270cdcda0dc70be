"""The sales fact load: repeated loads, rejected lines, and lines whose order arrives later."""

from __future__ import annotations

import uuid

from spokes.plans import sales_facts
from spokes.sources import read_table
from spokes.sources.snapshots import SnapshotStore, job_root
from spokes.sources.tables import table_path

INPUTS = ["order_lines", "order_headers", "customer_accounts", "person_extracts", "products"]


def store_of(spark, folder):
    return SnapshotStore(spark, job_root(spark, "sales_facts", *[table_path(folder, name) for name in INPUTS]))


def test_lines_are_facts_or_rejects_and_late_orders_count(spark, odd_dir, tmp_path):
    folder = f"{tmp_path}/{uuid.uuid4().hex}"
    for name in INPUTS:
        rows = read_table(spark, odd_dir, name)
        (rows.filter("sales_order_id % 3 != 0") if name == "order_headers" else rows).write.parquet(f"{folder}/{name}.parquet")
    distinct = read_table(spark, odd_dir, "order_lines").select("sales_order_detail_id").distinct().count()

    first = sales_facts.sales_fact_load(spark, folder).count()
    store = store_of(spark, folder)
    rejected = sales_facts.rejects(store)
    assert first + rejected.count() == distinct
    assert not rejected.filter("reason = 'no order header' and sales_order_id % 3 = 0").isEmpty()

    assert sales_facts.sales_fact_load(spark, folder).count() == first  # nothing new, nothing twice
    read_table(spark, odd_dir, "order_headers").filter("sales_order_id % 3 = 0").write.mode("append").parquet(f"{folder}/order_headers.parquet")
    late = sales_facts.sales_fact_load(spark, folder)
    whole = sales_facts.sales_fact_load(spark, odd_dir)
    assert late.count() > first
    assert sorted(map(repr, late.collect())) == sorted(map(repr, whole.collect()))
    assert late.count() + sales_facts.rejects(store).count() == distinct
