"""Stock-checked inserts against a one-request-at-a-time model, and the written tables."""

from __future__ import annotations

import decimal
import functools
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from spokes.operators import maintenance as ops
from spokes.plans import maintenance, stored_orders
from spokes.sources import read_table
from spokes.sources.parts import PartedTable, store_table


def serial_inserts(data_dir: str) -> dict[int, tuple]:
    """The plain loop: one request at a time, in request id order."""
    con = duckdb.connect()
    inv = con.execute(f"SELECT product_id, quantity FROM '{data_dir}/inventory.parquet'").fetchall()
    rows: dict[int, list[int]] = {}
    for product, qty in inv:
        rows.setdefault(product, []).append(qty)
    prices = dict(con.execute(f"SELECT product_id, list_price FROM '{data_dir}/products.parquet'").fetchall())
    reqs = con.execute(
        f"SELECT request_id, product_id, order_qty, unit_price, unit_price_discount "
        f"FROM '{data_dir}/line_requests.parquet' WHERE action = 'insert' ORDER BY request_id"
    ).fetchall()
    out = {}
    for rid, product, qty, price, disc in reqs:
        stock = rows.get(product)
        if product is None or qty is None or qty <= 0:
            out[rid] = ("invalid", None, None, min(stock) if stock else None)
            continue
        if not stock or min(stock) >= qty:
            if stock:
                rows[product] = [q - qty for q in stock]
            applied = price if price is not None else prices.get(product)
            out[rid] = ("accepted", applied, disc if disc is not None else decimal.Decimal("0.00"),
                        min(rows[product]) if stock else None)
        else:
            out[rid] = ("insufficient_stock", None, None, min(stock))
    return out


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_inserts_equal_serial_model(spark, sf_dir, odd_dir, which):
    data_dir = sf_dir if which == "sf" else odd_dir
    got = {r.request_id: (r.status, r.unit_price, r.unit_price_discount, r.min_stock_after)
           for r in maintenance.order_line_inserts(spark, data_dir).collect()}
    want = serial_inserts(data_dir)
    assert got == want
    assert {s for s, *_ in got.values()} >= {"accepted"}


def test_inserts_in_small_buckets_equal_one_bucket(spark, odd_dir):
    lines = read_table(spark, odd_dir, "order_lines")
    inv = read_table(spark, odd_dir, "inventory")
    products = read_table(spark, odd_dir, "products")
    reqs = read_table(spark, odd_dir, "line_requests").filter("action = 'insert'")
    one, _, inv_one = ops.insert_lines(lines, inv, products, reqs)
    many, _, inv_many = ops.insert_lines(lines, inv, products, reqs, bucket_bits=3)
    assert sorted(one.collect()) == sorted(many.collect())
    assert sorted(inv_one.collect()) == sorted(inv_many.collect())


def test_insert_writes_lines_and_stock(spark):
    # Made-up tables: product 1 has two stock rows (5 and 3), product 2 none.
    lines = spark.createDataFrame(
        [(10, 100, None, 1, 1, 1, decimal.Decimal("2.0000"), decimal.Decimal("0.00"), None)],
        "sales_order_detail_id long, sales_order_id long, carrier_tracking_number string, order_qty int, "
        "product_id long, special_offer_id int, unit_price decimal(19,4), unit_price_discount decimal(5,2), "
        "modified_date timestamp_ntz",
    )
    inv = spark.createDataFrame([(1, 1, 5), (1, 2, 3)], "product_id long, location_id int, quantity int")
    products = spark.createDataFrame([(1, decimal.Decimal("9.5")), (2, decimal.Decimal("1"))], "product_id long, list_price decimal(19,4)")
    reqs = spark.createDataFrame(
        [(1, None, 100, 1, None, 4, None), (2, None, 100, 1, None, 2, None), (3, None, 100, 1, None, 1, None),
         (4, None, 101, 2, None, 50, None), (5, None, 101, 1, None, 0, None)],
        "request_id long, received_at timestamp_ntz, sales_order_id long, product_id long, unit_price decimal(19,4), "
        "order_qty int, unit_price_discount decimal(5,2)",
    )
    statuses, new_lines, new_inv = ops.insert_lines(lines, inv, products, reqs)
    got = {r.request_id: (r.status, r.min_stock_after) for r in statuses.collect()}
    # 4 > 3 is rejected, 2 fits (3 -> 1), 1 fits (1 -> 0), no-stock product always passes, 0 units is invalid.
    assert got == {1: ("insufficient_stock", 3), 2: ("accepted", 1), 3: ("accepted", 0),
                   4: ("accepted", None), 5: ("invalid", 0)}
    assert sorted(r.quantity for r in new_inv.collect()) == [0, 2]
    ids = sorted(r.sales_order_detail_id for r in new_lines.collect())
    assert ids == [10, 11, 12, 13]


def test_update_then_delete_statuses(spark, odd_dir):
    upd = {r.status for r in maintenance.order_line_updates(spark, odd_dir).collect()}
    assert upd <= {"updated", "not_found"}
    dele = maintenance.order_line_deletes(spark, odd_dir)
    assert dele.filter("status = 'deleted' AND lines_removed = 0").count() == 0


CHANGES = {
    "order_line_inserts": "insert",
    "order_line_updates": "update",
    "order_line_deletes": "delete",
    "order_cancellations": "cancel_order",
}


def whole_table_change(spark, data_dir, job):
    """The tables after a job, worked out on whole tables."""
    lines, inventory, headers, products = (read_table(spark, data_dir, t) for t in ("order_lines", "inventory", "order_headers", "products"))
    requests = read_table(spark, data_dir, "line_requests").filter(F.col("action") == CHANGES[job])
    if job == "order_line_inserts":
        return dict(zip(("order_lines", "inventory"), ops.insert_lines(lines, inventory, products, requests)[1:]))
    if job == "order_line_updates":
        return dict(zip(("order_lines", "inventory"), ops.update_lines(lines, inventory, requests)[1:]))
    if job == "order_line_deletes":
        return {"order_lines": ops.delete_lines(lines, requests)[1]}
    return dict(zip(("order_lines", "order_headers"), ops.cancel_orders(lines, headers, requests)[1:]))


@pytest.mark.parametrize("job", CHANGES)
def test_jobs_write_only_the_parts_of_their_requests(spark, odd_dir, tmp_path, monkeypatch, job):
    for name in ("order_lines", "inventory", "order_headers", "products"):
        read_table(spark, odd_dir, name).write.parquet(f"{tmp_path}/{name}.parquet")
    # The twenty requests with the lowest order ids, so that most parts have none.
    some = read_table(spark, odd_dir, "line_requests").filter(F.col("action") == CHANGES[job]).orderBy("sales_order_id", "request_id").limit(20)
    some.write.parquet(f"{tmp_path}/line_requests.parquet")
    monkeypatch.setattr(stored_orders, "store_table", functools.partial(store_table, rows_per_part=300))
    data_dir = str(tmp_path)
    getattr(maintenance, job)(spark, data_dir)
    store = maintenance.job_store(spark, data_dir, job)
    after = {name: PartedTable(**info) for name, info in store.info(store.latest())["tables"].items()}
    want = whole_table_change(spark, data_dir, job)
    assert after.keys() == want.keys()
    for name, table in after.items():
        assert Counter(table.read(spark).collect()) == Counter(want[name].collect())
    before, lines = stored_orders.stored_table(spark, data_dir, "order_lines"), after["order_lines"]
    kept = [part for part, folder in before.folders.items() if lines.folders.get(part) == folder]
    assert len(kept) > len(before.folders) / 2
    assert Counter(before.read(spark).collect()) == Counter(read_table(spark, data_dir, "order_lines").collect())
