"""The stored order tables before and after the request log, and the parts that it writes."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from spokes.operators.replay import replay_requests
from spokes.plans import order_log
from spokes.sources import parts, read_table
from spokes.sources.parts import PartedTable, store_table
from tests.test_replay import TABLES, one_at_a_time


def test_changes_equal_the_model(spark, odd_dir):
    tables = [read_table(spark, odd_dir, name).collect() for name in TABLES]
    statuses, left, headers, _ = one_at_a_time(*tables)
    assert {r.request_id: tuple(r)[1:] for r in order_log.line_request_replay(spark, odd_dir).collect()} == statuses

    held = {"before": defaultdict(Counter), "after": defaultdict(Counter)}
    for r in tables[1]:
        held["before"][r.sales_order_id, r.product_id][r.order_qty, r.unit_price, r.unit_price_discount] += 1
    for (order, product, *fields), n in left.items():
        held["after"][order, product][tuple(fields)] += n
    want = {}
    for key in held["before"].keys() | held["after"].keys():
        old, new = held["before"][key], held["after"][key]
        if old != new:
            sums = [(sum(c.values()), sum(q * n for (q, _, _), n in c.items()), sum(((p or 0) * q * (1 - d) * n for (q, p, d), n in c.items()), Decimal(0))) for c in (old, new)]
            want[key] = ("added" if not old else "changed" if new else "removed", *(v for pair in zip(*sums) for v in pair))
    got = {(r.sales_order_id, r.product_id): tuple(r)[2:] for r in order_log.order_line_changes(spark, odd_dir).collect()}
    assert got == want and {change for change, *_ in want.values()} == {"added", "changed", "removed"}

    store, version = order_log.apply_log(spark, odd_dir)
    after = {name: PartedTable(**info).read(spark) for name, info in store.info(version)["tables"].items()}
    assert after["order_lines"].count() == sum(left.values())
    assert {r.sales_order_id for r in after["order_headers"].collect()} == headers
    assert order_log.stored_tables(spark, odd_dir)["order_lines"].read(spark).count() == len(tables[1])  # still there


def test_tables_are_shuffled_once(spark, odd_dir):
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    tables = [read_table(spark, odd_dir, name) for name in TABLES]
    done = replay_requests(*tables)
    lines, headers = plan(done.lines_after(tables[1])), plan(done.headers_after(tables[2]))
    for text in (lines, headers):
        assert text.count("rangepartitioning(sales_order_id") == 1 and "hashpartitioning(sales_order_id" not in text, text
    assert headers.count("Exchange") == 1, headers
    changes = plan(order_log.order_line_changes(spark, odd_dir))
    assert changes.count("Exchange") == 1, changes


def test_a_change_writes_only_its_parts(spark, tmp_path):
    rows = spark.range(1000).selectExpr("id", "id * 2 as value")
    first = store_table(rows, "id", f"{tmp_path}/v1", rows_per_part=100)
    assert len(first.folders) == 10
    touched = first.parts_with(spark.createDataFrame([(5,), (7,), (950,), (2000,)], "id long"))
    changed = first.read(spark, touched).filter("id != 7").union(spark.createDataFrame([(2000, 1)], "id long, value long"))
    second = first.with_parts(touched, changed, f"{tmp_path}/v2")
    assert sum(path.startswith(f"{tmp_path}/v2") for path in second.folders.values()) == 3
    assert first.read(spark).count() == 1000 and second.read(spark).count() == 1000
    assert {r.id for r in second.read(spark).collect()} == {*range(1000), 2000} - {7}
    with pytest.raises(ValueError):
        first.with_parts(["0"], rows, f"{tmp_path}/v3")


def test_empty_table_and_missing_keys(spark, tmp_path):
    none = spark.createDataFrame([], "id long, value string")
    table = store_table(none, "id", f"{tmp_path}/none")
    assert table.read(spark).collect() == [] and table.folders == {}
    rows = spark.createDataFrame([(None, "a"), (1, "b")], "id long, value string")
    table = store_table(rows, "id", f"{tmp_path}/some")
    assert table.read(spark, ["none"]).first().value == "a"
    assert parts.ROWS_PER_PART > 0
