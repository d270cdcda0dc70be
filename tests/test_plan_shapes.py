"""Physical plan properties of the reports: no pair-producing joins, no Python per row, pushdown."""

from __future__ import annotations

import pytest

from spokes import session
from spokes.operators import scd
from spokes.operators.keys import KeyCheck, audit_key
from spokes.plans import customers, dimensions, orders, products
from spokes.sources import read_table
from tests.test_oracles import PAIRS

REPORT_MODULES = ("customers", "employees", "orders", "products", "stores")
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "fn", [p.values[0] for p in PAIRS if p.values[0].__module__.rsplit(".", 1)[-1] in REPORT_MODULES],
    ids=lambda f: f.__name__,
)
def test_report_plans_avoid_pairs_and_python(spark, sf_dir, fn):
    plan = executed_plan(fn(spark, sf_dir))
    assert not [k for k in FORBIDDEN if k in plan], plan


def test_date_filters_reach_the_scan(spark, sf_dir):
    for df in (orders.orders_since_date(spark, sf_dir), orders.daily_active_customers(spark, sf_dir),
               products.orders_of_previous_day(spark, sf_dir)):
        plan = executed_plan(df)
        assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in plan, plan


def test_scans_read_only_needed_columns(spark, sf_dir):
    plan = executed_plan(customers.customers_with_orders(spark, sf_dir))
    assert "ReadSchema: struct<customer_id:bigint>" in plan


def test_dimension_loads_send_no_table_through_the_driver(spark, sf_dir):
    extracts = read_table(spark, sf_dir, "person_extracts")
    dim = extracts.filter("extract_id = 1").select(dimensions.KEY, *dimensions.NAMES, dimensions.TRACKED)
    plan = executed_plan(scd.scd0_load(dim, extracts.filter("extract_id = 2"), dimensions.KEY, dimensions.NAMES, dimensions.TRACKED))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan, plan


def _line_ids(spark, folder):
    return audit_key(read_table(spark, folder, "order_lines"), KeyCheck("line_id", "order_lines", "sales_order_detail_id"))


@pytest.mark.parametrize("fn", [
    _line_ids,
])
def test_a_task_gets_no_more_rows_as_tables_grow(spark, sf_dir, monkeypatch, fn):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1000)
    tasks = -(-read_table(spark, sf_dir, "order_lines").count() // 1000)
    assert f", {tasks}), REPARTITION_BY_NUM" in executed_plan(fn(spark, sf_dir))
