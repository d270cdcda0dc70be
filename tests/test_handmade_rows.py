"""Reports on small tables made up for the test, with the expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from spokes.plans import data_reviews, dimensions, extras, orders, products
from spokes.sources.schemas import table_schema


@pytest.fixture()
def tables(spark, tmp_path):
    """Writes rows, given as dicts of the columns that matter, as the tables of a data folder."""

    def write(mode="errorifexists", **rows_by_table):
        for name, rows in rows_by_table.items():
            schema = table_schema(name)
            full = [tuple(row.get(c) for c in schema.names) for row in rows]
            spark.createDataFrame(full, schema).coalesce(1).write.mode(mode).parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def day(text):
    return dt.datetime.fromisoformat(text)


def found(df):
    return sorted(tuple(r) for r in df.collect())


def test_runs_of_order_days(spark, tables):
    days = {1: [1, 2, 3, 4, 5, 9, 10], 2: [1, 3, 5], 3: [7, 8, 9]}
    headers = [{"customer_id": c, "sales_order_id": 100 * c + d, "order_date": day(f"2024-03-{d:02}")} for c, ds in days.items() for d in [*ds, ds[0]]]
    folder = tables(order_headers=headers)
    assert found(extras.consecutive_order_days(spark, folder)) == [(1, dt.date(2024, 3, 1), 5), (3, dt.date(2024, 3, 7), 3)]


def test_a_new_category_gets_a_column(spark, tables):
    goods = [("Gear", "b"), ("Gear", "a"), ("Toys", "z"), (None, "x")]
    folder = tables(products=[{"product_id": k, "category": c, "name": n} for k, (c, n) in enumerate(goods)])
    result = extras.category_name_columns(spark, folder)
    assert result.columns == ["position", "Gear", "Toys"] and found(result) == [(1, "a", "z"), (2, "b", None)]


def test_rates_of_empty_tables_are_null(spark, tables):
    folder = tables(order_headers=[], student_choices=[], subjects=[{"subject_id": "S", "max_seats": 1, "remaining_seats": 1}])
    assert found(orders.next_day_reorder_rate(spark, folder)) == [(None,)]
    assert found(extras.subject_choice_share(spark, folder)) == [("S", 0, None)]


def test_salespeople_and_the_tree(spark, tables):
    staff = {1: [], 2: [1], 3: [2], 4: [1, 1], 5: [1, 2]}
    sales = {2: "10", 3: "7", 4: "10", 5: "11"}
    folder = tables(
        persons=[{"business_entity_id": k, "org_node": node} for k, node in staff.items()],
        order_headers=[{"sales_order_id": k, "sales_person_id": k, "total_due": D(v)} for k, v in sales.items()],
    )
    assert found(data_reviews.salespeople_outselling_supervisor(spark, folder)) == [(5, D(11), 2, D(10))]
    assert [(r[0], r[2], r[4]) for r in found(data_reviews.org_sales_rollup(spark, folder))] == [(1, 5, D(38)), (2, 3, D(31)), (3, 1, D(7)), (4, 1, D(10)), (5, 1, D(11))]


def test_products_and_stores_without_much_trade(spark, tables):
    lines = [{"sales_order_detail_id": k, "sales_order_id": k, "product_id": p, "order_qty": 2, "unit_price": D(5), "unit_price_discount": D(0)} for k, p in enumerate([1, 1, 1, 2])]
    folder = tables(products=[{"product_id": k, "name": f"p{k}"} for k in (1, 2, 3)], order_lines=lines)
    assert found(products.products_never_ordered(spark, folder)) == [(3, "p3")]


@pytest.fixture()
def fresh_work(spark, tmp_path):
    """Run a test's jobs in a work folder of their own."""
    before = spark.conf.get("spokes.work.subdir", None)
    spark.conf.set("spokes.work.subdir", f"{before or 'work'}/{tmp_path.name}")
    yield
    spark.conf.set("spokes.work.subdir", before)


def extract(number, promotions):
    at = day(f"2024-0{number}-01")
    return [{"extract_id": number, "extracted_at": at, "business_entity_id": k, "first_name": "A", "last_name": "B", "email_promotion": v} for k, v in promotions.items()]


def test_a_new_extract_is_added_to_what_is_loaded(spark, tables, fresh_work):
    folder = tables(person_extracts=extract(1, {1: 0, 2: 0}))
    first = found(dimensions.person_scd2_load(spark, folder))
    assert [r[1] for r in first] == [1, 2]
    # The source now holds the second extract only; what the first one gave must stay.
    folder = tables(mode="overwrite", person_extracts=extract(2, {1: 1, 3: 2}))
    second = [(r.person_sk, r.business_entity_id, r.email_promotion, r.is_current) for r in dimensions.person_scd2_load(spark, folder).collect()]
    assert sorted(second) == [(1, 1, 0, False), (2, 2, 0, True), (3, 1, 1, True), (4, 3, 2, True)]


def test_a_new_year_is_added_to_the_calendar(spark, tables, fresh_work):
    for year, days in ((2023, 365), (2024, 731)):
        folder = tables(mode="append", order_headers=[{"sales_order_id": year, "order_date": day(f"{year}-05-05")}])
        assert dimensions.date_dimension(spark, folder).count() == days


def test_changed_rules_build_a_dimension_anew(spark, tables, fresh_work, monkeypatch):
    folder = tables(person_extracts=extract(1, {1: 0}))
    assert dimensions.person_scd0_load(spark, folder).count() == 1
    steps = []
    monkeypatch.setattr(dimensions.scd, "scd0_load", lambda dim, *rest: steps.append(dim.count()) or dim)
    assert dimensions.person_scd0_load(spark, folder).count() == 1 and not steps
    monkeypatch.setattr(dimensions, "LOADER_VERSION", 99)
    assert dimensions.person_scd0_load(spark, folder).count() == 0 and steps == [0]


def test_one_bad_file_among_good_ones(spark, tables, tmp_path):
    from spokes.sources import SchemaMismatch, read_table

    folder = tables(subjects=[{"subject_id": "S"}])
    spark.createDataFrame([("T", 1)], "subject_id string, max_seats int").coalesce(1).write.mode("append").parquet(f"{tmp_path}/subjects.parquet")
    with pytest.raises(SchemaMismatch, match="remaining_seats"):
        read_table(spark, folder, "subjects")


def test_order_of_rows_by_line_total(spark, tables):
    lines = [{"sales_order_detail_id": k, "sales_order_id": k, "product_id": 1, "order_qty": q, "unit_price": D(1), "unit_price_discount": D(0)} for k, q in enumerate([5, 9, 1, 7])]
    folder = tables(order_lines=lines, order_headers=[{"sales_order_id": k, "order_date": day("2024-01-01"), "customer_id": 1} for k in range(4)])
    assert [r.sales_order_id for r in products.orders_by_line_total(spark, folder).collect()] == [1, 3, 0, 2]


def test_new_request_files_are_added_to_the_stream(spark, tables, fresh_work):
    from spokes.plans import maintenance

    def request(number, quantity):
        return {"request_id": number, "received_at": day("2024-01-01"), "action": "insert", "sales_order_id": 1, "product_id": 1, "order_qty": quantity}

    folder = tables(
        products=[{"product_id": 1, "list_price": D(1)}], order_lines=[],
        inventory=[{"product_id": 1, "location_id": 1, "quantity": 10}], line_requests=[request(2, 8), request(3, 2)],
    )
    assert found(maintenance.order_line_insert_stream(spark, folder)) == [(2, "accepted", 2), (3, "accepted", 0)]
    # A late request comes before those that are decided, and takes what they had.
    tables(mode="append", line_requests=[request(1, 5), request(4, 1)])
    assert found(maintenance.order_line_insert_stream(spark, folder)) == [
        (1, "accepted", 5), (2, "insufficient_stock", 5), (3, "accepted", 3), (4, "accepted", 2)
    ]


def test_a_product_with_most_requests_equals_one_at_a_time(spark):
    import random

    from spokes.operators.maintenance import fold_stock

    rng = random.Random(3)
    # Made up for the test: sparse ids, one product with most requests, some invalid ones.
    ids = rng.sample(range(10**12), 3000)
    rows = [(i, 1 if rng.random() < 0.8 else rng.randrange(2, 9), rng.choice([None, 0, 1, 2, 3, 9, 40]), 500) for i in ids]
    frame = spark.createDataFrame([(i, p, q, bool(q), s) for i, p, q, s in rows], "request_id long, product_id long, order_qty int, valid boolean, stock long")
    stock, expected = {}, {}
    for i, product, quantity, start in sorted(rows):
        left = stock.get(product, start)
        taken = bool(quantity) and quantity <= left
        stock[product] = left - quantity * taken if taken else left
        expected[i] = (taken, stock[product])
    assert {r.request_id: (r.accepted, r.min_after) for r in fold_stock(frame, bucket_bits=5).collect()} == expected
