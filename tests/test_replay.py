"""The request log against a model that applies one request at a time."""

from __future__ import annotations

import decimal
from collections import Counter, defaultdict

import pytest

from spokes.operators.replay import replay_requests
from spokes.sources import read_table

TABLES = ["line_requests", "order_lines", "order_headers", "inventory", "products"]


def one_at_a_time(requests, lines, headers, inventory, products):
    """Statuses by request id, and the lines, headers and stock after all requests."""
    orders, stock = defaultdict(list), defaultdict(list)
    for line in lines:
        orders[line.sales_order_id].append([line.sales_order_detail_id, line.product_id, line.order_qty, line.unit_price, line.unit_price_discount])
    for row in inventory:
        stock[row.product_id].append(row.quantity)
    prices = {p.product_id: p.list_price for p in products}
    known = {h.sales_order_id for h in headers}
    next_id = max((line.sales_order_detail_id for line in lines), default=0) + 1
    out = {}
    for r in sorted(requests, key=lambda r: r.request_id):
        own, product, status, n = orders[r.sales_order_id], r.product_id, "invalid", 0
        if r.action == "insert" and product is not None and (r.order_qty or 0) > 0:
            status = "insufficient_stock"
            if all(q >= r.order_qty for q in stock[product]):
                stock[product] = [q - r.order_qty for q in stock[product]]
                price = r.unit_price if r.unit_price is not None else prices.get(product)
                own.append([next_id, product, r.order_qty, price, r.unit_price_discount or decimal.Decimal(0)])
                next_id, status, n = next_id + 1, "accepted", 1
        elif r.action == "update":
            ids = [line[0] for line in own if product is not None and line[1] == product]
            status = "updated" if ids else "not_found"
            hit = [line for line in own if ids and line[0] == min(ids)]
            if hit:
                n = len(hit)
                delta = 0 if r.order_qty is None else r.order_qty - hit[0][2]
                stock[product] = [q - delta for q in stock[product]]
                for line in hit:
                    line[2:] = [old if new is None else new for new, old in zip((r.order_qty, r.unit_price, r.unit_price_discount), line[2:])]
        elif r.action == "delete":
            left = [line for line in own if product is None or line[1] != product]
            n = len(own) - len(left)
            status, orders[r.sales_order_id] = "deleted" if n else "not_found", left
        elif r.action == "cancel_order":
            n, status = len(own), "cancelled" if own or r.sales_order_id in known else "not_found"
            orders[r.sales_order_id] = []
            known.discard(r.sales_order_id)
        elif r.action == "get":
            n, status = len(own), "found" if own else "missing"
        out[r.request_id] = (r.action, status, n, min(stock[product]) if product is not None and stock[product] else None)
    left = Counter((order, *line[1:]) for order, own in orders.items() for line in own)
    return out, left, known, Counter((p, q) for p, all_ in stock.items() for q in all_)


def check(tables, **params):
    got = replay_requests(*(tables[name] for name in TABLES), **params)
    statuses, lines, headers, inventory = one_at_a_time(*(tables[name].collect() for name in TABLES))
    assert {r.request_id: tuple(r)[1:] for r in got.statuses.collect()} == statuses
    after = got.lines_after(tables["order_lines"]).collect()
    assert Counter((r.sales_order_id, r.product_id, r.order_qty, r.unit_price, r.unit_price_discount) for r in after) == lines
    assert {r.sales_order_id for r in got.headers_after(tables["order_headers"]).collect()} == headers
    assert Counter((r.product_id, r.quantity) for r in got.stock_after(tables["inventory"]).collect()) == inventory
    return statuses, after


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_equals_one_at_a_time(spark, sf_dir, odd_dir, which):
    folder = sf_dir if which == "sf" else odd_dir
    check({name: read_table(spark, folder, name) for name in TABLES})


@pytest.fixture(scope="module")
def busy_tables(spark):
    """Made-up tables: few orders and products, so that requests meet the effects of many earlier ones, and scarce stock."""
    import random

    rng = random.Random(11)
    money = lambda: rng.choice([None, decimal.Decimal(rng.randint(1, 90))])
    actions = ["insert"] * 6 + ["update"] * 5 + ["delete", "delete", "cancel_order", "get", "get", "merge"]
    requests = [
        (k, None, rng.choice(actions), rng.randint(1, 12), rng.choice([1, 1, 1, 2, 3, 4, None]), money(), rng.choice([None, 0, 1, 1, 2, 3, 5]), rng.choice([None, decimal.Decimal("0.10")]))
        for k in rng.sample(range(1, 4000), 1200)
    ]
    lines = [(k, rng.randint(1, 14), None, rng.randint(1, 4), rng.randint(1, 4), 1, decimal.Decimal(k), decimal.Decimal(0), None) for k in range(1, 40)]
    return {
        "line_requests": spark.createDataFrame(requests, "request_id long, received_at timestamp_ntz, action string, sales_order_id long, product_id long, unit_price decimal(19,4), order_qty int, unit_price_discount decimal(5,2)"),
        "order_lines": spark.createDataFrame(lines + lines[:9], "sales_order_detail_id long, sales_order_id long, carrier_tracking_number string, order_qty int, product_id long, special_offer_id int, unit_price decimal(19,4), unit_price_discount decimal(5,2), modified_date timestamp_ntz"),
        "order_headers": spark.createDataFrame([(k,) for k in range(1, 8)], "sales_order_id long"),
        "inventory": spark.createDataFrame([(1, 1, 40), (1, 2, 55), (2, 1, 6), (3, 1, 0)], "product_id long, location_id int, quantity int"),
        "products": spark.createDataFrame([(k, decimal.Decimal(k)) for k in range(1, 4)], "product_id long, list_price decimal(19,4)"),
    }


@pytest.mark.parametrize("bucket_bits", [16, 5])
def test_tangled_requests(busy_tables, bucket_bits):
    statuses, after = check(busy_tables, bucket_bits=bucket_bits)
    assert {status for _, status, *_ in statuses.values()} >= {"accepted", "insufficient_stock", "updated", "deleted", "cancelled", "found", "missing", "invalid"}
    new = [r.sales_order_detail_id for r in after if r.sales_order_detail_id >= 40]
    assert len(new) == len(set(new)) > 0


def test_no_requests(busy_tables):
    empty = busy_tables | {"line_requests": busy_tables["line_requests"].limit(0)}
    assert check(empty)[0] == {}
