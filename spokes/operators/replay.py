"""A log of mixed order requests applied in turn, as a few parallel passes.

Requests of all kinds act on each other in two ways only: through the lines of an order's product, which inserts add,
updates change and deletes and cancellations clear, and through the stock of a product, which inserts and updates
move and which decides whether an insert passes. Most of it needs no turns:

* A clearing does not depend on anything before it. So the time between two clearings of an (order, product) stands
  alone. Within it, updates always hit one line, the oldest, which is known unless it was inserted there.
* A rejected insert takes nothing from the stock, so stock has to be served in turn, but each product by itself
  (``serve_stock``).

What remains is that an update may hit an inserted line, and so move the stock only if that insert passed. The passes
are repeated with the decisions of the last one until none changes. The first wrong decision in the log depends on
right ones only, so each pass corrects at least that one, and usually all.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from spokes.operators.keys import assign_surrogate_keys
from spokes.operators.maintenance import BUCKET_BITS, stock_levels, valid_insert
from spokes.session import checkpointed, stored

# Ship this module's code with the tasks, so that workers need only numpy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIR = ["sales_order_id", "product_id"]
_FIELDS = ["order_qty", "unit_price", "unit_price_discount"]
_SERVED = "request_id BIGINT, product_id BIGINT, bucket BIGINT, accepted BOOLEAN, stock_after BIGINT"


def _serve_sorted(batches):
    """Serve requests in order of (product, bucket, request), with the stock carried from one to the next.

    A request ``wants`` units, which it gets if they are there, or ``moves`` some whatever the stock is.
    """
    current, stock = None, 0
    for pdf in batches:
        keys = list(zip(pdf["product_id"].tolist(), pdf["bucket"].tolist()))
        wants, moves, start = (pdf[name].to_numpy(dtype=np.int64).tolist() for name in ("wants", "moves", "start"))
        accepted, after = np.zeros(len(pdf), dtype=bool), np.empty(len(pdf), dtype=np.int64)
        for i, key in enumerate(keys):
            if key != current:
                current, stock = key, start[i]
            if 0 < wants[i] <= stock:
                stock -= wants[i]
                accepted[i] = True
            stock -= moves[i]
            after[i] = stock
        yield pd.DataFrame(
            {"request_id": pdf["request_id"], "product_id": pdf["product_id"], "bucket": pdf["bucket"], "accepted": accepted, "stock_after": after}
        )


def serve_stock(events: DataFrame, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Serve the requests of every product in order of request id.

    ``events``: request_id, product_id, stock (before the first request), wants and moves (units, 0 for none). Returns
    request_id, product_id, bucket, accepted, stock_after.

    A product with more than 2 ** ``bucket_bits`` requests is cut into buckets that are served side by side, each from
    a guess of its stock. A bucket whose guess differs from what the one before it left is served again. As scarce stock
    soon takes the same course from any start, few buckets need that more than once.
    """
    order = ["product_id", "request_id"]
    dealt = events.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = checkpointed(dealt.withColumn("bucket", F.shiftright(F.monotonically_increasing_id(), bucket_bits)))
    in_turn = Window.partitionBy("product_id").orderBy("bucket")
    buckets = rows.groupBy("product_id", "bucket").agg(F.first("stock").alias("stock"), F.sum(F.col("wants") + F.col("moves")).alias("asked"))
    guess = F.when(F.lag("bucket").over(in_turn).isNull(), F.col("stock")).otherwise(
        F.greatest(F.col("stock") - F.sum("asked").over(in_turn) + F.col("asked"), F.lit(0))
    )
    several = F.count("bucket").over(Window.partitionBy("product_id")) > 1
    starts = stored(buckets.select("product_id", "bucket", "stock", guess.alias("start"), F.lit(None).cast("bigint").alias("left"), several.alias("several")))
    while not (open_ := starts.filter("several and left is null")).isEmpty():
        ends = _serve(rows, open_).groupBy("product_id", "bucket").agg(F.max_by("stock_after", "request_id").alias("end"))
        known = starts.join(ends, ["product_id", "bucket"], "left").withColumn("left", F.coalesce("end", "left"))
        known = known.withColumn("next", F.coalesce(F.lag("left").over(in_turn), "stock"))
        starts = stored(
            known.select("product_id", "bucket", "stock", F.col("next").alias("start"), F.when(F.col("next") == F.col("start"), F.col("left")).alias("left"), "several")
        )
    return _serve(rows, starts)


def _serve(rows: DataFrame, starts: DataFrame) -> DataFrame:
    key = ["product_id", "bucket"]
    found = rows.join(starts.select(*key, "start"), key)
    return found.repartition(*key).sortWithinPartitions(*key, "request_id").mapInPandas(_serve_sorted, _SERVED)


@dataclass(frozen=True)
class Replay:
    """One status row per request, and what the requests do to the tables.

    ``lines_after``, ``headers_after`` and ``stock_after`` take a table, or those parts of it that hold all
    rows of the touched keys (``touched_orders``, ``touched_products``). Lines and headers are shuffled once, by ranges of
    orders, together with what the requests do to them; they come out in these ranges.
    """

    statuses: DataFrame
    effects: DataFrame
    highest_line_id: int

    @property
    def touched_orders(self) -> DataFrame:
        """The orders that gain, lose or change lines, or are cancelled."""
        return self.effects.filter(F.col("inserts") | F.col("hits") | (F.col("removes") > 0) | _is("cancel_order")).select("sales_order_id").distinct()

    @property
    def touched_products(self) -> DataFrame:
        return self._moved().filter("used != 0").select("product_id")

    def _moved(self) -> DataFrame:
        used = F.when(F.col("inserts"), F.col("order_qty")).otherwise(0) + F.col("moves")
        return self.effects.filter("stock is not null").groupBy("product_id").agg(F.sum(used).alias("used"))

    def headers_after(self, headers: DataFrame) -> DataFrame:
        cancelled = self.effects.filter(_is("cancel_order") & F.col("sales_order_id").isNotNull()).select("sales_order_id", F.lit(True).alias("_cancel"))
        rows = headers.unionByName(cancelled, allowMissingColumns=True).repartitionByRange("sales_order_id")
        gone = F.first("_cancel").over(_so_far(Window.partitionBy("sales_order_id").orderBy(F.col("_cancel").desc_nulls_last())))
        return rows.withColumn("_gone", gone).filter("_gone is null").select(*headers.columns)

    def stock_after(self, inventory: DataFrame) -> DataFrame:
        left = (F.col("quantity") - F.coalesce("used", F.lit(0))).cast("int")
        return inventory.join(self._moved(), "product_id", "left").select(*[left.alias(c) if c == "quantity" else F.col(c) for c in inventory.columns])

    def lines_after(self, lines: DataFrame, special_offer_id: int = 1) -> DataFrame:
        """The given lines that were not cleared, with their updates, and the inserted ones that are left.

        Requests name no special offer, so inserted lines get ``special_offer_id``. Their ids follow the highest given one.
        """
        whole = Window.partitionBy(*PAIR, "cleared").orderBy("request_id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        last = self.effects.filter(F.col("cleared").eqNullSafe(F.col("finally_cleared"))).withColumn("last", F.last("now").over(whole)).filter("inserts")
        given = _given()
        added = last.select(
            "request_id", *PAIR, F.col("received_at").alias("modified_date"), F.lit(special_offer_id).alias("special_offer_id"),
            F.lit(None).cast("string").alias("carrier_tracking_number"),
            *[F.when(F.col("request_id") == F.col("oldest"), F.col("last")[c]).otherwise(given[c]).cast(lines.schema[c].dataType).alias(c) for c in _FIELDS],
        )
        added = assign_surrogate_keys(added, "sales_order_detail_id", ["request_id"], self.highest_line_id).select(*lines.columns, F.lit(True).alias("_added"))

        # A cancellation stands before all lines of its order, a deletion before those of its product, an update before its line.
        hits = F.col("hits") & F.col("first_line").isNotNull()
        changes = self.effects.filter(F.col("sales_order_id").isNotNull() & (_is("cancel_order") | (F.col("product_id").isNotNull() & (_is("delete") | hits)))).select(
            "sales_order_id", F.when(~_is("cancel_order"), F.col("product_id")).alias("product_id"),
            F.when(hits, F.col("first_line.sales_order_detail_id")).alias("sales_order_detail_id"),
            F.col("request_id").alias("_request"), F.when(hits, F.col("now")).alias("_now"),
        )
        rows = lines.unionByName(added, allowMissingColumns=True).unionByName(changes, allowMissingColumns=True).repartitionByRange("sales_order_id")
        in_turn = _so_far(Window.partitionBy("sales_order_id").orderBy("product_id", "sales_order_detail_id", F.col("_request").asc_nulls_last()))
        clears = F.col("_request").isNotNull() & F.col("_now").isNull()
        latest = lambda condition, value: F.last(F.when(condition, value), ignorenulls=True).over(in_turn)
        rows = rows.select(
            "*", latest(clears & F.col("product_id").isNull(), F.lit(True)).alias("_cancelled"), latest(clears, F.col("product_id")).alias("_deleted"),
            latest(F.col("_now").isNotNull(), F.struct("product_id", "sales_order_detail_id", "_now")).alias("_update"),
        )
        updated = (F.col("_update.product_id") == F.col("product_id")) & (F.col("_update.sales_order_detail_id") == F.col("sales_order_detail_id"))
        return rows.filter("_request is null and (_added or (_cancelled is null and coalesce(_deleted != product_id, true)))").select(
            *[F.when(updated, F.col("_update._now")[c]).otherwise(F.col(c)).alias(c) if c in _FIELDS else F.col(c) for c in lines.columns]
        )


def _so_far(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _given() -> dict[str, Column]:
    """The fields of an inserted line: the product's list price and no discount where the request names none."""
    discount = F.coalesce("unit_price_discount", F.lit(0).cast("decimal(5,2)"))
    return {"order_qty": F.col("order_qty"), "unit_price": F.coalesce("unit_price", "list_price"), "unit_price_discount": discount}


def _is(action: str) -> Column:
    return F.col("action") == action


def _log(requests: DataFrame, lines: DataFrame, inventory: DataFrame, products: DataFrame) -> DataFrame:
    """The requests with all that does not depend on decisions: when their lines were cleared, and what stood there at first.

    ``cleared`` is the last request before this one that cleared its (order, product), ``finally_cleared`` the last of all.
    """
    asked = requests.select("request_id", "received_at", "action", *PAIR, *_FIELDS)
    order, pair = Window.partitionBy("sales_order_id"), Window.partitionBy(*PAIR)
    cancel, delete = F.when(_is("cancel_order"), F.col("request_id")), F.when(_is("delete"), F.col("request_id"))
    earlier = lambda window: window.orderBy("request_id").rowsBetween(Window.unboundedPreceding, -1)
    asked = asked.select("*", F.max(cancel).over(earlier(order)).alias("cancelled"), F.max(cancel).over(order).alias("last_cancel"))
    asked = asked.select(
        "*", F.greatest("cancelled", F.max(delete).over(earlier(pair))).alias("cleared"), F.greatest("last_cancel", F.max(delete).over(pair)).alias("finally_cleared")
    )
    # Rows with equal ids are copies of one line.
    copies = lines.join(requests.select(*PAIR), PAIR, "left_semi").groupBy(*PAIR, "sales_order_detail_id").agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in _FIELDS]
    )
    first = copies.groupBy(*PAIR).agg(
        F.min_by(F.struct("sales_order_detail_id", "copies", *_FIELDS), "sales_order_detail_id").alias("first_line"), F.sum("copies").alias("first_rows")
    )
    joined = asked.join(first, PAIR, "left").join(stock_levels(inventory), "product_id", "left").join(products.select("product_id", "list_price"), "product_id", "left")
    untouched = F.col("cleared").isNull()
    return checkpointed(
        joined.withColumn("first_line", F.when(untouched, F.col("first_line")))
        .withColumn("first_rows", F.when(untouched, F.coalesce("first_rows", F.lit(0))).otherwise(0))
        .withColumn("valid", _is("insert") & valid_insert())
    )


def _line_effects(log: DataFrame, decisions: DataFrame | None) -> DataFrame:
    """What each request does to the lines of its (order, product), given which inserts were accepted.

    Adds ``inserts`` (it adds a line), ``hits`` (it updates one), ``moves`` (units it takes from the stock by that),
    ``removes`` (rows that a delete removes), ``oldest`` (request that inserted the oldest line, where it was inserted), and
    the oldest line's fields after the request (``now``).
    """
    if decisions is not None:
        log = log.join(decisions.select("request_id", "accepted", "stock_after"), "request_id", "left")
    else:
        log = log.withColumn("accepted", F.lit(None).cast("boolean")).withColumn("stock_after", F.lit(None).cast("bigint"))
    span = Window.partitionBy(*PAIR, "cleared").orderBy("request_id")
    so_far, before = span.rowsBetween(Window.unboundedPreceding, 0), span.rowsBetween(Window.unboundedPreceding, -1)
    rows = log.withColumn("inserts", F.col("valid") & (F.col("stock").isNull() | F.coalesce("accepted", F.lit(True))))
    rows = rows.withColumn("oldest", F.when(F.col("first_line").isNull(), F.min(F.when(F.col("inserts"), F.col("request_id"))).over(so_far)))
    rows = rows.withColumn("hits", _is("update") & (F.col("first_line").isNotNull() | F.col("oldest").isNotNull()))
    born = F.col("request_id") == F.col("oldest")
    given = _given()
    value = {name: F.when(F.col("hits"), F.col(name)).when(born, given[name]) for name in _FIELDS}
    after = {name: F.coalesce(F.last(value[name], ignorenulls=True).over(so_far), F.col("first_line")[name]) for name in _FIELDS}
    quantity_before = F.coalesce(F.last(value["order_qty"], ignorenulls=True).over(before), F.col("first_line.order_qty"))
    alive = F.col("first_rows") + F.coalesce(F.sum(F.col("inserts").cast("int")).over(before), F.lit(0))
    return rows.select(
        "*", F.struct(*[after[name].alias(name) for name in _FIELDS]).alias("now"),
        F.when(F.col("hits"), after["order_qty"] - quantity_before).otherwise(0).alias("moves"),
        F.when(_is("delete") & F.col("product_id").isNotNull(), alive).otherwise(0).alias("removes"),
    )


def _decide(log: DataFrame, bucket_bits: int) -> DataFrame | None:
    """Which inserts are accepted, and the stock after every request: repeated until no decision changes."""
    stocked = F.col("stock").isNotNull()
    wants = F.when(F.col("valid"), F.col("order_qty")).otherwise(0)
    # An insert matters to an update only where no line stood before.
    tied = log.filter(stocked & F.col("first_line").isNull() & F.col("action").isin("insert", "update")).groupBy(*PAIR, "cleared").agg(
        F.max("valid").alias("inserted"), F.max(_is("update")).alias("updated")
    )
    single = tied.filter("inserted and updated").isEmpty()
    decisions = None
    while True:
        events = _line_effects(log, decisions).filter(stocked).select("request_id", "product_id", "stock", wants.alias("wants"), "moves")
        last, decisions = decisions, stored(serve_stock(events, bucket_bits))
        if single:
            return decisions
        if last is not None:
            changed = decisions.join(last.select("request_id", F.col("accepted").alias("before")), "request_id").filter("accepted != before")
            if changed.isEmpty():
                return decisions


def replay_requests(
    requests: DataFrame, lines: DataFrame, headers: DataFrame, inventory: DataFrame, products: DataFrame, bucket_bits: int = BUCKET_BITS
) -> Replay:
    """Apply all requests in order of request id, each seeing the effects of those before it.

    * ``insert``: 'invalid' without a product or a positive quantity; 'accepted' if every inventory row of the product
      holds the quantity, or there is none; else 'insufficient_stock'.
    * ``update``: changes the oldest line of the (order, product) where the request has values, and moves the stock by the
      change of quantity, unchecked; 'not_found' without such a line.
    * ``delete``: removes all lines of the (order, product). ``cancel_order``: removes the order's lines and header.
    * ``get``: 'found' if the order has lines, else 'missing'. Any other action is 'invalid'.

    The requests of one order share a task, as do those of one bucket of a product.
    """
    log = _log(requests, lines, inventory, products)
    done = checkpointed(_line_effects(log, _decide(log, bucket_bits)))

    order_rows = lines.join(requests.select("sales_order_id"), "sales_order_id", "left_semi").groupBy("sales_order_id").agg(F.count(F.lit(1)).alias("order_rows"))
    before = Window.partitionBy("sales_order_id", "cancelled").orderBy("request_id").rowsBetween(Window.unboundedPreceding, -1)
    first_time = F.col("cancelled").isNull()
    alive = F.when(first_time, F.coalesce("order_rows", F.lit(0))).otherwise(0) + F.coalesce(
        F.sum(F.col("inserts").cast("int") - F.col("removes")).over(before), F.lit(0)
    )
    known = headers.select("sales_order_id", F.lit(True).alias("header")).distinct()
    counted = done.join(order_rows, "sales_order_id", "left").join(known, "sales_order_id", "left").withColumn("alive", alive)
    status = (
        F.when(_is("insert"), F.when(~F.col("valid"), "invalid").when(F.col("inserts"), "accepted").otherwise("insufficient_stock"))
        .when(_is("update"), F.when(F.col("hits"), "updated").otherwise("not_found"))
        .when(_is("delete"), F.when(F.col("removes") > 0, "deleted").otherwise("not_found"))
        .when(_is("cancel_order"), F.when((F.col("alive") > 0) | (first_time & F.col("header").isNotNull()), "cancelled").otherwise("not_found"))
        .when(_is("get"), F.when(F.col("alive") > 0, "found").otherwise("missing"))
        .otherwise("invalid")
    )
    affected = (
        F.when(_is("insert"), F.col("inserts").cast("int"))
        .when(_is("update"), F.when(F.col("hits"), F.coalesce("first_line.copies", F.lit(1))))
        .when(_is("delete"), F.col("removes"))
        .when(F.col("action").isin("cancel_order", "get"), F.col("alive"))
    )
    statuses = counted.select(
        "request_id", "action", status.alias("status"), F.coalesce(affected, F.lit(0)).cast("bigint").alias("lines_affected"),
        F.col("stock_after").cast("int").alias("min_stock_after"),
    )
    return Replay(statuses, done, lines.agg(F.max("sales_order_detail_id")).first()[0] or 0)
