"""Order maintenance as batch operators: insert, update, delete, look up, cancel.

Each operator takes the current tables and a table of requests in processing
order (``request_id``) and returns one status row per request together with
the new tables. Nothing is mutated: the caller writes the new tables as one
new snapshot version.

Stock-checked inserts are the one genuinely sequential rule: a rejected
request consumes nothing, so a later, smaller request may still pass, and no
running sum can express that. Products are independent, though, so the fold
runs per product in Arrow batches, and a product with very many requests is
cut into buckets that are served side by side.
"""

from __future__ import annotations

import sys
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.operators.keys import assign_surrogate_keys
from spokes.session import checkpointed

# The per-product fold runs in Python workers; ship its code with the task so
# workers need only numpy and pandas, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INSERT_STATUS_DDL = (
    "request_id BIGINT, status STRING, unit_price DECIMAL(19,4), unit_price_discount DECIMAL(5,2), "
    "min_stock_after INT"
)
_FOLD_OUT = "request_id BIGINT, product_id BIGINT, accepted BOOLEAN, min_after BIGINT"


def _fold_sorted(batches):
    """Serve requests in (product, bucket, request id) order, carrying the stock within each bucket.

    Input batches stream one sorted partition: a bucket's stock is read from its first row, and
    the running value carries across batch boundaries, so no bucket is ever held whole.
    """
    bucket = None
    stock = 0
    for pdf in batches:
        products = pdf["product_id"].to_numpy()
        buckets = list(zip(products.tolist(), pdf["bucket"].tolist()))
        qty = pdf["order_qty"].fillna(0).to_numpy(dtype=np.int64)
        valid = pdf["valid"].to_numpy(dtype=bool)
        start = pdf["stock"].to_numpy(dtype=np.int64)
        accepted = np.zeros(len(pdf), dtype=bool)
        after = np.empty(len(pdf), dtype=np.int64)
        for i in range(len(pdf)):
            if buckets[i] != bucket:
                bucket = buckets[i]
                stock = int(start[i])
            if valid[i] and qty[i] <= stock:
                stock -= int(qty[i])
                accepted[i] = True
            after[i] = stock
        yield pd.DataFrame(
            {"request_id": pdf["request_id"].to_numpy(), "product_id": products, "accepted": accepted, "min_after": after}
        )


def valid_insert() -> F.Column:
    """An insert names a product and a positive quantity."""
    return F.col("product_id").isNotNull() & F.col("order_qty").isNotNull() & (F.col("order_qty") > 0)


def stock_levels(inventory: DataFrame) -> DataFrame:
    """Per product with inventory rows: the smallest row, which decides every stock check."""
    return inventory.groupBy("product_id").agg(F.min("quantity").cast("bigint").alias("stock"))


#: A bucket holds at most two to this power of a product's requests.
BUCKET_BITS = 16


def fold_stock(stocked: DataFrame, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Serve requests of stocked products in request order, per product.

    ``stocked``: request_id, product_id, order_qty, valid, stock (the product's
    stock before its first request here). Returns request_id, product_id,
    accepted, min_after.

    A product's requests are cut into buckets by position, and each bucket is served by a
    task of its own once the stock at its start is known. That follows from sums: buckets that
    fit the stock as a whole are accepted whole, and those whose smallest request exceeds what is
    left are rejected whole. Only a bucket in between has to be served first. It takes at
    least one unit, and usually nearly all that is left, so there are few of them.
    """
    order = ["product_id", "request_id"]
    ordered = stocked.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = checkpointed(ordered.withColumn("bucket", F.shiftright(F.monotonically_increasing_id(), bucket_bits)))
    wanted = F.when(F.col("valid"), F.col("order_qty"))
    pending = rows.groupBy("product_id", "bucket").agg(
        F.coalesce(F.sum(wanted), F.lit(0)).alias("need"), F.min(wanted).alias("least"), F.first("stock").alias("stock")
    )
    product = Window.partitionBy("product_id")
    fits = F.col("used") <= F.col("stock")
    served, starts = [], []
    while True:
        buckets = pending.withColumn("used", F.sum("need").over(product.orderBy("bucket")))
        buckets = buckets.withColumn("left", F.col("stock") - F.coalesce(F.max(F.when(fits, F.col("used"))).over(product), F.lit(0)))
        buckets = buckets.withColumn("between", F.min(F.when(~fits & (F.col("least") <= F.col("left")), F.col("bucket"))).over(product))
        start = F.when(fits, F.col("stock") - F.col("used") + F.col("need")).otherwise(F.col("left"))
        buckets = checkpointed(buckets.withColumn("start", start))
        starts.append(buckets.filter("between is null or bucket < between"))
        first = buckets.filter("bucket = between")
        if first.isEmpty():
            break
        served.append(checkpointed(_serve(rows, first)))
        after = served[-1].groupBy("product_id").agg(F.min("min_after").alias("stock"))
        pending = buckets.filter("bucket > between").select("product_id", "bucket", "need", "least").join(after, "product_id")
    decided = _serve(rows, reduce(DataFrame.unionByName, starts))
    return reduce(DataFrame.unionByName, served, decided)


def _serve(rows: DataFrame, buckets: DataFrame) -> DataFrame:
    """Decide all requests of the given buckets, each from the stock at its start."""
    key = ["product_id", "bucket"]
    found = rows.drop("stock").join(buckets.select(*key, F.col("start").alias("stock")), key)
    return found.repartition(*key).sortWithinPartitions(*key, "request_id").mapInPandas(_fold_sorted, _FOLD_OUT)


def insert_statuses(requests: DataFrame, decided: DataFrame, products: DataFrame) -> DataFrame:
    """Status, applied price and discount, and stock after, per insert request.

    Adds the columns status, applied_price, applied_discount, min_stock_after
    to the requests. A valid request without a fold result is on a product
    without inventory rows, which always passes.
    """
    valid = valid_insert()
    result = (
        requests.join(decided.select("request_id", "accepted", "min_after"), "request_id", "left")
        .join(products.select("product_id", "list_price"), "product_id", "left")
        .withColumn(
            "status",
            F.when(~valid, F.lit("invalid"))
            .when(F.col("accepted").isNull() | F.col("accepted"), F.lit("accepted"))
            .otherwise(F.lit("insufficient_stock")),
        )
    )
    ok = F.col("status") == "accepted"
    return result.select(
        *requests.columns,
        "status",
        F.when(ok, F.coalesce("unit_price", "list_price")).cast("decimal(19,4)").alias("applied_price"),
        F.when(ok, F.coalesce("unit_price_discount", F.lit(0))).cast("decimal(5,2)").alias("applied_discount"),
        F.col("min_after").cast("int").alias("min_stock_after"),
    )


def insert_effects(
    statuses: DataFrame, lines: DataFrame, inventory: DataFrame, special_offer_id: int = 1, all_lines: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Order lines with the accepted inserts, and the inventory after them.

    New lines get ids after the largest one of ``all_lines``, which must be given if ``lines`` is only a part of the table.
    """
    accepted = statuses.filter(F.col("status") == "accepted").select(
        "request_id", "sales_order_id", "product_id", "order_qty",
        F.col("applied_price").alias("unit_price"), F.col("applied_discount").alias("unit_price_discount"),
        F.col("received_at").alias("modified_date"),
    )
    numbered = lines if all_lines is None else all_lines
    base = F.coalesce(numbered.agg(F.max("sales_order_detail_id")).scalar(), F.lit(0).cast("bigint"))
    new_lines = assign_surrogate_keys(accepted, "sales_order_detail_id", ["request_id"], base).select(
        "sales_order_detail_id", "sales_order_id", F.lit(None).cast("string").alias("carrier_tracking_number"),
        "order_qty", "product_id", F.lit(special_offer_id).alias("special_offer_id"), "unit_price", "unit_price_discount",
        "modified_date",
    )
    used = accepted.groupBy("product_id").agg(F.sum("order_qty").alias("used"))
    new_inventory = inventory.join(used, "product_id", "left").select(
        *[
            (F.col("quantity") - F.coalesce("used", F.lit(0))).cast("int").alias("quantity") if c == "quantity" else F.col(c)
            for c in inventory.columns
        ]
    )
    return lines.unionByName(new_lines), new_inventory


INSERT_REQUEST_COLUMNS = [
    "request_id", "received_at", "sales_order_id", "product_id", "unit_price", "order_qty", "unit_price_discount",
]


def insert_lines(
    lines: DataFrame,
    inventory: DataFrame,
    products: DataFrame,
    requests: DataFrame,
    special_offer_id: int = 1,
    bucket_bits: int = BUCKET_BITS,
    all_lines: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply insert requests; returns (statuses, new lines, new inventory).

    A request is 'invalid' without a product or a positive quantity. Otherwise
    it is 'accepted' when its product has no inventory rows, or when every row
    holds at least the quantity (i.e. the smallest row does); acceptance
    subtracts the quantity from every row. Else 'insufficient_stock'. Requests name no
    special offer, so new lines get ``special_offer_id``. ``lines`` and ``inventory`` may be the parts with the
    requested orders and products; ``all_lines`` is then the whole table, whose ids the new ones follow.
    """
    reqs = requests.select(*INSERT_REQUEST_COLUMNS)
    stocked = reqs.join(stock_levels(inventory), "product_id").select(
        "request_id", "product_id", "order_qty", valid_insert().alias("valid"), "stock"
    )
    decided = fold_stock(stocked, bucket_bits)
    full = insert_statuses(reqs, decided, products)
    new_lines, new_inventory = insert_effects(full, lines, inventory, special_offer_id, all_lines)
    statuses = full.select(
        "request_id", "status", F.col("applied_price").alias("unit_price"),
        F.col("applied_discount").alias("unit_price_discount"), "min_stock_after",
    )
    return statuses, new_lines, new_inventory


def update_lines(
    lines: DataFrame, inventory: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply update requests in order; returns (statuses, new lines, new inventory).

    The target of (order, product) is its line with the lowest id. Each field
    after a request is the last non-NULL value requested so far, else the
    line's original value; a window per target line carries them forward.
    Stock of the product falls by the total quantity change of its lines.
    """
    pair = ["sales_order_id", "product_id"]
    targets = lines.join(requests.select(*pair), pair, "left_semi").groupBy(*pair).agg(
        F.min_by(
            F.struct("sales_order_detail_id", "order_qty", "unit_price", "unit_price_discount"),
            F.col("sales_order_detail_id"),
        ).alias("t")
    ).select("sales_order_id", "product_id", "t.*")
    reqs = requests.select(
        "request_id", "sales_order_id", "product_id",
        F.col("order_qty").alias("r_qty"), F.col("unit_price").alias("r_price"),
        F.col("unit_price_discount").alias("r_disc"),
    )
    joined = reqs.join(targets, ["sales_order_id", "product_id"], "left")
    w = Window.partitionBy("sales_order_detail_id").orderBy("request_id").rowsBetween(Window.unboundedPreceding, 0)
    found = F.col("sales_order_detail_id").isNotNull()

    def carried(req: str, orig: str) -> F.Column:
        return F.coalesce(F.last(req, ignorenulls=True).over(w), F.col(orig))

    # Requests without a target are answered directly; only found ones are windowed
    # (per target line), so they never gather in one NULL partition.
    missing = joined.filter(~found).select(
        "request_id", F.lit("not_found").alias("status"), F.lit(None).cast("bigint").alias("sales_order_detail_id"),
        F.lit(None).cast("int").alias("order_qty"), F.lit(None).cast("decimal(19,4)").alias("unit_price"),
        F.lit(None).cast("decimal(5,2)").alias("unit_price_discount"), F.lit(None).cast("int").alias("qty_delta"),
    )
    steps = joined.filter(found).select(
        "request_id", "sales_order_detail_id", "product_id", F.col("order_qty").alias("orig_qty"),
        carried("r_qty", "order_qty").alias("order_qty"),
        carried("r_price", "unit_price").alias("unit_price"),
        carried("r_disc", "unit_price_discount").alias("unit_price_discount"),
    )
    prev_qty = F.coalesce(
        F.lag("order_qty").over(Window.partitionBy("sales_order_detail_id").orderBy("request_id")), F.col("orig_qty")
    )
    # One row per found request; three outputs read it, so it is computed once.
    steps = checkpointed(steps.withColumn("qty_delta", F.col("order_qty") - prev_qty))
    statuses = steps.select(
        "request_id",
        F.lit("updated").alias("status"),
        "sales_order_detail_id",
        F.col("order_qty").cast("int").alias("order_qty"),
        F.col("unit_price").cast("decimal(19,4)").alias("unit_price"),
        F.col("unit_price_discount").cast("decimal(5,2)").alias("unit_price_discount"),
        F.col("qty_delta").cast("int").alias("qty_delta"),
    ).unionByName(missing)
    final = (
        steps.groupBy("sales_order_detail_id")
        .agg(
            F.max_by(F.struct("order_qty", "unit_price", "unit_price_discount"), F.col("request_id")).alias("f"),
            F.first("product_id").alias("product_id"),
            F.sum("qty_delta").alias("delta"),
        )
    )
    new_values = final.select(
        "sales_order_detail_id",
        F.col("f.order_qty").alias("_qty"), F.col("f.unit_price").alias("_price"),
        F.col("f.unit_price_discount").alias("_disc"),
    )
    new_lines = lines.join(new_values, "sales_order_detail_id", "left").select(
        *[
            F.coalesce(F.col(alias), F.col(c)).cast(lines.schema[c].dataType).alias(c)
            if (alias := {"order_qty": "_qty", "unit_price": "_price", "unit_price_discount": "_disc"}.get(c))
            else F.col(c)
            for c in lines.columns
        ]
    )
    moved = final.groupBy("product_id").agg(F.sum("delta").alias("delta"))
    new_inventory = inventory.join(moved, "product_id", "left").select(
        *[
            (F.col("quantity") - F.coalesce("delta", F.lit(0))).cast("int").alias("quantity") if c == "quantity" else F.col(c)
            for c in inventory.columns
        ]
    )
    return statuses, new_lines, new_inventory


def delete_lines(lines: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply delete requests; returns (statuses, new lines).

    The first request for an (order, product) removes all its rows; any later
    request for the same pair finds nothing. Stock is not restored.
    """
    pair = ["sales_order_id", "product_id"]
    counts = lines.join(requests.select(*pair), pair, "left_semi").groupBy(*pair).agg(F.count(F.lit(1)).alias("n"))
    first = requests.filter(F.col("product_id").isNotNull()).groupBy("sales_order_id", "product_id").agg(
        F.min("request_id").alias("first_request")
    )
    hits = checkpointed(first.join(counts, pair))
    statuses = requests.select("request_id").join(
        hits.select(F.col("first_request").alias("request_id"), "n"), "request_id", "left"
    ).select(
        "request_id",
        F.when(F.col("n").isNotNull(), F.lit("deleted")).otherwise(F.lit("not_found")).alias("status"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("lines_removed"),
    )
    new_lines = lines.join(hits.select("sales_order_id", "product_id"), ["sales_order_id", "product_id"], "left_anti")
    return statuses, new_lines.select(*lines.columns)


def lookup_lines(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Lines of each requested order ('found'), or one 'missing' row per request."""
    cols = ["sales_order_detail_id", "product_id", "order_qty", "unit_price", "unit_price_discount"]
    found = lines.select("sales_order_id", *cols).join(requests.select("sales_order_id"), "sales_order_id", "left_semi")
    return requests.select("request_id", "sales_order_id").join(found, "sales_order_id", "left").select(
        "request_id",
        "sales_order_id",
        F.when(F.col("sales_order_detail_id").isNotNull(), F.lit("found")).otherwise(F.lit("missing")).alias("status"),
        *cols,
    )


def cancel_orders(
    lines: DataFrame, headers: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cancel whole orders; returns (statuses, new lines, new headers)."""
    first = requests.groupBy("sales_order_id").agg(F.min("request_id").alias("first_request"))
    asked = first.select("sales_order_id")
    line_counts = lines.join(asked, "sales_order_id", "left_semi").groupBy("sales_order_id").agg(F.count(F.lit(1)).alias("n"))
    has_header = headers.select("sales_order_id", F.lit(True).alias("h"))
    effects = checkpointed(
        first.join(line_counts, "sales_order_id", "left")
        .join(has_header, "sales_order_id", "left")
        .select(F.col("first_request").alias("request_id"), "sales_order_id", "n", "h")
    )
    statuses = requests.select("request_id", "sales_order_id").join(
        effects.drop("sales_order_id"), "request_id", "left"
    ).select(
        "request_id",
        "sales_order_id",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("lines_removed"),
        F.coalesce("h", F.lit(False)).alias("header_removed"),
    )
    cancelled = effects.select("sales_order_id")
    return (
        statuses,
        lines.join(cancelled, "sales_order_id", "left_anti").select(*lines.columns),
        headers.join(cancelled, "sales_order_id", "left_anti").select(*headers.columns),
    )
