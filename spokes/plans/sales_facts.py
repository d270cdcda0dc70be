"""Loading order lines into a sales fact table, with unusable lines set aside.

Each load looks at the lines that are not in the table yet, appends those it can use as a folder of their own, and
keeps the others with the reason. Those are tried again next time, as a missing order may arrive later. So a load can be
repeated at any time, and every line is either a fact or a reject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.functions.dates import compact_date
from spokes.functions.money import LINE_MONEY, line_total
from spokes.plans.dimensions import person_scd2_load
from spokes.sources import read_table
from spokes.sources.snapshots import SnapshotStore, job_root
from spokes.sources.tables import table_path

FACT_COLUMNS = [
    "sales_order_detail_id", "sales_order_id", "order_date_key", "ship_date_key", "customer_id", "person_id", "person_version_start",
    "product_id", "order_qty", "net_amount",
]


def order_facts(headers: DataFrame, accounts: DataFrame, versions: DataFrame) -> DataFrame:
    """What the lines of an order share: its dates as keys, its customer, and the person's version in force at the time.

    The interval join runs on orders, before they meet their lines, and on the few versions of one person.
    """
    versions = versions.select(F.col("business_entity_id").alias("version_of"), F.col("start_date").alias("person_version_start"), "end_date")
    orders = headers.select("sales_order_id", "customer_id", "order_date", "ship_date").join(accounts.select("customer_id", "person_id"), "customer_id", "left")
    in_force = (
        (F.col("version_of") == F.col("person_id")) & (F.col("person_version_start") <= F.col("order_date"))
        & (F.col("end_date").isNull() | (F.col("order_date") < F.col("end_date")))
    )
    return orders.join(versions, in_force, "left").select(
        "sales_order_id", "customer_id", "person_id", "person_version_start",
        compact_date("order_date").cast("int").alias("order_date_key"), compact_date("ship_date").cast("int").alias("ship_date_key"),
    )


def split_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """The lines with their order's facts, net amount and ``reason``: null if the line can be used."""
    known = products.select("product_id", F.lit(True).alias("known_product")).distinct()
    joined = lines.join(orders.withColumn("known_order", F.lit(True)), "sales_order_id", "left").join(known, "product_id", "left")
    reason = F.concat_ws(", ", F.when(F.col("known_order").isNull(), "no order header"), F.when(F.col("known_product").isNull(), "unknown product"))
    return joined.select("*", line_total().cast(LINE_MONEY).alias("net_amount"), F.nullif(reason, F.lit("")).alias("reason"))


def sales_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all lines that are not in the fact table yet, and return the table."""
    table = lambda name: read_table(spark, data_dir, name)
    inputs = ["order_lines", "order_headers", "customer_accounts", "person_extracts", "products"]
    store = SnapshotStore(spark, job_root(spark, "sales_facts", *[table_path(data_dir, name) for name in inputs]))
    loads = store.committed_versions()
    lines = table("order_lines").select("sales_order_detail_id", "sales_order_id", "product_id", "order_qty", "unit_price", "unit_price_discount")
    lines = lines.dropDuplicates(["sales_order_detail_id"])  # copies of a line are equal
    if loads:
        lines = lines.join(facts(store).select("sales_order_detail_id"), "sales_order_detail_id", "left_anti")
    orders = order_facts(table("order_headers"), table("customer_accounts"), person_scd2_load(spark, data_dir))
    split = split_lines(lines, orders, table("products"))
    good, bad = split.filter("reason is null").select(*FACT_COLUMNS), split.filter("reason is not null")
    version = (loads[-1] if loads else 0) + 1
    store.commit(version, {"facts": good, "rejects": bad.select(*lines.columns, "reason")})
    return facts(store)


def facts(store: SnapshotStore) -> DataFrame:
    """The facts of all loads."""
    return store.spark.read.parquet(*[f"{store.version_dir(version)}/facts" for version in store.committed_versions()])


def rejects(store: SnapshotStore) -> DataFrame:
    """The lines that the last load could not use, with the reason."""
    return store.read(store.latest(), "rejects")


SALES_FACT_LOAD_SQL = """
WITH e AS (SELECT DISTINCT extract_id, extracted_at, business_entity_id, email_promotion FROM person_extracts),
f AS (SELECT *, last_value(email_promotion IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
             first_value(email_promotion) OVER w AS first_one, row_number() OVER w AS n
      FROM e WINDOW w AS (PARTITION BY business_entity_id ORDER BY extract_id)),
v AS (SELECT *, lead(extracted_at) OVER (PARTITION BY business_entity_id ORDER BY extract_id) AS until FROM f
      WHERE n = 1 OR (first_one IS NOT NULL AND email_promotion IS NOT NULL AND email_promotion <> before))
SELECT l.sales_order_detail_id, l.sales_order_id, CAST(strftime(h.order_date, '%Y%m%d') AS INTEGER) AS order_date_key,
       CAST(strftime(h.ship_date, '%Y%m%d') AS INTEGER) AS ship_date_key, h.customer_id, c.person_id, v.extracted_at AS person_version_start,
       l.product_id, l.order_qty, CAST(l.unit_price * l.order_qty * (1 - l.unit_price_discount) AS DECIMAL(38,6)) AS net_amount
FROM (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY sales_order_detail_id) = 1) l
JOIN order_headers h USING (sales_order_id) SEMI JOIN products p ON p.product_id = l.product_id
LEFT JOIN customer_accounts c ON c.customer_id = h.customer_id
LEFT JOIN v ON v.business_entity_id = c.person_id AND v.extracted_at <= h.order_date AND (v.until IS NULL OR h.order_date < v.until)
"""
