"""Reviews of the master data and the feeds: repeated and late rows, changes, addresses, the reporting tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokes.functions.money import MONEY, money_sum
from spokes.plans.employees import employees, parent_path
from spokes.plans.sales_analysis import LATEST_INVOICES, SINGLE_LINES, latest_invoices, single_lines
from spokes.sources import read_table


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order day, line rows that arrived more than once and (order, product) pairs repeated under new ids.

    Copies are folded per line id, then per pair, then per order, so each step gets fewer rows.
    """
    lines = read_table(spark, data_dir, "order_lines").groupBy("sales_order_id", "product_id", "sales_order_detail_id").agg(F.count(F.lit(1)).alias("copies"))
    pairs = lines.groupBy("sales_order_id", "product_id").agg(F.count(F.lit(1)).alias("ids"), F.sum("copies").alias("rows"))
    totals = {
        "lines": F.sum("ids"), "repeated_rows": F.sum(F.col("rows") - F.col("ids")),
        "repeated_pairs": F.count_if(F.col("ids") > 1), "pair_lines": F.sum(F.col("ids") - 1),
    }
    orders = pairs.groupBy("sales_order_id").agg(*[total.alias(name) for name, total in totals.items()])
    days = read_table(spark, data_dir, "order_headers").select("sales_order_id", F.to_date("order_date").alias("day"))
    return orders.join(days, "sales_order_id", "left").groupBy("day").agg(*[F.sum(name).alias(name) for name in totals])


DUPLICATE_LINE_REPORT_SQL = """
WITH l AS (SELECT sales_order_id, product_id, count(DISTINCT sales_order_detail_id) AS ids, count(*) AS n FROM order_lines GROUP BY 1, 2)
SELECT CAST(h.order_date AS DATE) AS day, CAST(sum(ids) AS BIGINT) AS lines, CAST(sum(n - ids) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE ids > 1) AS repeated_pairs, CAST(sum(ids - 1) AS BIGINT) AS pair_lines
FROM l LEFT JOIN order_headers h USING (sales_order_id) GROUP BY 1
"""


def late_line_modifications(spark: SparkSession, data_dir: str, min_days: int = 60) -> DataFrame:
    """Order lines modified months after their order date, per product and order month."""
    headers = read_table(spark, data_dir, "order_headers").select("sales_order_id", "order_date")
    lines = single_lines(spark, data_dir, "sales_order_id", "product_id", "order_qty", "modified_date").join(headers, "sales_order_id")
    delay = F.datediff(F.to_date("modified_date"), F.to_date("order_date"))
    late = delay >= min_days
    per = lines.groupBy("product_id", F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(late).alias("late_lines"),
        F.sum(F.when(late, F.col("order_qty"))).alias("late_units"), F.max(delay).alias("longest_delay"),
    )
    return per.filter("late_lines > 0")


LATE_LINE_MODIFICATIONS_SQL = f"""
WITH l AS (SELECT l.product_id, l.order_qty, strftime(h.order_date, '%Y-%m') AS month,
                  date_diff('day', CAST(h.order_date AS DATE), CAST(l.modified_date AS DATE)) AS delay
           FROM {SINGLE_LINES} l JOIN order_headers h USING (sales_order_id))
SELECT product_id, month, count(*) AS lines, count(*) FILTER (WHERE delay >= 60) AS late_lines,
       CAST(sum(order_qty) FILTER (WHERE delay >= 60) AS BIGINT) AS late_units, CAST(max(delay) AS INTEGER) AS longest_delay
FROM l GROUP BY 1, 2 HAVING count(*) FILTER (WHERE delay >= 60) > 0
"""


def customer_orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with orders that have no order line, and how many."""
    lines = read_table(spark, data_dir, "order_lines").select("sales_order_id")
    empty = read_table(spark, data_dir, "order_headers").join(lines, "sales_order_id", "left_anti")
    return empty.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders_without_lines"))


CUSTOMER_ORDERS_WITHOUT_LINES_SQL = """
SELECT customer_id, count(*) AS orders_without_lines FROM order_headers h
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.sales_order_id = h.sales_order_id) GROUP BY 1
"""


def person_extract_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who was added, changed, vanished or returned between consecutive person extracts."""
    rows = read_table(spark, data_dir, "person_extracts").dropDuplicates(["extract_id", "business_entity_id"])
    in_order = Window.orderBy("extract_id")  # one row per extract
    extracts = rows.select("extract_id").distinct().select(
        "extract_id", F.row_number().over(in_order).alias("n"), F.lead("extract_id").over(in_order).alias("next_extract")
    )
    person = Window.partitionBy("business_entity_id").orderBy("n")
    values = F.struct("n", "first_name", "last_name", "email_promotion")
    seen = rows.join(extracts, "extract_id").withColumns({"before": F.lag(values).over(person), "next_n": F.lead("n").over(person)})
    differs = lambda name: ~F.col(name).eqNullSafe(F.col(f"before.{name}"))
    names, promotion = differs("first_name") | differs("last_name"), differs("email_promotion")
    there_before = F.col("before.n") == F.col("n") - 1
    change = F.when(F.col("before").isNull(), "added").when(~there_before, "returned").when(names | promotion, "changed")
    changed = F.col("change") == "changed"
    appeared = seen.withColumn("change", change).filter("change is not null").select(
        "extract_id", "business_entity_id", "change", F.when(changed, names).alias("name_changed"), F.when(changed, promotion).alias("promotion_changed")
    )
    left = seen.filter("next_extract is not null and (next_n is null or next_n > n + 1)")
    unknown = F.lit(None).cast("boolean")
    return appeared.union(left.select("next_extract", "business_entity_id", F.lit("vanished"), unknown, unknown))


PERSON_EXTRACT_CHANGES_SQL = """
WITH x AS (SELECT extract_id, lag(extract_id) OVER (ORDER BY extract_id) AS before FROM (SELECT DISTINCT extract_id FROM person_extracts)),
e AS (SELECT DISTINCT extract_id, business_entity_id, first_name, last_name, email_promotion FROM person_extracts),
f AS (SELECT business_entity_id, min(extract_id) AS first FROM e GROUP BY 1),
j AS (SELECT e.extract_id, e.business_entity_id,
        CASE WHEN f.first = e.extract_id THEN 'added' WHEN b.business_entity_id IS NULL THEN 'returned'
             WHEN (e.first_name, e.last_name, e.email_promotion) IS DISTINCT FROM (b.first_name, b.last_name, b.email_promotion) THEN 'changed' END AS change,
        e.first_name IS DISTINCT FROM b.first_name OR e.last_name IS DISTINCT FROM b.last_name AS n, e.email_promotion IS DISTINCT FROM b.email_promotion AS p
      FROM e JOIN x USING (extract_id) JOIN f USING (business_entity_id)
      LEFT JOIN e b ON b.extract_id = x.before AND b.business_entity_id = e.business_entity_id)
SELECT extract_id, business_entity_id, change, CASE WHEN change = 'changed' THEN n END AS name_changed,
       CASE WHEN change = 'changed' THEN p END AS promotion_changed FROM j WHERE change IS NOT NULL
UNION ALL
SELECT x.extract_id, b.business_entity_id, 'vanished', NULL, NULL FROM x JOIN e b ON b.extract_id = x.before
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.extract_id = x.extract_id AND e.business_entity_id = b.business_entity_id)
"""


def main_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main address of every person and store: those flagged as home, or the only one."""
    addresses = read_table(spark, data_dir, "addresses").select("entity_id", "address_id", "address_type")
    counts = addresses.groupBy("entity_id").agg(F.count(F.lit(1)).alias("n"))
    return addresses.join(counts, "entity_id").filter("n = 1 or lower(address_type) = 'home'").drop("n")


MAIN_ADDRESSES_SQL = """
SELECT entity_id, address_id, address_type FROM addresses
QUALIFY count(*) OVER (PARTITION BY entity_id) = 1 OR lower(address_type) = 'home'
"""


def customers_with_multiple_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons with two or more addresses and how their orders split between them."""
    accounts = read_table(spark, data_dir, "customer_accounts").filter("person_id is not null").select("customer_id", "person_id")
    addresses = read_table(spark, data_dir, "addresses").select(F.col("entity_id").alias("person_id"), "address_id", "address_type")
    several = addresses.groupBy("person_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").join(accounts, "person_id", "left_semi").select("person_id")
    headers = read_table(spark, data_dir, "order_headers").select("sales_order_id", "customer_id", "ship_to_address_id")
    went_to = F.coalesce("delivery_address_id", "ship_to_address_id").alias("address_id")
    theirs = headers.join(accounts.join(several, "person_id", "left_semi"), "customer_id")
    orders = theirs.join(latest_invoices(spark, data_dir), "sales_order_id", "left").groupBy("person_id", went_to).agg(F.count(F.lit(1)).alias("orders"))
    totals = orders.groupBy("person_id").agg(F.sum("orders").alias("person_orders"))
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    found = addresses.join(several, "person_id", "left_semi").join(totals, "person_id", "left").join(orders, ["person_id", "address_id"], "left")
    return found.select("person_id", "address_id", "address_type", count("orders"), count("person_orders")).withColumn(
        "share", F.try_divide(F.col("orders").cast("double"), F.col("person_orders"))
    )


CUSTOMERS_WITH_MULTIPLE_ADDRESSES_SQL = f"""
WITH p AS (SELECT entity_id AS person_id FROM addresses GROUP BY 1 HAVING count(*) > 1 AND entity_id IN (SELECT person_id FROM customer_accounts)),
o AS (SELECT c.person_id, coalesce(i.delivery_address_id, h.ship_to_address_id) AS address_id
      FROM order_headers h JOIN customer_accounts c USING (customer_id) LEFT JOIN {LATEST_INVOICES} i USING (sales_order_id)),
n AS (SELECT person_id, address_id, count(*) AS orders FROM o GROUP BY 1, 2),
t AS (SELECT person_id, count(*) AS person_orders FROM o GROUP BY 1)
SELECT p.person_id, a.address_id, a.address_type, coalesce(n.orders, 0) AS orders, coalesce(t.person_orders, 0) AS person_orders,
       CASE WHEN t.person_orders > 0 THEN CAST(coalesce(n.orders, 0) AS DOUBLE) / t.person_orders END AS share
FROM p JOIN addresses a ON a.entity_id = p.person_id LEFT JOIN t USING (person_id)
LEFT JOIN n ON n.person_id = p.person_id AND n.address_id = a.address_id
"""


def _employee_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with the total of the orders they took, null without orders."""
    sales = read_table(spark, data_dir, "order_headers").groupBy(F.col("sales_person_id").alias("business_entity_id")).agg(money_sum("total_due").alias("sales"))
    return employees(spark, data_dir).select("business_entity_id", "org_node").join(sales, "business_entity_id", "left")


def salespeople_outselling_supervisor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salespeople whose orders total more than those of their direct supervisor."""
    staff = _employee_sales(spark, data_dir).filter("sales is not null")
    above = staff.select(F.col("org_node").alias("parent"), F.col("business_entity_id").alias("supervisor_id"), F.col("sales").alias("supervisor_sales"))
    return staff.withColumn("parent", parent_path()).join(above, "parent").filter("sales > supervisor_sales").select(
        "business_entity_id", "sales", "supervisor_id", "supervisor_sales"
    )


_STAFF = """e AS (SELECT p.business_entity_id, p.org_node, s.sales FROM persons p
      LEFT JOIN (SELECT sales_person_id, CAST(sum(total_due) AS DECIMAL(38,4)) AS sales FROM order_headers GROUP BY 1) s
      ON s.sales_person_id = p.business_entity_id WHERE p.org_node IS NOT NULL)"""

SALESPEOPLE_OUTSELLING_SUPERVISOR_SQL = f"""
WITH {_STAFF}
SELECT e.business_entity_id, e.sales, s.business_entity_id AS supervisor_id, s.sales AS supervisor_sales
FROM e JOIN e s ON len(e.org_node) > 0 AND s.org_node = e.org_node[1:len(e.org_node) - 1] WHERE e.sales > s.sales
"""


def org_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every employee, their own sales and those of everyone below them in the reporting tree.

    Each employee counts towards every path above their own; the sums per path are
    partial aggregates, so the root gathers no rows.
    """
    staff = _employee_sales(spark, data_dir).withColumn("own_sales", F.coalesce("sales", F.lit(0)).cast(MONEY))
    depth = F.size("org_node")
    paths = F.transform(F.sequence(F.lit(0), depth), lambda k: F.slice("org_node", 1, k))
    above = staff.select(F.explode(paths).alias("path"), depth.alias("depth"), "own_sales").filter(F.size("path") < F.col("depth"))
    below = above.groupBy(F.col("path").alias("org_node")).agg(F.count(F.lit(1)).alias("below"), F.sum("own_sales").alias("below_sales"))
    return staff.join(below, "org_node", "left").select(
        "business_entity_id",
        depth.alias("depth"),
        (F.coalesce("below", F.lit(0)) + 1).alias("team_size"),
        "own_sales",
        (F.col("own_sales") + F.coalesce("below_sales", F.lit(0))).cast(MONEY).alias("team_sales"),
    )


ORG_SALES_ROLLUP_SQL = f"""
WITH {_STAFF}
SELECT e.business_entity_id, CAST(len(e.org_node) AS INTEGER) AS depth, 1 + count(c.business_entity_id) AS team_size,
       CAST(coalesce(e.sales, 0) AS DECIMAL(38,4)) AS own_sales,
       CAST(coalesce(e.sales, 0) + coalesce(sum(c.sales), 0) AS DECIMAL(38,4)) AS team_sales
FROM e LEFT JOIN e c ON len(c.org_node) > len(e.org_node) AND c.org_node[1:len(e.org_node)] = e.org_node
GROUP BY e.business_entity_id, e.org_node, e.sales
"""


def category_supply_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many subcategories, vendors and products each product category has."""
    return read_table(spark, data_dir, "products").groupBy("category").agg(
        F.count_distinct("subcategory").alias("subcategories"), F.count_distinct("vendor_id").alias("vendors"), F.count(F.lit(1)).alias("products")
    )


CATEGORY_SUPPLY_COUNTS_SQL = """
SELECT category, count(DISTINCT subcategory) AS subcategories, count(DISTINCT vendor_id) AS vendors, count(*) AS products
FROM products GROUP BY 1
"""
