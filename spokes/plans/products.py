"""Product and order-line reports: revenue, units, catalogue and stock.

A line's total is ``unit_price * order_qty * (1 - unit_price_discount)``,
exact in decimals. Lines are aggregated per product or per order before they
meet the (much smaller) product and header tables. One product carries a large
share of all lines, so nothing here windows or collects lines per product;
``stock_coverage_cutoff`` shows how a running sum over that product is split
into independent day buckets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.functions.money import LINE_MONEY, MONEY, line_amount, line_total, money_sum
from spokes.functions.text import loose_key, loose_value
from spokes.operators.relational import dense_top_n, string_agg
from spokes.operators.sequences import last_within_budget
from spokes.plans._defaults import most_common
from spokes.plans.customers import _orders_with_product
from spokes.sources import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def _headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_headers")


def lines_with_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose order has a header, with the header's date and customer."""
    hdr = _headers(spark, data_dir).select("sales_order_id", "order_date", "customer_id")
    return _lines(spark, data_dir).join(hdr, "sales_order_id")


def products_never_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products on no order line."""
    lines = _lines(spark, data_dir).select("product_id")
    return _products(spark, data_dir).join(lines, "product_id", "left_anti").select("product_id", "name")


PRODUCTS_NEVER_ORDERED_SQL = """
SELECT product_id, name FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.product_id = p.product_id)
"""


def low_stock_rows(spark: SparkSession, data_dir: str, below: int = 10) -> DataFrame:
    """Inventory rows holding fewer than ``below`` units, with the product name."""
    inv = read_table(spark, data_dir, "inventory").filter(F.col("quantity") < below)
    return inv.join(_products(spark, data_dir).select("product_id", "name"), "product_id").select(
        "product_id", "name", "location_id", "quantity"
    )


LOW_STOCK_ROWS_SQL = """
SELECT i.product_id, p.name, i.location_id, i.quantity FROM inventory i JOIN products p USING (product_id)
WHERE i.quantity < 10
"""


def revenue_by_product_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line revenue per product name, over lines with a header and a known product."""
    hdr = _headers(spark, data_dir).select("sales_order_id")
    per_product = (
        _lines(spark, data_dir)
        .join(hdr, "sales_order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum(line_total()).alias("revenue"))
    )
    return (
        per_product.join(_products(spark, data_dir).select("product_id", F.col("name").alias("product_name")), "product_id")
        .groupBy("product_name")
        .agg(money_sum("revenue", LINE_MONEY).alias("revenue"))
    )


_LINE_TOTAL = "l.unit_price * l.order_qty * (1 - l.unit_price_discount)"

REVENUE_BY_PRODUCT_NAME_SQL = f"""
SELECT p.name AS product_name, CAST(sum({_LINE_TOTAL}) AS DECIMAL(38,6)) AS revenue
FROM order_lines l JOIN order_headers h USING (sales_order_id) JOIN products p USING (product_id) GROUP BY 1
"""


def products_per_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per vendor id, with the vendor's (smallest) name."""
    return (
        _products(spark, data_dir)
        .filter(F.col("vendor_id").isNotNull())
        .groupBy("vendor_id")
        .agg(F.min("vendor_name").alias("vendor_name"), F.count(F.lit(1)).alias("products"))
    )


PRODUCTS_PER_VENDOR_SQL = """
SELECT vendor_id, min(vendor_name) AS vendor_name, count(*) AS products FROM products
WHERE vendor_id IS NOT NULL GROUP BY 1
"""


def _per_product_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and units per product name, counted per product id first."""
    per_product = _lines(spark, data_dir).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("order_qty").alias("units")
    )
    names = _products(spark, data_dir).select("product_id", F.col("name").alias("product_name"))
    return per_product.join(names, "product_id").groupBy("product_name").agg(
        F.sum("lines").alias("lines"), F.sum("units").alias("units")
    )


_PER_NAME = """
SELECT p.name AS product_name, count(*) AS lines, sum(l.order_qty) AS units
FROM order_lines l JOIN products p USING (product_id) GROUP BY 1
"""


def product_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines per product name (with or without a header)."""
    return _per_product_name(spark, data_dir).select("product_name", "lines")


PRODUCT_LINE_COUNTS_SQL = f"SELECT product_name, lines FROM ({_PER_NAME})"


def product_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units ordered per product name."""
    return _per_product_name(spark, data_dir).select("product_name", "units")


PRODUCT_UNITS_SQL = f"SELECT product_name, units FROM ({_PER_NAME})"


def popular_products(spark: SparkSession, data_dir: str, min_lines: int = 1000) -> DataFrame:
    """Product names on more than ``min_lines`` order lines."""
    return product_line_counts(spark, data_dir).filter(F.col("lines") > min_lines)


POPULAR_PRODUCTS_SQL = f"SELECT product_name, lines FROM ({_PER_NAME}) WHERE lines > 1000"


def rare_products(spark: SparkSession, data_dir: str, low: int = 1, high: int = 9) -> DataFrame:
    """Product names on ``low`` to ``high`` order lines."""
    return product_line_counts(spark, data_dir).filter(F.col("lines").between(low, high))


RARE_PRODUCTS_SQL = f"SELECT product_name, lines FROM ({_PER_NAME}) WHERE lines BETWEEN 1 AND 9"


def product_postal_codes(spark: SparkSession, data_dir: str, product_name: str | None = None) -> DataFrame:
    """Distinct postal codes the product was shipped to (default: the product on most lines)."""
    orders = _orders_with_product(spark, data_dir, product_name)
    ship_to = _headers(spark, data_dir).join(orders, "sales_order_id", "left_semi").select(
        F.col("ship_to_address_id").alias("address_id")
    ).distinct()
    addr = read_table(spark, data_dir, "addresses").select("address_id", "postal_code")
    return addr.join(ship_to, "address_id", "left_semi").select("postal_code").distinct()


_TOP_PRODUCT = """(SELECT rtrim(lower(p.name)) FROM order_lines l JOIN products p USING (product_id)
                   GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""

PRODUCT_POSTAL_CODES_SQL = f"""
SELECT DISTINCT a.postal_code FROM order_headers h JOIN addresses a ON a.address_id = h.ship_to_address_id
WHERE h.sales_order_id IN (SELECT l.sales_order_id FROM order_lines l JOIN products p USING (product_id)
                           WHERE rtrim(lower(p.name)) IN {_TOP_PRODUCT})
"""


def products_to_country(spark: SparkSession, data_dir: str, country: str = "France") -> DataFrame:
    """Distinct product names shipped to ``country`` (name, case-blind)."""
    addr = read_table(spark, data_dir, "addresses").filter(
        loose_key("country_name") == F.lit(loose_value(country))
    ).select(F.col("address_id").alias("ship_to_address_id"))
    orders = _headers(spark, data_dir).join(addr, "ship_to_address_id", "left_semi").select("sales_order_id")
    products = _lines(spark, data_dir).join(orders, "sales_order_id", "left_semi").select("product_id").distinct()
    return (
        _products(spark, data_dir)
        .join(products, "product_id", "left_semi")
        .select(F.col("name").alias("product_name"))
        .distinct()
    )


PRODUCTS_TO_COUNTRY_SQL = """
SELECT DISTINCT p.name AS product_name FROM order_lines l JOIN products p USING (product_id)
JOIN order_headers h USING (sales_order_id) JOIN addresses a ON a.address_id = h.ship_to_address_id
WHERE rtrim(lower(a.country_name)) = 'france'
"""


def vendor_catalogue(spark: SparkSession, data_dir: str, vendor_name: str | None = None) -> DataFrame:
    """Products of one vendor (case-blind name) that have a subcategory.

    Without a name, the vendor with the most products is used.
    """
    products = _products(spark, data_dir)
    if vendor_name is None:
        vendor_name = most_common(products, "vendor_name") or ""
    return products.filter(
        (loose_key("vendor_name") == F.lit(loose_value(vendor_name))) & F.col("subcategory").isNotNull()
    ).select("product_id", "name", "subcategory", "category")


VENDOR_CATALOGUE_SQL = """
SELECT product_id, name, subcategory, category FROM products
WHERE subcategory IS NOT NULL AND rtrim(lower(vendor_name)) =
  (SELECT rtrim(lower(vendor_name)) FROM products WHERE vendor_name IS NOT NULL
   GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
"""


def active_product_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products still on sale that have a vendor and a subcategory."""
    return _products(spark, data_dir).filter(
        F.col("discontinued_date").isNull() & F.col("vendor_id").isNotNull() & F.col("subcategory").isNotNull()
    ).select("product_id", "name", "list_price", "vendor_name", "category")


ACTIVE_PRODUCT_OFFERS_SQL = """
SELECT product_id, name, list_price, vendor_name, category FROM products
WHERE discontinued_date IS NULL AND vendor_id IS NOT NULL AND subcategory IS NOT NULL
"""


def _midnight(day: str) -> F.Column:
    return F.lit(dt.datetime.combine(dt.date.fromisoformat(day), dt.time())).cast("timestamp_ntz")


def discontinued_products_ordered(
    spark: SparkSession, data_dir: str, start: str = "2021-01-01", end: str = "2024-12-31"
) -> DataFrame:
    """Products ordered between ``start`` and ``end`` (midnights, inclusive) and discontinued by ``end``."""
    hdr = _headers(spark, data_dir).filter(F.col("order_date").between(_midnight(start), _midnight(end)))
    ordered = _lines(spark, data_dir).join(hdr.select("sales_order_id"), "sales_order_id", "left_semi")
    products = _products(spark, data_dir).filter(F.col("discontinued_date") <= _midnight(end))
    return products.join(ordered.select("product_id"), "product_id", "left_semi").select(
        "product_id", "name", "discontinued_date"
    )


DISCONTINUED_PRODUCTS_ORDERED_SQL = """
SELECT product_id, name, discontinued_date FROM products
WHERE discontinued_date <= TIMESTAMP '2024-12-31 00:00:00'
  AND product_id IN (SELECT l.product_id FROM order_lines l JOIN order_headers h USING (sales_order_id)
                     WHERE h.order_date BETWEEN TIMESTAMP '2021-01-01' AND TIMESTAMP '2024-12-31')
"""


def period_product_volume(
    spark: SparkSession, data_dir: str, month: str = "2024-02", min_units: int = 100
) -> DataFrame:
    """Products ordered in at least ``min_units`` units during ``month`` (yyyy-MM)."""
    first = dt.date.fromisoformat(month + "-01")
    nxt = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    hdr = _headers(spark, data_dir).filter(
        (F.col("order_date") >= _midnight(first.isoformat())) & (F.col("order_date") < _midnight(nxt.isoformat()))
    )
    units = (
        _lines(spark, data_dir)
        .join(hdr.select("sales_order_id"), "sales_order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("order_qty").alias("units"))
        .filter(F.col("units") >= min_units)
    )
    return units.join(_products(spark, data_dir).select("product_id", "name"), "product_id").select(
        "product_id", "name", "units"
    )


PERIOD_PRODUCT_VOLUME_SQL = """
SELECT p.product_id, p.name, sum(l.order_qty) AS units
FROM order_lines l JOIN order_headers h USING (sales_order_id) JOIN products p USING (product_id)
WHERE strftime(h.order_date, '%Y-%m') = '2024-02'
GROUP BY 1, 2 HAVING sum(l.order_qty) >= 100
"""


def weighted_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and the quantity-weighted mean unit price per product (discount ignored)."""
    agg = _lines(spark, data_dir).groupBy("product_id").agg(
        F.sum("order_qty").alias("units"), F.sum(F.col("unit_price") * F.col("order_qty")).alias("amount")
    )
    return agg.select(
        "product_id",
        "units",
        (F.col("amount").cast("double") / F.nullif(F.col("units"), F.lit(0)).cast("double")).alias("avg_price"),
    )


WEIGHTED_UNIT_PRICE_SQL = """
SELECT product_id, sum(order_qty) AS units,
       CAST(sum(unit_price * order_qty) AS DOUBLE) / nullif(sum(order_qty), 0) AS avg_price
FROM order_lines GROUP BY 1
"""


def category_cost_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and month: product cost against line revenue, and their ratio."""
    products = _products(spark, data_dir).select("product_id", "category", "standard_cost")
    lines = lines_with_header(spark, data_dir).join(products, "product_id")
    agg = lines.groupBy("category", F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        money_sum(F.col("standard_cost") * F.col("order_qty"), MONEY).alias("cost"),
        money_sum(line_total(), LINE_MONEY).alias("revenue"),
    )
    return agg.withColumn(
        "ratio",
        F.when(F.col("revenue") != 0, F.col("cost").cast("double") / F.col("revenue").cast("double")),
    )


CATEGORY_COST_RATIO_SQL = f"""
SELECT p.category, strftime(h.order_date, '%Y-%m') AS month,
       CAST(sum(p.standard_cost * l.order_qty) AS DECIMAL(38,4)) AS cost,
       CAST(sum({_LINE_TOTAL}) AS DECIMAL(38,6)) AS revenue,
       CASE WHEN sum({_LINE_TOTAL}) <> 0
            THEN CAST(sum(p.standard_cost * l.order_qty) AS DOUBLE) / CAST(sum({_LINE_TOTAL}) AS DOUBLE) END AS ratio
FROM order_lines l JOIN order_headers h USING (sales_order_id) JOIN products p USING (product_id)
GROUP BY 1, 2
"""

# The product categories that get their own revenue column, and the column names.
PIVOT_CATEGORIES = {"Cycles": "cycles", "Parts": "parts", "Apparel": "apparel", "Gear": "gear"}


def category_sales_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly line revenue with one column per product category (NULL when none)."""
    products = _products(spark, data_dir).select("product_id", "category")
    lines = lines_with_header(spark, data_dir).join(products, "product_id")
    sums = [
        money_sum(F.when(F.col("category") == F.lit(cat), line_total()), LINE_MONEY).alias(col)
        for cat, col in PIVOT_CATEGORIES.items()
    ]
    return lines.groupBy(F.year("order_date").alias("year")).agg(*sums)


CATEGORY_SALES_PIVOT_SQL = f"""
SELECT CAST(year(h.order_date) AS INTEGER) AS year,
       CAST(sum({_LINE_TOTAL}) FILTER (WHERE p.category = 'Cycles') AS DECIMAL(38,6)) AS cycles,
       CAST(sum({_LINE_TOTAL}) FILTER (WHERE p.category = 'Parts') AS DECIMAL(38,6)) AS parts,
       CAST(sum({_LINE_TOTAL}) FILTER (WHERE p.category = 'Apparel') AS DECIMAL(38,6)) AS apparel,
       CAST(sum({_LINE_TOTAL}) FILTER (WHERE p.category = 'Gear') AS DECIMAL(38,6)) AS gear
FROM order_lines l JOIN order_headers h USING (sales_order_id) JOIN products p USING (product_id)
GROUP BY 1
"""


def top_three_products_per_category(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Per category, products with the ``n`` highest distinct revenues (ties share a rank).

    The ranking window runs over one row per product, after lines are summed.
    """
    revenue = _lines(spark, data_dir).groupBy("product_id").agg(
        money_sum(line_total(), LINE_MONEY).alias("revenue")
    )
    products = _products(spark, data_dir).filter(F.col("category").isNotNull()).select("product_id", "name", "category")
    ranked = dense_top_n(revenue.join(products, "product_id"), ["category"], F.col("revenue").desc(), n, "revenue_rank")
    return ranked.select("category", "product_id", "name", "revenue", "revenue_rank")


TOP_THREE_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH r AS (SELECT p.category, p.product_id, p.name, CAST(sum({_LINE_TOTAL}) AS DECIMAL(38,6)) AS revenue
           FROM order_lines l JOIN products p USING (product_id) WHERE p.category IS NOT NULL GROUP BY 1, 2, 3),
k AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS INTEGER) AS revenue_rank FROM r)
SELECT * FROM k WHERE revenue_rank <= 3
"""


def product_stock_and_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: stock and ordered units, each summed on its own side before joining."""
    stock = read_table(spark, data_dir, "inventory").groupBy("product_id").agg(F.sum("quantity").alias("stock_units"))
    sold = _lines(spark, data_dir).groupBy("product_id").agg(
        F.sum("order_qty").alias("ordered_units"), F.count(F.lit(1)).alias("order_lines")
    )
    joined = (
        _products(spark, data_dir)
        .select("product_id", "name")
        .join(stock, "product_id", "left")
        .join(sold, "product_id", "left")
        .select(
            "product_id",
            "name",
            F.coalesce("stock_units", F.lit(0)).cast("bigint").alias("stock_units"),
            F.coalesce("ordered_units", F.lit(0)).cast("bigint").alias("ordered_units"),
            F.coalesce("order_lines", F.lit(0)).cast("bigint").alias("order_lines"),
        )
    )
    return joined.filter((F.col("stock_units") != 0) | (F.col("ordered_units") != 0))


PRODUCT_STOCK_AND_SALES_SQL = """
SELECT p.product_id, p.name, CAST(coalesce(s.q, 0) AS BIGINT) AS stock_units,
       CAST(coalesce(o.u, 0) AS BIGINT) AS ordered_units, CAST(coalesce(o.n, 0) AS BIGINT) AS order_lines
FROM products p
LEFT JOIN (SELECT product_id, sum(quantity) AS q FROM inventory GROUP BY 1) s USING (product_id)
LEFT JOIN (SELECT product_id, sum(order_qty) AS u, count(*) AS n FROM order_lines GROUP BY 1) o USING (product_id)
WHERE coalesce(s.q, 0) <> 0 OR coalesce(o.u, 0) <> 0
"""


def daily_product_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order day: distinct product names sold, counted and listed in code point order."""
    names = _products(spark, data_dir).select("product_id", "name")
    pairs = (
        lines_with_header(spark, data_dir)
        .join(names, "product_id")
        .select(F.to_date("order_date").alias("order_day"), "name")
        .distinct()
    )
    counts = pairs.groupBy("order_day").agg(F.count(F.lit(1)).alias("num_sold"))
    return counts.join(string_agg(pairs, ["order_day"], "name", ",", "products"), "order_day")


DAILY_PRODUCT_LISTS_SQL = """
SELECT CAST(h.order_date AS DATE) AS order_day, count(DISTINCT p.name) AS num_sold,
       array_to_string(list_sort(list_distinct(list(p.name))), ',') AS products
FROM order_lines l JOIN order_headers h USING (sales_order_id) JOIN products p USING (product_id)
GROUP BY 1
"""


def first_year_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lines of each product in the first year it was ordered.

    The first years come from an aggregate that reads only keys and dates. Lines then meet them on (product, year);
    one row per product is on that side, so Spark can broadcast it, or split the lines of a hot product.
    """
    lines = lines_with_header(spark, data_dir).select("product_id", F.year("order_date").alias("first_year"), "order_qty", "unit_price")
    firsts = lines.groupBy("product_id").agg(F.min("first_year").alias("first_year"))
    return lines.join(firsts, ["product_id", "first_year"]).select("product_id", "first_year", "order_qty", "unit_price")


FIRST_YEAR_PRODUCT_SALES_SQL = """
WITH l AS (SELECT l.product_id, CAST(year(h.order_date) AS INTEGER) AS y, l.order_qty, l.unit_price
           FROM order_lines l JOIN order_headers h USING (sales_order_id))
SELECT product_id, y AS first_year, order_qty, unit_price FROM l
WHERE y = (SELECT min(y) FROM l l2 WHERE l2.product_id = l.product_id)
"""


def order_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with its order date and product name."""
    names = _products(spark, data_dir).select("product_id", F.col("name").alias("product_name"))
    return lines_with_header(spark, data_dir).join(names, "product_id").select(
        "sales_order_id", "order_date", "product_name"
    )


ORDER_PRODUCT_NAMES_SQL = """
SELECT l.sales_order_id, h.order_date, p.name AS product_name
FROM order_lines l JOIN order_headers h USING (sales_order_id) JOIN products p USING (product_id)
"""


def order_avg_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: (sum of quantity) div (number of lines), truncated."""
    return _lines(spark, data_dir).groupBy("sales_order_id").agg(
        (F.sum("order_qty") / F.count(F.lit(1))).cast("bigint").alias("avg_qty")
    ).select("sales_order_id", F.col("avg_qty"))


ORDER_AVG_QUANTITY_SQL = """
SELECT sales_order_id, CAST(sum(order_qty) // count(*) AS BIGINT) AS avg_qty FROM order_lines GROUP BY 1
"""


def order_quantity_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest line quantity per order."""
    return _lines(spark, data_dir).groupBy("sales_order_id").agg(
        F.min("order_qty").alias("min_qty"), F.max("order_qty").alias("max_qty")
    )


ORDER_QUANTITY_RANGE_SQL = """
SELECT sales_order_id, min(order_qty) AS min_qty, max(order_qty) AS max_qty FROM order_lines GROUP BY 1
"""


def large_orders(spark: SparkSession, data_dir: str, min_units: int = 300) -> DataFrame:
    """Orders whose lines add up to more than ``min_units`` units."""
    return (
        _lines(spark, data_dir)
        .groupBy("sales_order_id")
        .agg(F.sum("order_qty").alias("total_qty"))
        .filter(F.col("total_qty") > min_units)
    )


LARGE_ORDERS_SQL = """
SELECT sales_order_id, sum(order_qty) AS total_qty FROM order_lines GROUP BY 1 HAVING sum(order_qty) > 300
"""


def orders_by_line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with their summed line totals, largest first (order id breaks ties)."""
    totals = _lines(spark, data_dir).groupBy("sales_order_id").agg(
        money_sum(line_total(), LINE_MONEY).alias("line_total")
    )
    hdr = _headers(spark, data_dir).select("sales_order_id", "customer_id", "order_date", "total_due")
    return hdr.join(totals, "sales_order_id").orderBy(F.col("line_total").desc(), "sales_order_id")


ORDERS_BY_LINE_TOTAL_SQL = f"""
SELECT h.sales_order_id, h.customer_id, h.order_date, h.total_due, CAST(sum({_LINE_TOTAL}) AS DECIMAL(38,6)) AS line_total
FROM order_headers h JOIN order_lines l USING (sales_order_id)
GROUP BY 1, 2, 3, 4 ORDER BY line_total DESC, h.sales_order_id
"""


def _order_lines_view(spark: SparkSession, data_dir: str, hdr: DataFrame) -> DataFrame:
    acc = read_table(spark, data_dir, "customer_accounts").select(
        "customer_id", F.col("store_name").alias("company_name")
    )
    names = _products(spark, data_dir).select("product_id", F.col("name").alias("product_name"))
    hdr = hdr.select("sales_order_id", "order_date", "customer_id").join(acc, "customer_id")
    return (
        _lines(spark, data_dir)
        .join(hdr, "sales_order_id")
        .join(names, "product_id")
        .select(
            "company_name", "sales_order_id", "order_date", "product_id", "product_name",
            "order_qty", "unit_price", line_amount().alias("line_amount"),
        )
    )


def customer_order_lines_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-level view of customer orders: store name, product and price times quantity."""
    return _order_lines_view(spark, data_dir, _headers(spark, data_dir))


_LINES_VIEW = """
SELECT c.store_name AS company_name, l.sales_order_id, h.order_date, l.product_id, p.name AS product_name,
       l.order_qty, l.unit_price, CAST(l.unit_price * l.order_qty AS DECIMAL(30,4)) AS line_amount
FROM order_lines l JOIN order_headers h USING (sales_order_id) JOIN customer_accounts c USING (customer_id)
JOIN products p USING (product_id)
"""

CUSTOMER_ORDER_LINES_VIEW_SQL = _LINES_VIEW


def orders_of_previous_day(spark: SparkSession, data_dir: str, as_of: str = "2024-06-30") -> DataFrame:
    """The order line view for orders placed on the calendar day before ``as_of``.

    The day is turned into a timestamp range on the header scan, so it is
    pushed down to the Parquet reader.
    """
    day = dt.date.fromisoformat(as_of)
    hdr = _headers(spark, data_dir).filter(
        (F.col("order_date") >= _midnight((day - dt.timedelta(days=1)).isoformat()))
        & (F.col("order_date") < _midnight(day.isoformat()))
    )
    return _order_lines_view(spark, data_dir, hdr)


ORDERS_OF_PREVIOUS_DAY_SQL = f"""
SELECT * FROM ({_LINES_VIEW}) WHERE CAST(order_date AS DATE) = DATE '2024-06-29'
"""


def stock_coverage_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stocked product, the last line its total stock covers when lines are served in order.

    Lines are served by (order_date, sales_order_detail_id); copies of a line
    are served together. The running sum is computed in two levels so a
    product holding a large share of all lines is never sorted in one task:

    1. units per (product, order day), a partial aggregate;
    2. a running sum over the days of each product (bounded by the calendar),
       which finds the one day where the stock runs out;
    3. a running sum over the lines of just that day, offset by the units of
       all earlier days.
    """
    stock = read_table(spark, data_dir, "inventory").groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("stock")
    )
    lines = lines_with_header(spark, data_dir).join(stock, "product_id", "left_semi").select(
        "product_id", "order_date", "sales_order_detail_id", "order_qty", F.to_date("order_date").alias("day")
    )
    # Both levels read the same columns, so lines and headers are shuffled once, for both.
    cut = last_within_budget(
        lines, stock, "product_id", "day", ["order_date", "sales_order_detail_id"], "order_qty",
        "sales_order_detail_id", "stock",
    )
    return cut.select("product_id", "stock", "sales_order_detail_id", F.col("covered").alias("covered_units"))


STOCK_COVERAGE_CUTOFF_SQL = """
WITH s AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS stock FROM inventory GROUP BY 1),
l AS (SELECT l.product_id, h.order_date, l.sales_order_detail_id, l.order_qty
      FROM order_lines l JOIN order_headers h USING (sales_order_id)),
r AS (SELECT product_id, sales_order_detail_id,
             sum(order_qty) OVER (PARTITION BY product_id ORDER BY order_date, sales_order_detail_id
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
      FROM l),
f AS (SELECT r.*, s.stock, row_number() OVER (PARTITION BY r.product_id ORDER BY run DESC, sales_order_detail_id DESC) AS rn
      FROM r JOIN s USING (product_id) WHERE run <= s.stock)
SELECT product_id, stock, sales_order_detail_id, CAST(run AS BIGINT) AS covered_units FROM f WHERE rn = 1
"""
