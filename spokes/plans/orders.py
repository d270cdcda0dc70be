"""Reports over order headers: dates, totals, days and ship-to countries.

Aggregations are written to be combined map-side (partial aggregates) before
any shuffle, and per-customer or per-day picks use ``min_by``/``max_by``
aggregates instead of windows, so a customer holding a large share of all
orders never lands in a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.functions.dates import compact_date, us_date
from spokes.functions.money import MONEY, money_sum
from spokes.functions.text import byte_length, loose_equals
from spokes.operators.relational import pick_per_key, top_k
from spokes.operators.sequences import merge_intervals, moving_sum_rows
from spokes.sources import read_table

HEADER_COLUMNS = ["sales_order_id", "customer_id", "order_date", "total_due"]


def _headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_headers")


def first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest order; equal dates resolve to the smallest order id."""
    return _headers(spark, data_dir).select(*HEADER_COLUMNS).orderBy("order_date", "sales_order_id").limit(1)


FIRST_ORDER_SQL = """
SELECT sales_order_id, customer_id, order_date, total_due FROM order_headers
ORDER BY order_date, sales_order_id LIMIT 1
"""


def orders_since_date(spark: SparkSession, data_dir: str, since: str = "2024-01-01") -> DataFrame:
    """Orders placed at or after midnight of ``since``."""
    start = dt.datetime.combine(dt.date.fromisoformat(since), dt.time())
    return (
        _headers(spark, data_dir)
        .filter(F.col("order_date") >= F.lit(start).cast("timestamp_ntz"))
        .select("sales_order_id", "customer_id", "order_date", "status", "total_due")
    )


ORDERS_SINCE_DATE_SQL = """
SELECT sales_order_id, customer_id, order_date, status, total_due FROM order_headers
WHERE order_date >= TIMESTAMP '2024-01-01 00:00:00'
"""


def orders_over_amount(spark: SparkSession, data_dir: str, amount: float = 200) -> DataFrame:
    """Orders whose total due exceeds ``amount``."""
    return (
        _headers(spark, data_dir)
        .filter(F.col("total_due") > F.lit(amount).cast("decimal(19,4)"))
        .select(*HEADER_COLUMNS)
    )


ORDERS_OVER_AMOUNT_SQL = """
SELECT sales_order_id, customer_id, order_date, total_due FROM order_headers WHERE total_due > 200
"""


def priciest_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order tied at the largest total due, with its date."""
    hdr = _headers(spark, data_dir)
    top = hdr.select(F.max("total_due")).scalar()
    return hdr.filter(F.col("total_due") == top).select("sales_order_id", "order_date")


PRICIEST_ORDER_DATES_SQL = """
SELECT sales_order_id, order_date FROM order_headers
WHERE total_due = (SELECT max(total_due) FROM order_headers)
"""


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand total due and the number of orders (one row)."""
    return _headers(spark, data_dir).agg(
        money_sum("total_due").alias("total_due_sum"), F.count(F.lit(1)).alias("orders")
    )


TOTAL_REVENUE_SQL = """
SELECT CAST(sum(total_due) AS DECIMAL(38,4)) AS total_due_sum, count(*) AS orders FROM order_headers
"""


def second_highest_order_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second largest distinct total due; NULL when there is none.

    Two global aggregates (the maximum, then the maximum below it) instead of a
    distinct-and-sort, so no shuffle of the values is needed.
    """
    hdr = _headers(spark, data_dir)
    top = hdr.select(F.max("total_due")).scalar()
    return hdr.filter(F.col("total_due") < top).agg(F.max("total_due").alias("second_total_due"))


SECOND_HIGHEST_ORDER_TOTAL_SQL = """
SELECT (SELECT DISTINCT total_due FROM order_headers ORDER BY total_due DESC LIMIT 1 OFFSET 1)
    AS second_total_due
"""


def order_value_bands(spark: SparkSession, data_dir: str, low: float = 20000, high: float = 50000) -> DataFrame:
    """Orders counted in Low, Average and High bands of total due; empty bands give 0."""
    due = F.col("total_due")
    lo = F.lit(low).cast("decimal(19,4)")
    hi = F.lit(high).cast("decimal(19,4)")
    counts = _headers(spark, data_dir).agg(
        F.count_if(due < lo).alias("Low"),
        F.count_if((due >= lo) & (due <= hi)).alias("Average"),
        F.count_if(due > hi).alias("High"),
    )
    return counts.unpivot([], ["Low", "Average", "High"], "category", "orders")


ORDER_VALUE_BANDS_SQL = """
SELECT 'Low' AS category, count(*) FILTER (WHERE total_due < 20000) AS orders FROM order_headers
UNION ALL
SELECT 'Average', count(*) FILTER (WHERE total_due >= 20000 AND total_due <= 50000) FROM order_headers
UNION ALL
SELECT 'High', count(*) FILTER (WHERE total_due > 50000) FROM order_headers
"""


def order_date_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order's date as MM/dd/yyyy and as yyyyMMdd text."""
    return _headers(spark, data_dir).select(
        "sales_order_id",
        us_date("order_date").alias("us_date"),
        compact_date("order_date").alias("compact_date"),
    )


ORDER_DATE_LABELS_SQL = """
SELECT sales_order_id, strftime(order_date, '%m/%d/%Y') AS us_date,
       strftime(order_date, '%Y%m%d') AS compact_date
FROM order_headers
"""


def _customer_totals(hdr: DataFrame) -> DataFrame:
    return hdr.groupBy("customer_id").agg(money_sum("total_due").alias("total_spent"))


def best_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer with the largest total due; ties go to the smaller id."""
    totals = _customer_totals(_headers(spark, data_dir))
    return top_k(totals, [F.col("total_spent").desc(), F.col("customer_id")], 1)


BEST_CUSTOMER_SQL = """
SELECT customer_id, CAST(sum(total_due) AS DECIMAL(38,4)) AS total_spent FROM order_headers
GROUP BY customer_id ORDER BY total_spent DESC, customer_id LIMIT 1
"""


def best_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """All orders of the best customer (see ``best_customer``)."""
    hdr = _headers(spark, data_dir)
    best = best_customer(spark, data_dir).select("customer_id")
    # ``best`` is one row by construction.
    return hdr.join(F.broadcast(best), "customer_id", "left_semi").select(
        "sales_order_id", "order_date", "total_due"
    )


BEST_CUSTOMER_ORDERS_SQL = """
SELECT sales_order_id, order_date, total_due FROM order_headers
WHERE customer_id = (SELECT customer_id FROM order_headers GROUP BY customer_id
                     ORDER BY sum(total_due) DESC, customer_id LIMIT 1)
"""


def overlong_order_comments(spark: SparkSession, data_dir: str, max_bytes: int = 15) -> DataFrame:
    """Orders whose comment is longer than ``max_bytes`` UTF-8 bytes."""
    return (
        _headers(spark, data_dir)
        .select("sales_order_id", byte_length("comment").alias("comment_bytes"))
        .filter(F.col("comment_bytes") > max_bytes)
    )


OVERLONG_ORDER_COMMENTS_SQL = """
SELECT sales_order_id, CAST(strlen(comment) AS INTEGER) AS comment_bytes FROM order_headers
WHERE strlen(comment) > 15
"""

# A code token: PROMO followed by digits, matched without regard to case.
PROMO_TOKEN = r"(?i)^promo[0-9]+$"


def promo_code_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose comment holds a space-delimited PROMO<digits> token, with the first one."""
    tokens = F.filter(F.split(F.col("comment"), " "), lambda t: t.rlike(PROMO_TOKEN))
    return (
        _headers(spark, data_dir)
        .filter(F.col("comment").isNotNull())
        .select("sales_order_id", F.get(tokens, 0).alias("code"))
        .filter(F.col("code").isNotNull())
    )


PROMO_CODE_ORDERS_SQL = """
SELECT sales_order_id, code FROM (
  SELECT sales_order_id,
         list_filter(string_split(comment, ' '), lambda t: regexp_full_match(t, '(?i)promo[0-9]+'))[1] AS code
  FROM order_headers WHERE comment IS NOT NULL)
WHERE code IS NOT NULL
"""


def daily_top_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order day: distinct customers, and the customer with most orders (smallest id on ties)."""
    per_customer = (
        _headers(spark, data_dir)
        .groupBy(F.to_date("order_date").alias("order_day"), "customer_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = F.max(F.struct(F.col("n"), (-F.col("customer_id")).alias("neg_id")))
    return (
        per_customer.groupBy("order_day")
        .agg(F.count(F.lit(1)).alias("customers"), best.alias("best"))
        .select(
            "order_day",
            "customers",
            (-F.col("best.neg_id")).alias("top_customer_id"),
            F.col("best.n").alias("top_orders"),
        )
    )


DAILY_TOP_CUSTOMER_SQL = """
WITH c AS (SELECT CAST(order_date AS DATE) AS order_day, customer_id, count(*) AS n
           FROM order_headers GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY order_day ORDER BY n DESC, customer_id) AS rn,
             count(*) OVER (PARTITION BY order_day) AS customers FROM c)
SELECT order_day, customers, customer_id AS top_customer_id, n AS top_orders FROM r WHERE rn = 1
"""


def daily_active_customers(spark: SparkSession, data_dir: str, end: str = "2024-12-31") -> DataFrame:
    """Distinct ordering customers per day over the thirty days ending at ``end``."""
    last = dt.date.fromisoformat(end)
    first = last - dt.timedelta(days=29)
    hdr = _headers(spark, data_dir)
    # Filter on the raw timestamp so the range reaches the Parquet scan.
    lo = dt.datetime.combine(first, dt.time())
    hi = dt.datetime.combine(last + dt.timedelta(days=1), dt.time())
    return (
        hdr.filter((F.col("order_date") >= F.lit(lo).cast("timestamp_ntz")) & (F.col("order_date") < F.lit(hi).cast("timestamp_ntz")))
        .groupBy(F.to_date("order_date").alias("order_day"))
        .agg(F.count_distinct("customer_id").alias("customers"))
    )


DAILY_ACTIVE_CUSTOMERS_SQL = """
SELECT CAST(order_date AS DATE) AS order_day, count(DISTINCT customer_id) AS customers
FROM order_headers
WHERE CAST(order_date AS DATE) BETWEEN DATE '2024-12-02' AND DATE '2024-12-31'
GROUP BY 1
"""


def _ratio_2dp(num, den, dtype: str) -> F.Column:
    """num / den rounded half up to 2 decimals, computed on decimals; null if den is 0."""
    return F.round(F.try_divide(num.cast("decimal(20,0)"), den.cast("decimal(20,0)")), 2).cast(dtype)


def next_day_reorder_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers who order again on the day after their first order day.

    Each customer's first day is a partial aggregate; one left join on
    (customer, day) marks the returns, and a single global aggregate counts both.
    """
    days = _headers(spark, data_dir).select("customer_id", F.to_date("order_date").alias("d")).distinct()
    firsts = days.groupBy("customer_id").agg(F.min("d").alias("first_day"))
    returns = days.select("customer_id", F.date_sub("d", 1).alias("first_day"), F.lit(True).alias("back"))
    counts = firsts.join(returns, ["customer_id", "first_day"], "left").agg(
        F.count(F.lit(1)).alias("n_all"), F.count_if(F.col("back")).alias("n_back")
    )
    return counts.select(_ratio_2dp(F.col("n_back"), F.col("n_all"), "decimal(3,2)").alias("fraction"))


NEXT_DAY_REORDER_RATE_SQL = """
WITH d AS (SELECT DISTINCT customer_id, CAST(order_date AS DATE) AS d FROM order_headers),
f AS (SELECT customer_id, min(d) AS first_day FROM d GROUP BY 1)
SELECT CAST(round(CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM d WHERE d.customer_id = f.customer_id
                                                     AND d.d = f.first_day + 1)) AS DECIMAL(20,0))
                  / nullif(count(*), 0), 2) AS DECIMAL(3,2)) AS fraction
FROM f
"""


def first_orders_shipped_same_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of first orders (all orders on a customer's first day) shipped that day.

    Orders are first counted per (customer, day); then each customer's first day
    is picked with ``min_by``. Both steps aggregate map-side.
    """
    hdr = _headers(spark, data_dir)
    day = F.to_date("order_date")
    per_day = hdr.groupBy("customer_id", day.alias("d")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.to_date("ship_date") == day).alias("same"),
    )
    first = pick_per_key(per_day, ["customer_id"], ["n", "same"], "d")
    totals = first.agg(F.sum("n").alias("n"), F.sum("same").alias("same"))
    return totals.select(
        F.round(F.col("same").cast("decimal(20,0)") * 100 / F.col("n").cast("decimal(20,0)"), 2)
        .cast("decimal(5,2)")
        .alias("pct")
    )


FIRST_ORDERS_SHIPPED_SAME_DAY_SQL = """
WITH f AS (SELECT *, rank() OVER (PARTITION BY customer_id ORDER BY CAST(order_date AS DATE)) AS r
           FROM order_headers)
SELECT CAST(round(CAST(count(*) FILTER (WHERE CAST(ship_date AS DATE) = CAST(order_date AS DATE)) AS DECIMAL(20,0))
                  * 100 / count(*), 2) AS DECIMAL(5,2)) AS pct
FROM f WHERE r = 1
"""


def _daily_revenue(hdr: DataFrame) -> DataFrame:
    return hdr.groupBy(F.to_date("order_date").alias("order_day")).agg(money_sum("total_due").alias("revenue"))


def rising_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose revenue beats the previous calendar day's (which must have orders)."""
    daily = _daily_revenue(_headers(spark, data_dir))
    prev = daily.select(F.date_add("order_day", 1).alias("order_day"), F.col("revenue").alias("previous_revenue"))
    return daily.join(prev, "order_day").filter(F.col("revenue") > F.col("previous_revenue"))


RISING_DAILY_REVENUE_SQL = """
WITH d AS (SELECT CAST(order_date AS DATE) AS order_day, CAST(sum(total_due) AS DECIMAL(38,4)) AS revenue
           FROM order_headers GROUP BY 1)
SELECT a.order_day, a.revenue, b.revenue AS previous_revenue
FROM d a JOIN d b ON b.order_day = a.order_day - INTERVAL 1 DAY WHERE a.revenue > b.revenue
"""


def moving_revenue_7day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-row moving sum and mean of daily revenue, from the seventh order day on.

    The window runs over one row per day (a few thousand rows at most), after
    the orders have been aggregated in parallel.
    """
    daily = _daily_revenue(_headers(spark, data_dir))
    return (
        moving_sum_rows(daily, "order_day", "revenue", 7, "amount")
        .filter(F.col("_position") >= 7)
        .select(
            "order_day",
            F.col("amount").cast(MONEY).alias("amount"),
            F.round(F.col("amount") / 7, 2).cast("decimal(38,2)").alias("average_amount"),
        )
    )


MOVING_REVENUE_7DAY_SQL = """
WITH d AS (SELECT CAST(order_date AS DATE) AS order_day, sum(total_due) AS revenue FROM order_headers GROUP BY 1),
m AS (SELECT order_day, sum(revenue) OVER (ORDER BY order_day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS amount,
             row_number() OVER (ORDER BY order_day) AS rn FROM d)
SELECT order_day, CAST(amount AS DECIMAL(38,4)) AS amount, CAST(round(amount / 7, 2) AS DECIMAL(38,2)) AS average_amount
FROM m WHERE rn >= 7
"""


def customer_active_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each customer's order-to-shipment spans that overlap or touch.

    Orders are first collapsed to one row per (customer, start day), which
    bounds every customer's group by the number of calendar days, however
    many orders the customer places. The merge then runs as a window per
    customer: a running maximum of earlier ends and a running count of breaks.
    """
    start = F.to_date("order_date")
    end = F.greatest(F.coalesce(F.to_date("ship_date"), start), start)
    periods = merge_intervals(_headers(spark, data_dir), "customer_id", start, end)
    return periods.select("customer_id", "period_start", "period_end", F.col("members").alias("orders"))


CUSTOMER_ACTIVE_PERIODS_SQL = """
WITH s AS (SELECT customer_id, CAST(order_date AS DATE) AS s,
                  greatest(coalesce(CAST(ship_date AS DATE), CAST(order_date AS DATE)), CAST(order_date AS DATE)) AS e
           FROM order_headers),
f AS (SELECT *, CASE WHEN s > max(e) OVER (PARTITION BY customer_id ORDER BY s, e
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     OR row_number() OVER (PARTITION BY customer_id ORDER BY s, e) = 1 THEN 1 ELSE 0 END AS brk
      FROM s),
g AS (SELECT *, sum(brk) OVER (PARTITION BY customer_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS p FROM f)
SELECT customer_id, min(s) AS period_start, max(e) AS period_end, count(*) AS orders FROM g GROUP BY customer_id, p
"""


def _with_ship_address(spark: SparkSession, data_dir: str, hdr: DataFrame, how: str) -> DataFrame:
    addr = read_table(spark, data_dir, "addresses")
    return hdr.join(addr.withColumnRenamed("address_id", "ship_to_address_id"), "ship_to_address_id", how)


def monthly_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and ship-to country: all orders against shipped (status 5) ones."""
    hdr = _headers(spark, data_dir).select("ship_to_address_id", "order_date", "status", "total_due")
    joined = _with_ship_address(spark, data_dir, hdr, "left")
    shipped = F.col("status") == 5
    return joined.groupBy(F.date_format("order_date", "yyyy-MM").alias("month"), "country_code").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(shipped).alias("shipped_orders"),
        money_sum("total_due").alias("total_due_sum"),
        F.coalesce(money_sum(F.when(shipped, F.col("total_due"))), F.lit(0).cast(MONEY)).alias(
            "shipped_total_due_sum"
        ),
    )


MONTHLY_ORDER_SUMMARY_SQL = """
SELECT strftime(h.order_date, '%Y-%m') AS month, a.country_code, count(*) AS orders,
       count(*) FILTER (WHERE status = 5) AS shipped_orders,
       CAST(sum(total_due) AS DECIMAL(38,4)) AS total_due_sum,
       CAST(coalesce(sum(total_due) FILTER (WHERE status = 5), 0) AS DECIMAL(38,4)) AS shipped_total_due_sum
FROM order_headers h LEFT JOIN addresses a ON a.address_id = h.ship_to_address_id
GROUP BY 1, 2
"""


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total due per ship-to country name.

    Orders are summed per ship-to address before the join, so the join sees
    one row per address instead of one per order.
    """
    per_address = (
        _headers(spark, data_dir).groupBy("ship_to_address_id").agg(F.sum("total_due").alias("due"))
    )
    joined = _with_ship_address(spark, data_dir, per_address, "inner")
    return joined.groupBy("country_name").agg(money_sum("due").alias("sales"))


SALES_BY_COUNTRY_SQL = """
SELECT a.country_name, CAST(sum(h.total_due) AS DECIMAL(38,4)) AS sales
FROM order_headers h JOIN addresses a ON a.address_id = h.ship_to_address_id GROUP BY 1
"""


def top_countries(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` countries with the highest total due, ranked 1..k (name breaks ties)."""
    return top_k(sales_by_country(spark, data_dir), [F.col("sales").desc(), F.col("country_name")], k, "rank")


TOP_COUNTRIES_SQL = """
SELECT country_name, CAST(sum(h.total_due) AS DECIMAL(38,4)) AS sales,
       CAST(row_number() OVER (ORDER BY sum(h.total_due) DESC, country_name) AS INTEGER) AS rank
FROM order_headers h JOIN addresses a ON a.address_id = h.ship_to_address_id
GROUP BY country_name ORDER BY sales DESC, country_name LIMIT 10
"""


def country_sales_split(spark: SparkSession, data_dir: str, home: str = "US") -> DataFrame:
    """Shares of all total due shipped to the ``home`` country code and elsewhere."""
    per_address = (
        _headers(spark, data_dir).groupBy("ship_to_address_id").agg(F.sum("total_due").alias("due"))
    )
    addr = read_table(spark, data_dir, "addresses").select(
        F.col("address_id").alias("ship_to_address_id"), "country_code"
    )
    joined = per_address.join(addr, "ship_to_address_id", "left")
    is_home = F.col("country_code") == F.lit(home)
    sums = joined.agg(
        money_sum("due").alias("total"),
        F.coalesce(money_sum(F.when(is_home, F.col("due"))), F.lit(0).cast(MONEY)).alias("home_sales"),
        F.coalesce(money_sum(F.when(~is_home, F.col("due"))), F.lit(0).cast(MONEY)).alias("international_sales"),
    )

    def pct(part: str) -> F.Column:
        return F.try_divide(F.col(part).cast("double") * 100, F.nullif(F.col("total").cast("double"), F.lit(0.0)))

    return sums.select(
        "home_sales",
        "international_sales",
        pct("home_sales").alias("home_pct"),
        pct("international_sales").alias("international_pct"),
    )


COUNTRY_SALES_SPLIT_SQL = """
WITH j AS (SELECT h.total_due, a.country_code FROM order_headers h
           LEFT JOIN addresses a ON a.address_id = h.ship_to_address_id),
s AS (SELECT sum(total_due) AS total,
             coalesce(sum(total_due) FILTER (WHERE country_code = 'US'), 0) AS home_sales,
             coalesce(sum(total_due) FILTER (WHERE country_code <> 'US'), 0) AS international_sales FROM j)
SELECT CAST(home_sales AS DECIMAL(38,4)) AS home_sales, CAST(international_sales AS DECIMAL(38,4)) AS international_sales,
       CAST(home_sales AS DOUBLE) * 100 / nullif(CAST(total AS DOUBLE), 0) AS home_pct,
       CAST(international_sales AS DOUBLE) * 100 / nullif(CAST(total AS DOUBLE), 0) AS international_pct
FROM s
"""


def orders_to_country(spark: SparkSession, data_dir: str, country: str = "Canada") -> DataFrame:
    """Orders shipped to ``country`` (name, case-blind) with their shipping address."""
    addr = read_table(spark, data_dir, "addresses").filter(loose_equals("country_name", country))
    hdr = _headers(spark, data_dir)
    return hdr.join(addr, hdr["ship_to_address_id"] == addr["address_id"]).select(
        "sales_order_id", "order_date", "ship_date", "status", "total_due",
        "address_line1", "city", "postal_code", "state_name", "country_name",
    )


ORDERS_TO_COUNTRY_SQL = """
SELECT h.sales_order_id, h.order_date, h.ship_date, h.status, h.total_due,
       a.address_line1, a.city, a.postal_code, a.state_name, a.country_name
FROM order_headers h JOIN addresses a ON a.address_id = h.ship_to_address_id
WHERE rtrim(lower(a.country_name)) = 'canada'
"""
