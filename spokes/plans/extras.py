"""Further catalogue, order and staff reports in the same style as the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokes.functions.text import loose_key
from spokes.operators.keys import assign_surrogate_keys
from spokes.operators.relational import top_k
from spokes.sources import read_table


def products_by_name_prefix(spark: SparkSession, data_dir: str, prefix: str | None = None) -> DataFrame:
    """Products whose name starts with ``prefix`` (case-blind), sorted by name then id.

    Without a prefix, the most common first letter of product names is used.
    """
    products = read_table(spark, data_dir, "products")
    if prefix is None:
        row = (
            products.groupBy(F.lower(F.substring("name", 1, 1)).alias("p"))
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), "p")
            .first()
        )
        prefix = row[0] if row else ""
    return (
        products.filter(F.lower("name").startswith(prefix.lower()))
        .select("product_id", "name", "product_number", "list_price")
        .orderBy("name", "product_id")
    )


PRODUCTS_BY_NAME_PREFIX_SQL = """
SELECT product_id, name, product_number, list_price FROM products
WHERE starts_with(lower(name), (SELECT lower(name[1]) FROM products GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1))
ORDER BY name, product_id
"""


def largest_unique_order_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest total due carried by exactly one order; one NULL row if none is unique."""
    counts = read_table(spark, data_dir, "order_headers").groupBy("total_due").agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("n") == 1).agg(F.max("total_due").alias("total_due"))


LARGEST_UNIQUE_ORDER_TOTAL_SQL = """
SELECT max(total_due) AS total_due FROM (SELECT total_due FROM order_headers GROUP BY 1 HAVING count(*) = 1)
"""


def territory_customer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per sales territory and their share of all customers, in percent (2 decimals)."""
    acc = read_table(spark, data_dir, "customer_accounts")
    per = acc.groupBy("territory_id").agg(F.count(F.lit(1)).alias("customers"))
    total = acc.agg(F.count(F.lit(1))).scalar()
    return per.select(
        "territory_id",
        "customers",
        F.round(F.col("customers").cast("decimal(20,0)") * 100 / total.cast("decimal(20,0)"), 2)
        .cast("decimal(5,2)")
        .alias("pct"),
    )


TERRITORY_CUSTOMER_SHARE_SQL = """
SELECT territory_id, count(*) AS customers,
       CAST(round(CAST(count(*) AS DECIMAL(20,0)) * 100 / (SELECT count(*) FROM customer_accounts), 2) AS DECIMAL(5,2)) AS pct
FROM customer_accounts GROUP BY 1
"""


def category_name_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names side by side: row n holds the n-th name (by name, then id) of each category.

    There is a column for each category in the data; shorter ones are padded with NULL. Names are
    numbered over the whole catalogue at once, so a large category is not sorted in one task.
    """
    products = read_table(spark, data_dir, "products").filter(F.col("category").isNotNull()).select("category", "name", "product_id")
    numbered = assign_surrogate_keys(products, "place", ["category", "name", "product_id"])
    first = numbered.groupBy("category").agg(F.min("place").alias("first"))
    placed = numbered.join(first, "category").withColumn("position", (F.col("place") - F.col("first") + 1).cast("int"))
    return placed.groupBy("position").pivot("category").agg(F.max("name"))


CATEGORY_NAME_COLUMNS_SQL = """
WITH n AS (SELECT category, name, row_number() OVER (PARTITION BY category ORDER BY name, product_id) AS position
           FROM products)
SELECT CAST(position AS INTEGER) AS position,
       max(name) FILTER (WHERE category = 'Apparel') AS Apparel, max(name) FILTER (WHERE category = 'Cycles') AS Cycles,
       max(name) FILTER (WHERE category = 'Gear') AS Gear, max(name) FILTER (WHERE category = 'Parts') AS Parts
FROM n WHERE category IS NOT NULL GROUP BY position
"""


def top_sales_quotas(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` salespeople with the highest sales quota (ties by smaller id)."""
    people = read_table(spark, data_dir, "persons").filter(F.col("is_sales_person") & F.col("sales_quota").isNotNull())
    return top_k(
        people.select("business_entity_id", "first_name", "last_name", "sales_quota"),
        [F.col("sales_quota").desc(), F.col("business_entity_id")],
        k,
    )


TOP_SALES_QUOTAS_SQL = """
SELECT business_entity_id, first_name, last_name, sales_quota FROM persons
WHERE is_sales_person AND sales_quota IS NOT NULL ORDER BY sales_quota DESC, business_entity_id LIMIT 5
"""


def consecutive_order_days(spark: SparkSession, data_dir: str, days: int = 3) -> DataFrame:
    """Runs of at least ``days`` calendar days in a row on which a customer ordered: first day and length.

    Orders collapse to distinct (customer, day) first, which bounds each
    customer's window by the calendar. Days of one run share the date that lies as many days
    before them as they are from the customer's first.
    """
    ordered = read_table(spark, data_dir, "order_headers").select("customer_id", F.to_date("order_date").alias("d")).distinct()
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy("d"))
    runs = ordered.withColumn("run", F.date_sub("d", place)).groupBy("customer_id", "run")
    found = runs.agg(F.min("d").alias("streak_start"), F.count(F.lit(1)).alias("days"))
    return found.filter(F.col("days") >= days).select("customer_id", "streak_start", "days")


CONSECUTIVE_ORDER_DAYS_SQL = """
WITH d AS (SELECT DISTINCT customer_id, CAST(order_date AS DATE) AS d FROM order_headers),
s AS (SELECT *, CASE WHEN lag(d) OVER (PARTITION BY customer_id ORDER BY d) = d - 1 THEN 0 ELSE 1 END AS new FROM d),
r AS (SELECT *, sum(new) OVER (PARTITION BY customer_id ORDER BY d) AS run FROM s)
SELECT customer_id, min(d) AS streak_start, count(*) AS days FROM r GROUP BY customer_id, run HAVING count(*) >= 3
"""


def supervisor_team_tenure(spark: SparkSession, data_dir: str, as_of: str = "2025-01-01") -> DataFrame:
    """Per supervisor: direct reports and their mean days of service at ``as_of`` (1 decimal).

    Reports without a hire date count in ``direct_reports`` but not in the mean.
    """
    emps = read_table(spark, data_dir, "persons").filter(F.col("org_node").isNotNull())
    parent = F.when(F.size("org_node") > 0, F.slice("org_node", 1, F.size("org_node") - 1))
    days = F.datediff(F.lit(as_of).cast("date"), F.col("hire_date"))
    teams = emps.select(parent.alias("org_node"), days.alias("days")).filter(F.col("org_node").isNotNull()).groupBy(
        "org_node"
    ).agg(F.count(F.lit(1)).alias("direct_reports"), F.sum("days").alias("_days"), F.count("days").alias("_dated"))
    return emps.join(teams, "org_node").select(
        "business_entity_id",
        "direct_reports",
        F.round(F.col("_days").cast("decimal(20,0)") / F.nullif(F.col("_dated"), F.lit(0)).cast("decimal(20,0)"), 1)
        .cast("decimal(10,1)")
        .alias("mean_service_days"),
    )


SUPERVISOR_TEAM_TENURE_SQL = """
WITH e AS (SELECT * FROM persons WHERE org_node IS NOT NULL)
SELECT s.business_entity_id, count(*) AS direct_reports,
       CAST(round(CAST(sum(date_diff('day', c.hire_date, DATE '2025-01-01')) AS DECIMAL(20,0))
                  / nullif(count(c.hire_date), 0), 1) AS DECIMAL(10,1)) AS mean_service_days
FROM e c JOIN e s ON len(c.org_node) > 0 AND s.org_node = c.org_node[1:len(c.org_node) - 1]
GROUP BY 1
"""


def customer_ship_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer account: shipped orders (status 5) over all its orders, 2 decimals; 0 without orders."""
    per = read_table(spark, data_dir, "order_headers").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == 5).alias("shipped")
    )
    acc = read_table(spark, data_dir, "customer_accounts").select("customer_id")
    return acc.join(per, "customer_id", "left").select(
        "customer_id",
        F.coalesce(
            F.round(F.col("shipped").cast("decimal(20,0)") / F.col("n").cast("decimal(20,0)"), 2), F.lit(0)
        ).cast("decimal(3,2)").alias("ship_rate"),
    )


CUSTOMER_SHIP_RATE_SQL = """
SELECT c.customer_id,
       CAST(coalesce(round(CAST(count(h.sales_order_id) FILTER (WHERE h.status = 5) AS DECIMAL(20,0))
                           / nullif(count(h.sales_order_id), 0), 2), 0) AS DECIMAL(3,2)) AS ship_rate
FROM customer_accounts c LEFT JOIN order_headers h USING (customer_id) GROUP BY 1
"""


def subject_choice_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject: the percentage (2 decimals) of all students who chose it at any rank."""
    choices = read_table(spark, data_dir, "student_choices")
    students = choices.select(F.count_distinct("student_id")).scalar()
    chosen = choices.filter(F.col("subject_id").isNotNull()).groupBy("subject_id").agg(
        F.count_distinct("student_id").alias("students")
    )
    return read_table(spark, data_dir, "subjects").select("subject_id").join(chosen, "subject_id", "left").select(
        "subject_id",
        F.coalesce("students", F.lit(0)).cast("bigint").alias("students"),
        F.round(F.try_divide(F.coalesce("students", F.lit(0)).cast("decimal(20,0)") * 100, students.cast("decimal(20,0)")), 2)
        .cast("decimal(5,2)")
        .alias("pct"),
    )


SUBJECT_CHOICE_SHARE_SQL = """
WITH c AS (SELECT subject_id, count(DISTINCT student_id) AS students FROM student_choices
           WHERE subject_id IS NOT NULL GROUP BY 1)
SELECT s.subject_id, CAST(coalesce(c.students, 0) AS BIGINT) AS students,
       CAST(round(CAST(coalesce(c.students, 0) AS DECIMAL(20,0)) * 100
                  / nullif((SELECT count(DISTINCT student_id) FROM student_choices), 0), 2) AS DECIMAL(5,2)) AS pct
FROM subjects s LEFT JOIN c USING (subject_id)
"""


def subject_first_choice_gpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject: students ranking it first and their mean GPA (2 decimals; unknown GPAs left out)."""
    firsts = (
        read_table(spark, data_dir, "student_choices")
        .filter((F.col("preference") == 1) & F.col("subject_id").isNotNull())
        .select("subject_id", "student_id", F.col("gpa").cast("decimal(4,1)").alias("gpa"))
        .distinct()
    )
    return firsts.groupBy("subject_id").agg(
        F.count_distinct("student_id").alias("students"),
        F.round(F.avg("gpa"), 2).cast("decimal(4,2)").alias("mean_gpa"),
    )


SUBJECT_FIRST_CHOICE_GPA_SQL = """
WITH f AS (SELECT DISTINCT subject_id, student_id, CAST(gpa AS DECIMAL(4,1)) AS gpa FROM student_choices
           WHERE preference = 1 AND subject_id IS NOT NULL)
SELECT subject_id, count(DISTINCT student_id) AS students, CAST(round(avg(gpa), 2) AS DECIMAL(4,2)) AS mean_gpa
FROM f GROUP BY 1
"""
