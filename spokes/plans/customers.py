"""Customer reports: where customers live, what they bought, who never ordered.

A customer's entity is its person, or its store for store accounts; addresses
hang off that entity. Name lookups given by the user compare case-blind and
without trailing spaces (``loose_key``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.functions.text import full_name, loose_in, loose_key, loose_value
from spokes.operators.relational import covering_keys, top_k
from spokes.plans._defaults import most_common
from spokes.sources import read_table

CUSTOMER_COLUMNS = ["customer_id", "person_id", "store_id", "account_number"]


def _accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_accounts")


def customer_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """(customer, address) pairs: addresses whose entity is the customer's person, else its store."""
    acc = _accounts(spark, data_dir).withColumn("entity_id", F.coalesce("person_id", "store_id"))
    addr = read_table(spark, data_dir, "addresses")
    return acc.join(addr.drop("modified_date"), "entity_id")


def store_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses of stores: entity_id is a store_id of some customer account."""
    stores = _accounts(spark, data_dir).filter(F.col("store_id").isNotNull()).select(
        F.col("store_id").alias("entity_id")
    ).distinct()
    return read_table(spark, data_dir, "addresses").join(stores, "entity_id").withColumnRenamed("entity_id", "store_id")


def customers_in_cities(spark: SparkSession, data_dir: str, cities: Sequence[str] | None = None) -> DataFrame:
    """Customers with an address in one of ``cities``; one row per matching address.

    Without ``cities``, the city with the most addresses is used.
    """
    if cities is None:
        cities = [most_common(read_table(spark, data_dir, "addresses"), "city")]
    return customer_addresses(spark, data_dir).filter(loose_in("city", cities)).select(
        *CUSTOMER_COLUMNS, "address_id", "city"
    )


_TOP_CITY = """(SELECT rtrim(lower(city)) FROM addresses GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""

CUSTOMERS_IN_CITIES_SQL = f"""
SELECT c.customer_id, c.person_id, c.store_id, c.account_number, a.address_id, a.city
FROM customer_accounts c JOIN addresses a ON a.entity_id = coalesce(c.person_id, c.store_id)
WHERE rtrim(lower(a.city)) IN {_TOP_CITY}
"""


def customers_in_countries(
    spark: SparkSession, data_dir: str, country_codes: Sequence[str] = ("GB", "US")
) -> DataFrame:
    """Customers with an address in one of the countries (codes compared case-blind)."""
    codes = [c.lower() for c in country_codes]
    return (
        customer_addresses(spark, data_dir)
        .filter(F.lower("country_code").isin(codes))
        .select(*CUSTOMER_COLUMNS, "address_id", "country_code")
    )


CUSTOMERS_IN_COUNTRIES_SQL = """
SELECT c.customer_id, c.person_id, c.store_id, c.account_number, a.address_id, a.country_code
FROM customer_accounts c JOIN addresses a ON a.entity_id = coalesce(c.person_id, c.store_id)
WHERE lower(a.country_code) IN ('gb', 'us')
"""


def customers_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with at least one order."""
    hdr = read_table(spark, data_dir, "order_headers").select("customer_id")
    return _accounts(spark, data_dir).join(hdr, "customer_id", "left_semi").select(*CUSTOMER_COLUMNS)


CUSTOMERS_WITH_ORDERS_SQL = """
SELECT customer_id, person_id, store_id, account_number FROM customer_accounts c
WHERE EXISTS (SELECT 1 FROM order_headers h WHERE h.customer_id = c.customer_id)
"""


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with no order at all."""
    hdr = read_table(spark, data_dir, "order_headers").select("customer_id")
    return _accounts(spark, data_dir).join(hdr, "customer_id", "left_anti").select(*CUSTOMER_COLUMNS)


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT customer_id, person_id, store_id, account_number FROM customer_accounts c
WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.customer_id = c.customer_id)
"""


def _products_named(spark: SparkSession, data_dir: str, product_name: str | None) -> DataFrame:
    """Product ids whose name matches ``product_name`` loosely.

    Without a name, the product name on the most order lines is used.
    """
    products = read_table(spark, data_dir, "products")
    if product_name is None:
        lines = read_table(spark, data_dir, "order_lines").groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
        product_name = most_common(lines.join(products.select("product_id", "name"), "product_id"), "name", weight="lines")
    return products.filter(loose_key("name") == F.lit(loose_value(product_name or ""))).select("product_id")


_TOP_PRODUCT = """(SELECT rtrim(lower(p.name)) FROM order_lines l JOIN products p USING (product_id)
                   GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""


def _orders_with_product(spark: SparkSession, data_dir: str, product_name: str | None) -> DataFrame:
    lines = read_table(spark, data_dir, "order_lines").select("sales_order_id", "product_id")
    wanted = _products_named(spark, data_dir, product_name)
    return lines.join(wanted, "product_id", "left_semi").select("sales_order_id").distinct()


def product_buyers(spark: SparkSession, data_dir: str, product_name: str | None = None) -> DataFrame:
    """Customers who ever ordered a product of the given name."""
    orders = _orders_with_product(spark, data_dir, product_name)
    buyers = read_table(spark, data_dir, "order_headers").join(orders, "sales_order_id", "left_semi")
    return _accounts(spark, data_dir).join(buyers.select("customer_id"), "customer_id", "left_semi").select(
        *CUSTOMER_COLUMNS
    )


PRODUCT_BUYERS_SQL = f"""
SELECT customer_id, person_id, store_id, account_number FROM customer_accounts c
WHERE customer_id IN (SELECT h.customer_id FROM order_headers h JOIN order_lines l USING (sales_order_id)
                      JOIN products p USING (product_id) WHERE rtrim(lower(p.name)) IN {_TOP_PRODUCT})
"""


def city_product_buyers(
    spark: SparkSession, data_dir: str, city: str | None = None, product_name: str | None = None
) -> DataFrame:
    """Customers who had the product shipped to an address in the city.

    Without a city, the city with the most addresses is used; without a
    product name, the product on the most order lines.
    """
    addr = read_table(spark, data_dir, "addresses")
    if city is None:
        city = most_common(addr, "city")
    in_city = addr.filter(loose_key("city") == F.lit(loose_value(city or ""))).select(
        F.col("address_id").alias("ship_to_address_id")
    )
    hdr = read_table(spark, data_dir, "order_headers").join(in_city, "ship_to_address_id", "left_semi")
    hdr = hdr.join(_orders_with_product(spark, data_dir, product_name), "sales_order_id", "left_semi")
    return _accounts(spark, data_dir).join(hdr.select("customer_id"), "customer_id", "left_semi").select(
        *CUSTOMER_COLUMNS
    )


CITY_PRODUCT_BUYERS_SQL = f"""
SELECT customer_id, person_id, store_id, account_number FROM customer_accounts
WHERE customer_id IN (
  SELECT h.customer_id FROM order_headers h JOIN addresses a ON a.address_id = h.ship_to_address_id
  WHERE rtrim(lower(a.city)) IN {_TOP_CITY}
    AND h.sales_order_id IN (SELECT l.sales_order_id FROM order_lines l JOIN products p USING (product_id)
                             WHERE rtrim(lower(p.name)) IN {_TOP_PRODUCT}))
"""


def contacts_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the persons behind customer accounts that never ordered."""
    hdr = read_table(spark, data_dir, "order_headers").select("customer_id")
    persons = read_table(spark, data_dir, "persons").select(
        F.col("business_entity_id").alias("person_id"), "first_name", "last_name"
    )
    return (
        _accounts(spark, data_dir)
        .join(hdr, "customer_id", "left_anti")
        .join(persons, "person_id")
        .select("customer_id", "first_name", "last_name")
    )


CONTACTS_WITHOUT_ORDERS_SQL = """
SELECT c.customer_id, p.first_name, p.last_name FROM customer_accounts c
JOIN persons p ON p.business_entity_id = c.person_id
WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.customer_id = c.customer_id)
"""


def customers_without_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose person is missing ('no_person') or unknown ('unknown_person')."""
    persons = read_table(spark, data_dir, "persons").select(F.col("business_entity_id").alias("person_id"))
    return (
        _accounts(spark, data_dir)
        .join(persons, "person_id", "left_anti")
        .select(
            *CUSTOMER_COLUMNS,
            F.when(F.col("person_id").isNull(), F.lit("no_person")).otherwise(F.lit("unknown_person")).alias("reason"),
        )
    )


CUSTOMERS_WITHOUT_CONTACT_SQL = """
SELECT customer_id, person_id, store_id, account_number,
       CASE WHEN person_id IS NULL THEN 'no_person' ELSE 'unknown_person' END AS reason
FROM customer_accounts c
WHERE person_id IS NULL OR person_id NOT IN (SELECT business_entity_id FROM persons)
"""


def customers_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """(customer, address) pairs per city, cities grouped case-blind without trailing spaces."""
    return customer_addresses(spark, data_dir).groupBy(loose_key("city").alias("city_key")).agg(
        F.count(F.lit(1)).alias("customers")
    )


CUSTOMERS_PER_CITY_SQL = """
SELECT rtrim(lower(a.city)) AS city_key, count(*) AS customers
FROM customer_accounts c JOIN addresses a ON a.entity_id = coalesce(c.person_id, c.store_id) GROUP BY 1
"""


def customers_in_store_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with an address in a city where some store has its address."""
    store_cities = store_locations(spark, data_dir).select(loose_key("city").alias("k")).distinct()
    pairs = customer_addresses(spark, data_dir).withColumn("k", loose_key("city"))
    hits = pairs.join(store_cities, "k", "left_semi").select("customer_id")
    return _accounts(spark, data_dir).join(hits, "customer_id", "left_semi").select(*CUSTOMER_COLUMNS)


_STORE_ADDRESSES = """(SELECT * FROM addresses WHERE entity_id IN
                       (SELECT store_id FROM customer_accounts WHERE store_id IS NOT NULL))"""

CUSTOMERS_IN_STORE_CITIES_SQL = f"""
SELECT customer_id, person_id, store_id, account_number FROM customer_accounts
WHERE customer_id IN (
  SELECT c.customer_id FROM customer_accounts c JOIN addresses a ON a.entity_id = coalesce(c.person_id, c.store_id)
  WHERE rtrim(lower(a.city)) IN (SELECT rtrim(lower(city)) FROM {_STORE_ADDRESSES}))
"""


def customers_in_store_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with an address in a state or province where some store has its address."""
    store_states = store_locations(spark, data_dir).select("state_code").distinct()
    hits = customer_addresses(spark, data_dir).join(store_states, "state_code", "left_semi").select("customer_id")
    return _accounts(spark, data_dir).join(hits, "customer_id", "left_semi").select(*CUSTOMER_COLUMNS)


CUSTOMERS_IN_STORE_STATES_SQL = f"""
SELECT customer_id, person_id, store_id, account_number FROM customer_accounts
WHERE customer_id IN (
  SELECT c.customer_id FROM customer_accounts c JOIN addresses a ON a.entity_id = coalesce(c.person_id, c.store_id)
  WHERE a.state_code IN (SELECT state_code FROM {_STORE_ADDRESSES}))
"""


def _orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_headers").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_due").alias("due")
    )


def _contact_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with the name of their person (accounts without a found person dropped)."""
    persons = read_table(spark, data_dir, "persons").select(
        F.col("business_entity_id").alias("person_id"), "first_name", "last_name"
    )
    return _accounts(spark, data_dir).select("customer_id", "person_id").join(persons, "person_id")


def orders_per_contact_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per (first, last) name of the customer's person; namesakes add up.

    Orders are counted per customer first, so the joins see one row per customer.
    """
    per_customer = _orders_per_customer(spark, data_dir)
    joined = per_customer.join(_contact_names(spark, data_dir), "customer_id")
    return joined.groupBy("first_name", "last_name").agg(F.sum("orders").alias("orders")).select(
        "first_name", "last_name", full_name().alias("full_name"), "orders"
    )


ORDERS_PER_CONTACT_NAME_SQL = """
SELECT p.first_name, p.last_name, p.first_name || ' ' || p.last_name AS full_name, count(*) AS orders
FROM order_headers h JOIN customer_accounts c USING (customer_id)
JOIN persons p ON p.business_entity_id = c.person_id GROUP BY 1, 2
"""


def frequent_contact_names(spark: SparkSession, data_dir: str, min_orders: int = 3) -> DataFrame:
    """Contact names with more than ``min_orders`` orders."""
    return orders_per_contact_name(spark, data_dir).filter(F.col("orders") > min_orders)


FREQUENT_CONTACT_NAMES_SQL = f"SELECT * FROM ({ORDERS_PER_CONTACT_NAME_SQL}) WHERE orders > 3"


def top_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers (with a found person) of largest total due, ranked; ties by id."""
    per_customer = _orders_per_customer(spark, data_dir)
    joined = per_customer.join(_contact_names(spark, data_dir), "customer_id").select(
        "customer_id", "first_name", "last_name", F.col("due").cast("decimal(38,4)").alias("total_due_sum")
    )
    return top_k(joined, [F.col("total_due_sum").desc(), F.col("customer_id")], k, "rank")


TOP_CUSTOMERS_SQL = """
SELECT c.customer_id, p.first_name, p.last_name, CAST(sum(h.total_due) AS DECIMAL(38,4)) AS total_due_sum,
       CAST(row_number() OVER (ORDER BY sum(h.total_due) DESC, c.customer_id) AS INTEGER) AS rank
FROM order_headers h JOIN customer_accounts c USING (customer_id)
JOIN persons p ON p.business_entity_id = c.person_id
GROUP BY 1, 2, 3 ORDER BY total_due_sum DESC, c.customer_id LIMIT 10
"""


def orders_without_fax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose customer's person has no fax number."""
    persons = read_table(spark, data_dir, "persons")
    has_fax = (F.lower("phone_type") == F.lit("fax")) & F.col("phone_number").isNotNull()
    no_fax = persons.filter(~F.coalesce(has_fax, F.lit(False))).select(
        F.col("business_entity_id").alias("person_id"), "first_name", "last_name"
    )
    contacts = _accounts(spark, data_dir).select("customer_id", "person_id").join(no_fax, "person_id")
    hdr = read_table(spark, data_dir, "order_headers")
    return hdr.join(contacts, "customer_id").select(
        "sales_order_id", "order_date", "total_due", "customer_id", "first_name", "last_name"
    )


ORDERS_WITHOUT_FAX_SQL = """
SELECT h.sales_order_id, h.order_date, h.total_due, h.customer_id, p.first_name, p.last_name
FROM order_headers h JOIN customer_accounts c USING (customer_id)
JOIN persons p ON p.business_entity_id = c.person_id
WHERE NOT (lower(p.phone_type) = 'fax' AND p.phone_number IS NOT NULL) OR p.phone_type IS NULL
"""


def customer_category_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units each customer bought per product category, zero-filled over all categories.

    The category list (a handful of values) is attached to every customer as
    one scalar array and exploded; units are aggregated per order and category
    before meeting the headers.
    """
    products = read_table(spark, data_dir, "products").select("product_id", "category")
    categories = products.filter(F.col("category").isNotNull()).agg(
        F.sort_array(F.collect_set("category"))
    ).scalar()
    lines = read_table(spark, data_dir, "order_lines").select("sales_order_id", "product_id", "order_qty")
    per_order = (
        lines.join(products.filter(F.col("category").isNotNull()), "product_id")
        .groupBy("sales_order_id", "category")
        .agg(F.sum("order_qty").alias("units"))
    )
    hdr = read_table(spark, data_dir, "order_headers").select("sales_order_id", "customer_id")
    per_customer = per_order.join(hdr, "sales_order_id").groupBy("customer_id", "category").agg(
        F.sum("units").alias("units")
    )
    grid = _accounts(spark, data_dir).select("customer_id", F.explode(categories).alias("category"))
    return grid.join(per_customer, ["customer_id", "category"], "left").select(
        "customer_id", "category", F.coalesce("units", F.lit(0)).cast("bigint").alias("units")
    )


CUSTOMER_CATEGORY_MATRIX_SQL = """
WITH cats AS (SELECT DISTINCT category FROM products WHERE category IS NOT NULL),
u AS (SELECT h.customer_id, p.category, sum(l.order_qty) AS units
      FROM order_lines l JOIN products p USING (product_id) JOIN order_headers h USING (sales_order_id)
      GROUP BY 1, 2)
SELECT c.customer_id, cats.category, CAST(coalesce(u.units, 0) AS BIGINT) AS units
FROM customer_accounts c CROSS JOIN cats
LEFT JOIN u ON u.customer_id = c.customer_id AND u.category = cats.category
"""


def whole_subcategory_buyers(spark: SparkSession, data_dir: str, subcategory: str | None = None) -> DataFrame:
    """Customers whose orders cover every product of a subcategory (relational division).

    Without a subcategory, the one with the fewest products is used (ties by name).
    """
    products = read_table(spark, data_dir, "products")
    if subcategory is None:
        row = (
            products.filter(F.col("subcategory").isNotNull())
            .groupBy(F.lower("subcategory").alias("s"))
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy("n", "s")
            .first()
        )
        subcategory = row[0] if row else ""
    catalogue = products.filter(F.lower("subcategory") == F.lit(subcategory.lower())).select("product_id")
    lines = read_table(spark, data_dir, "order_lines").select("sales_order_id", "product_id")
    bought = lines.join(catalogue, "product_id", "left_semi").distinct()
    hdr = read_table(spark, data_dir, "order_headers").select("sales_order_id", "customer_id")
    pairs = bought.join(hdr, "sales_order_id").select("customer_id", "product_id")
    return covering_keys(pairs, "customer_id", "product_id", catalogue, "products")


WHOLE_SUBCATEGORY_BUYERS_SQL = """
WITH s AS (SELECT lower(subcategory) AS s FROM products WHERE subcategory IS NOT NULL
           GROUP BY 1 ORDER BY count(*), 1 LIMIT 1),
cat AS (SELECT product_id FROM products WHERE lower(subcategory) = (SELECT s FROM s))
SELECT h.customer_id, count(DISTINCT l.product_id) AS products
FROM order_headers h JOIN order_lines l USING (sales_order_id)
WHERE l.product_id IN (SELECT product_id FROM cat)
GROUP BY 1 HAVING count(DISTINCT l.product_id) = (SELECT count(*) FROM cat)
"""
