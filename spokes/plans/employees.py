"""Employee hierarchy, salespeople and person-record reports.

Employees are persons with an ``org_node``: the path from the root of the
reporting tree (the root has the empty path). A node's parent is its path
without the last element, so child-to-parent is an equi-join on a sliced
array, with no recursion.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.functions.money import money_sum
from spokes.functions.text import capitalize_first, full_name, loose_key
from spokes.operators.relational import pick_per_key
from spokes.sources import read_table
from spokes.sources.snapshots import SnapshotStore, inputs_state, job_root
from spokes.sources.tables import table_path


def parent_path(node: Column | str = "org_node") -> Column:
    """The parent's path: the path without its last element; NULL for the root."""
    c = F.col(node) if isinstance(node, str) else node
    return F.when(F.size(c) > 0, F.slice(c, 1, F.size(c) - 1))


def employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons that are employees: those with a path in the reporting tree."""
    return read_table(spark, data_dir, "persons").filter(F.col("org_node").isNotNull())


def _report_counts(emps: DataFrame) -> DataFrame:
    """Direct reports per parent path."""
    return (
        emps.select(parent_path().alias("org_node"))
        .filter(F.col("org_node").isNotNull())
        .groupBy("org_node")
        .agg(F.count(F.lit(1)).alias("direct_reports"))
    )


def direct_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee with its number of direct reports (0 if none)."""
    emps = employees(spark, data_dir)
    return emps.join(_report_counts(emps), "org_node", "left").select(
        "business_entity_id",
        full_name().alias("full_name"),
        F.coalesce("direct_reports", F.lit(0)).cast("bigint").alias("direct_reports"),
    )


_EMPLOYEES = "(SELECT * FROM persons WHERE org_node IS NOT NULL)"

DIRECT_REPORT_COUNTS_SQL = f"""
SELECT e.business_entity_id, e.first_name || ' ' || e.last_name AS full_name,
       (SELECT count(*) FROM {_EMPLOYEES} c
        WHERE len(c.org_node) > 0 AND c.org_node[1:len(c.org_node) - 1] = e.org_node) AS direct_reports
FROM {_EMPLOYEES} e
"""


def employee_node_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root (empty path), Leaf (no direct reports) or Inner for every employee."""
    emps = employees(spark, data_dir)
    parents = _report_counts(emps).select("org_node", F.lit(True).alias("has_children"))
    return emps.join(parents, "org_node", "left").select(
        "business_entity_id",
        F.when(F.size("org_node") == 0, F.lit("Root"))
        .when(F.col("has_children").isNull(), F.lit("Leaf"))
        .otherwise(F.lit("Inner"))
        .alias("node_type"),
    )


EMPLOYEE_NODE_TYPES_SQL = f"""
SELECT e.business_entity_id,
       CASE WHEN len(e.org_node) = 0 THEN 'Root'
            WHEN NOT EXISTS (SELECT 1 FROM {_EMPLOYEES} c WHERE len(c.org_node) > 0
                             AND c.org_node[1:len(c.org_node) - 1] = e.org_node) THEN 'Leaf'
            ELSE 'Inner' END AS node_type
FROM {_EMPLOYEES} e
"""


def employee_supervisors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee with its direct supervisor (NULL for the root or a missing parent)."""
    emps = employees(spark, data_dir)
    sup = emps.select(
        F.col("org_node").alias("parent"),
        F.col("business_entity_id").alias("supervisor_id"),
        F.col("first_name").alias("supervisor_first_name"),
        F.col("last_name").alias("supervisor_last_name"),
    )
    return emps.withColumn("parent", parent_path()).join(sup, "parent", "left").select(
        "business_entity_id", "first_name", "last_name",
        "supervisor_id", "supervisor_first_name", "supervisor_last_name",
    )


EMPLOYEE_SUPERVISORS_SQL = f"""
SELECT e.business_entity_id, e.first_name, e.last_name, s.business_entity_id AS supervisor_id,
       s.first_name AS supervisor_first_name, s.last_name AS supervisor_last_name
FROM {_EMPLOYEES} e LEFT JOIN {_EMPLOYEES} s
  ON len(e.org_node) > 0 AND s.org_node = e.org_node[1:len(e.org_node) - 1]
"""


def large_teams(spark: SparkSession, data_dir: str, min_reports: int = 4) -> DataFrame:
    """Supervisor names with more than ``min_reports`` direct reports (namesakes add up)."""
    emps = employees(spark, data_dir)
    return (
        emps.join(_report_counts(emps), "org_node")
        .groupBy("first_name", "last_name")
        .agg(F.sum("direct_reports").alias("direct_reports"))
        .filter(F.col("direct_reports") > min_reports)
    )


LARGE_TEAMS_SQL = f"""
SELECT s.first_name, s.last_name, count(*) AS direct_reports
FROM {_EMPLOYEES} e JOIN {_EMPLOYEES} s ON len(e.org_node) > 0 AND s.org_node = e.org_node[1:len(e.org_node) - 1]
GROUP BY 1, 2 HAVING count(*) > 4
"""


def employees_name_contains(spark: SparkSession, data_dir: str, fragment: str = "a") -> DataFrame:
    """Employees whose first name contains ``fragment``, case-blind."""
    return employees(spark, data_dir).filter(F.lower("first_name").contains(fragment.lower())).select(
        "business_entity_id", "first_name", "last_name"
    )


EMPLOYEES_NAME_CONTAINS_SQL = f"""
SELECT business_entity_id, first_name, last_name FROM {_EMPLOYEES} WHERE contains(lower(first_name), 'a')
"""


def orders_in_account_range(spark: SparkSession, data_dir: str, low: str = "A", high: str = "AO") -> DataFrame:
    """Per employee, orders taken from customers whose account number lies in [low, high], case-blind."""
    acc = read_table(spark, data_dir, "customer_accounts").filter(
        F.lower("account_number").between(low.lower(), high.lower())
    )
    hdr = read_table(spark, data_dir, "order_headers").join(acc.select("customer_id"), "customer_id", "left_semi")
    per_person = hdr.groupBy("sales_person_id").agg(F.count(F.lit(1)).alias("orders"))
    emps = employees(spark, data_dir).select(F.col("business_entity_id").alias("sales_person_id"))
    return per_person.join(emps, "sales_person_id").select(
        F.col("sales_person_id").alias("business_entity_id"), "orders"
    )


ORDERS_IN_ACCOUNT_RANGE_SQL = f"""
SELECT e.business_entity_id, count(*) AS orders
FROM order_headers h JOIN customer_accounts c USING (customer_id)
JOIN {_EMPLOYEES} e ON e.business_entity_id = h.sales_person_id
WHERE lower(c.account_number) BETWEEN 'a' AND 'ao'
GROUP BY 1
"""


def _sales_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "order_headers")
        .filter(F.col("sales_person_id").isNotNull())
        .groupBy("sales_person_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_due").alias("due"))
    )


def _salespeople(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "persons").filter(F.col("is_sales_person"))


def sales_by_salesperson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total due of the orders each salesperson (an employee) took."""
    people = _salespeople(spark, data_dir).filter(F.col("org_node").isNotNull()).select(
        F.col("business_entity_id").alias("sales_person_id")
    )
    return _sales_per_person(spark, data_dir).join(people, "sales_person_id").select(
        F.col("sales_person_id").alias("business_entity_id"), F.col("due").cast("decimal(38,4)").alias("sales")
    )


SALES_BY_SALESPERSON_SQL = """
SELECT p.business_entity_id, CAST(sum(h.total_due) AS DECIMAL(38,4)) AS sales
FROM order_headers h JOIN persons p ON p.business_entity_id = h.sales_person_id
WHERE p.is_sales_person AND p.org_node IS NOT NULL GROUP BY 1
"""


def _by_salesperson_name(spark: SparkSession, data_dir: str) -> DataFrame:
    people = _salespeople(spark, data_dir).select(
        F.col("business_entity_id").alias("sales_person_id"), full_name().alias("full_name")
    )
    return _sales_per_person(spark, data_dir).join(people, "sales_person_id").groupBy("full_name").agg(
        F.sum("orders").alias("orders"), money_sum("due").alias("sales")
    )


def salesperson_sales_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total due per salesperson full name; namesakes merge."""
    return _by_salesperson_name(spark, data_dir).select("full_name", "sales")


_SALES_BY_NAME = """
SELECT p.first_name || ' ' || p.last_name AS full_name, CAST(sum(h.total_due) AS DECIMAL(38,4)) AS sales,
       count(*) AS orders
FROM order_headers h JOIN persons p ON p.business_entity_id = h.sales_person_id
WHERE p.is_sales_person GROUP BY 1
"""

SALESPERSON_SALES_BY_NAME_SQL = f"SELECT full_name, sales FROM ({_SALES_BY_NAME})"


def top_salespeople(spark: SparkSession, data_dir: str, amount: float = 1_000_000) -> DataFrame:
    """Salesperson names whose orders total more than ``amount``."""
    return salesperson_sales_by_name(spark, data_dir).filter(F.col("sales") > F.lit(amount).cast("decimal(38,4)"))


TOP_SALESPEOPLE_SQL = f"SELECT full_name, sales FROM ({_SALES_BY_NAME}) WHERE sales > 1000000"


def salesperson_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per salesperson full name; namesakes merge."""
    return _by_salesperson_name(spark, data_dir).select("full_name", "orders")


SALESPERSON_ORDER_COUNTS_SQL = f"SELECT full_name, orders FROM ({_SALES_BY_NAME})"


def normalized_person_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """First character upper case, the rest lower case, for first and last names."""
    return read_table(spark, data_dir, "persons").select(
        "business_entity_id",
        capitalize_first("first_name").alias("first_name"),
        capitalize_first("last_name").alias("last_name"),
    )


NORMALIZED_PERSON_NAMES_SQL = """
SELECT business_entity_id, upper(first_name[1]) || lower(first_name[2:]) AS first_name,
       upper(last_name[1]) || lower(last_name[2:]) AS last_name
FROM persons
"""


#: Raise it when the rule below changes.
DEDUPE_VERSION = 1


def dedupe_by_email(persons: DataFrame) -> DataFrame:
    """Keep the smallest id per email (case-blind, no trailing spaces) and every NULL email.

    One aggregation with ``min_by`` picks the kept row per address; it combines
    map-side, so an address shared by many persons is not a hot spot.
    """
    keyed = persons.filter(F.col("email_address").isNotNull()).withColumn("_k", loose_key("email_address"))
    kept = pick_per_key(keyed, ["_k"], persons.columns, "business_entity_id").drop("_k")
    return kept.unionByName(persons.filter(F.col("email_address").isNull()))


def person_email_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate persons by email address, write the table, and list the kept rows."""
    persons = read_table(spark, data_dir, "persons")
    store = SnapshotStore(spark, job_root(spark, "person_email_dedupe", table_path(data_dir, "persons")))
    # The result depends on the input and the rule only, so a version made from both is reused.
    made_from = {"inputs": inputs_state(spark, table_path(data_dir, "persons")), "rule": DEDUPE_VERSION}
    version = store.latest_made_from(made_from)
    if version is None:
        version = (store.latest() or 0) + 1
        store.commit(version, {"persons": dedupe_by_email(persons)}, made_from)
    return store.read(version, "persons").select("business_entity_id", "email_address")


PERSON_EMAIL_DEDUPE_SQL = """
SELECT business_entity_id, email_address FROM persons p
WHERE email_address IS NULL OR business_entity_id = (
  SELECT min(business_entity_id) FROM persons q
  WHERE rtrim(lower(q.email_address)) = rtrim(lower(p.email_address)))
"""


def valid_email_pattern(domain: str) -> str:
    """A letter, then letters, digits, '_', '.', '-', then '@' and exactly ``domain``."""
    return r"^[A-Za-z][A-Za-z0-9_.\-]*@" + re.escape(domain) + "$"


def valid_email_persons(spark: SparkSession, data_dir: str, domain: str = "post.example.net") -> DataFrame:
    """Persons whose email address is well formed for ``domain``."""
    return (
        read_table(spark, data_dir, "persons")
        .filter(F.col("email_address").rlike(valid_email_pattern(domain)))
        .select("business_entity_id", "email_address")
    )


VALID_EMAIL_PERSONS_SQL = """
SELECT business_entity_id, email_address FROM persons
WHERE regexp_full_match(email_address, '[A-Za-z][A-Za-z0-9_.\\-]*@post\\.example\\.net')
"""
