"""SQL access: the tables as temporary views and the label helpers as SQL functions.

After ``register_tables(spark, data_dir)`` and ``register_functions(spark)`` the
reports can also be written in Spark SQL, for example::

    SELECT sales_order_id, us_date(order_date) FROM order_headers
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from spokes.sources.schemas import TABLE_DDL
from spokes.sources.tables import read_table

# SQL temporary functions: name, parameter list, return type, body.
SQL_FUNCTIONS = [
    ("us_date", "d TIMESTAMP_NTZ", "STRING", "date_format(d, 'MM/dd/yyyy')"),
    ("compact_date", "d TIMESTAMP_NTZ", "STRING", "date_format(d, 'yyyyMMdd')"),
    ("loose_key", "s STRING", "STRING", "rtrim(lower(s))"),
    (
        "us_week_of_year",
        "d DATE",
        "INT",
        "CAST(div(dayofyear(d) + dayofweek(trunc(d, 'year')) - 2, 7) AS INT) + 1",
    ),
]


def register_tables(spark: SparkSession, data_dir: str, names: Iterable[str] | None = None) -> list[str]:
    """Create (or replace) one temporary view per table, each read with its schema check."""
    registered = []
    for name in names or TABLE_DDL:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
        registered.append(name)
    return registered


def register_functions(spark: SparkSession) -> list[str]:
    """Create the SQL temporary functions of ``SQL_FUNCTIONS``."""
    for name, params, returns, body in SQL_FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    return [f[0] for f in SQL_FUNCTIONS]
