"""Warehouse dimension jobs: person dimensions of SCD types 0-6, the calendar, key audit.

Person extracts are loaded one at a time in extract order. After each load the
whole dimension is written as a committed snapshot (``SnapshotStore``), and
the next load reads that snapshot back, which also cuts the lineage. A job
that stops resumes with the first extract not yet committed; rerunning a
finished job loads nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokes.operators import scd
from spokes.operators.calendar import CALENDAR_COLUMNS, extend_calendar
from spokes.operators.keys import AUDIT_SCHEMA, KeyCheck, audit_keys
from spokes.sources import read_table
from spokes.sources.snapshots import SnapshotStore, job_root
from spokes.sources.tables import table_path

KEY = "business_entity_id"
NAMES = ["first_name", "last_name"]
TRACKED = "email_promotion"

Step = Callable[[dict[str, DataFrame], DataFrame, object], dict[str, DataFrame]]


#: Raise it when a loader's rule changes: dimensions loaded by another rule are then built anew.
LOADER_VERSION = 1


def load_extracts(spark: SparkSession, data_dir: str, job: str, empty: dict[str, str], step: Step) -> dict[str, DataFrame]:
    """Apply ``step`` to each person extract not loaded yet, in order, committing a snapshot per load.

    ``empty`` gives the DDL of each state table before the first load. Extracts that were
    loaded and have since left the source stay in the dimension. It is built anew only if a
    loaded extract was taken at another time than the one in the source, or by another loader.
    An extract that arrives after later ones were loaded takes the dimension back to the version
    before it, and those later ones are loaded again; see ``_before_late_extracts``.
    """
    extracts = read_table(spark, data_dir, "person_extracts")
    loads = extracts.groupBy("extract_id").agg(F.min("extracted_at").alias("as_of")).orderBy("extract_id").collect()
    store = SnapshotStore(spark, job_root(spark, job, table_path(data_dir, "person_extracts")))
    version = store.latest() or 0
    info = store.info(version) if version else {}
    loaded = info.get("loaded", {})
    same = all(loaded.get(str(load["extract_id"]), str(load["as_of"])) == str(load["as_of"]) for load in loads)
    if same and info.get("loader") == LOADER_VERSION:
        start, loaded = _before_late_extracts(store, version, loaded, {load["extract_id"] for load in loads})
    else:
        start = 0
    if start:
        state = {t: store.read(start, t) for t in empty}
    else:
        loaded = {}
        state = {t: spark.createDataFrame([], StructType.fromDDL(ddl)) for t, ddl in empty.items()}
    last = max(map(int, loaded), default=None)
    for load in loads:
        if last is not None and load["extract_id"] <= last:
            continue
        rows = extracts.filter(F.col("extract_id") == load["extract_id"])
        version += 1
        loaded = loaded | {str(load["extract_id"]): str(load["as_of"])}
        store.commit(version, step(state, rows, load["as_of"]), {"loader": LOADER_VERSION, "loaded": loaded})
        state = {t: store.read(version, t) for t in empty}
    return state


def _before_late_extracts(store: SnapshotStore, version: int, loaded: dict[str, str], source: set[int]) -> tuple[int, dict[str, str]]:
    """The version to go on from, and the extracts it holds: the latest, unless an extract before its last one is new.

    Then it is the version that held just the extracts before the new one (0 for none). All extracts to load again must still
    be in the source; if one is not, the job stops with ``LateExtract``.
    """
    late = [extract for extract in source if str(extract) not in loaded and extract < max(map(int, loaded))]
    if not late:
        return version, loaded
    earlier = {extract: as_of for extract, as_of in loaded.items() if int(extract) < min(late)}
    for start in reversed(store.committed_versions()) if earlier else []:
        info = store.info(start)
        if info.get("loaded") == earlier and info.get("loader") == LOADER_VERSION:
            break
    else:
        start, earlier = 0, {}
    if gone := sorted(int(extract) for extract in loaded if extract not in earlier and int(extract) not in source):
        raise LateExtract(f"extract {min(late)} came after later ones, which must be loaded again, but {gone} left the source")
    return start, earlier


class LateExtract(ValueError):
    """An extract can't be put in its place, as later ones are no longer there to be loaded after it."""


SCD0_DDL = "business_entity_id BIGINT, first_name STRING, last_name STRING, email_promotion INT"
SCD2_DDL = (
    "person_sk BIGINT, business_entity_id BIGINT, first_name STRING, last_name STRING, email_promotion INT, "
    "start_date TIMESTAMP_NTZ, end_date TIMESTAMP_NTZ, is_current BOOLEAN"
)
SCD3_DDL = (
    "business_entity_id BIGINT, first_name STRING, last_name STRING, current_email_promotion INT, "
    "previous_email_promotion INT"
)
SCD4_MAIN_DDL = "business_entity_id BIGINT, first_name STRING, last_name STRING"
SCD4_HISTORY_DDL = (
    "history_sk BIGINT, business_entity_id BIGINT, email_promotion INT, start_date TIMESTAMP_NTZ, end_date TIMESTAMP_NTZ"
)
SCD6_DDL = (
    "person_sk BIGINT, business_entity_id BIGINT, first_name STRING, last_name STRING, current_email_promotion INT, "
    "previous_email_promotion INT, start_date TIMESTAMP_NTZ, end_date TIMESTAMP_NTZ, is_current BOOLEAN"
)


def person_scd0_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 0 person dimension: persons are added once and never changed."""
    state = load_extracts(
        spark, data_dir, "person_scd0", {"dim": SCD0_DDL},
        lambda s, rows, as_of: {"dim": scd.scd0_load(s["dim"], rows, KEY, NAMES, TRACKED)},
    )
    return state["dim"]


# The extract rows, one per person and extract, with the last non-NULL tracked
# value seen in earlier extracts: the basis of the closed forms below.
_EXTRACT_HISTORY = """
WITH e AS (SELECT DISTINCT extract_id, extracted_at, business_entity_id, first_name, last_name, email_promotion
           FROM person_extracts),
f AS (SELECT *,
        last_value(email_promotion IGNORE NULLS) OVER (PARTITION BY business_entity_id ORDER BY extract_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_nn,
        first_value(email_promotion) OVER (PARTITION BY business_entity_id ORDER BY extract_id) AS first_ep,
        row_number() OVER (PARTITION BY business_entity_id ORDER BY extract_id) AS rn,
        row_number() OVER (PARTITION BY business_entity_id ORDER BY extract_id DESC) AS rn_desc
      FROM e),
v AS (SELECT * FROM f WHERE rn = 1
      OR (first_ep IS NOT NULL AND email_promotion IS NOT NULL AND email_promotion <> prev_nn)),
vv AS (SELECT *, lead(extracted_at) OVER (PARTITION BY business_entity_id ORDER BY extract_id) AS end_date,
              lag(email_promotion) OVER (PARTITION BY business_entity_id ORDER BY extract_id) AS prev_version,
              row_number() OVER (ORDER BY extract_id, business_entity_id) AS sk,
              last_value(email_promotion) OVER (PARTITION BY business_entity_id ORDER BY extract_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_version
       FROM v)
"""

PERSON_SCD0_LOAD_SQL = _EXTRACT_HISTORY + """
SELECT business_entity_id, first_name, last_name, email_promotion FROM f WHERE rn = 1
"""


def person_scd1_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 1 person dimension: the tracked value is overwritten in place; names stay."""
    state = load_extracts(
        spark, data_dir, "person_scd1", {"dim": SCD0_DDL},
        lambda s, rows, as_of: {"dim": scd.scd1_load(s["dim"], rows, KEY, NAMES, TRACKED)},
    )
    return state["dim"]


PERSON_SCD1_LOAD_SQL = _EXTRACT_HISTORY + """
SELECT f.business_entity_id, f.first_name, f.last_name,
       CASE WHEN f.first_ep IS NULL THEN NULL ELSE l.last_version END AS email_promotion
FROM f JOIN (SELECT DISTINCT business_entity_id, last_version FROM vv) l USING (business_entity_id)
WHERE f.rn = 1
"""


def person_scd2_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 person dimension: one row per tracked version with validity and current flag."""
    state = load_extracts(
        spark, data_dir, "person_scd2", {"dim": SCD2_DDL},
        lambda s, rows, as_of: {"dim": scd.scd2_load(s["dim"], rows, as_of, KEY, NAMES, TRACKED, "person_sk")},
    )
    return state["dim"]


PERSON_SCD2_LOAD_SQL = _EXTRACT_HISTORY + """
SELECT sk AS person_sk, business_entity_id, first_name, last_name, email_promotion,
       extracted_at AS start_date, end_date, end_date IS NULL AS is_current
FROM vv
"""


def person_scd3_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 3 person dimension: the current and the one previous tracked value."""
    state = load_extracts(
        spark, data_dir, "person_scd3", {"dim": SCD3_DDL},
        lambda s, rows, as_of: {
            "dim": scd.scd3_load(
                s["dim"], rows, KEY, NAMES, TRACKED, "current_email_promotion", "previous_email_promotion"
            )
        },
    )
    return state["dim"]


PERSON_SCD3_LOAD_SQL = _EXTRACT_HISTORY + """
SELECT f.business_entity_id, f.first_name, f.last_name, l.email_promotion AS current_email_promotion,
       l.prev_version AS previous_email_promotion
FROM f JOIN (SELECT * FROM vv WHERE end_date IS NULL) l USING (business_entity_id)
WHERE f.rn = 1
"""


def person_scd4_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 4 pair: main table of names and a history table; returns the history."""

    def step(s, rows, as_of):
        main, history = scd.scd4_load(s["main"], s["history"], rows, as_of, KEY, NAMES, TRACKED, "history_sk")
        return {"main": main, "history": history}

    state = load_extracts(
        spark, data_dir, "person_scd4", {"main": SCD4_MAIN_DDL, "history": SCD4_HISTORY_DDL}, step
    )
    return state["history"]


PERSON_SCD4_LOAD_SQL = """
WITH e AS (SELECT DISTINCT extract_id, extracted_at, business_entity_id, email_promotion FROM person_extracts),
f AS (SELECT *,
        last_value(email_promotion IGNORE NULLS) OVER (PARTITION BY business_entity_id ORDER BY extract_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_nn,
        row_number() OVER (PARTITION BY business_entity_id ORDER BY extract_id) AS rn
      FROM e),
v AS (SELECT * FROM f WHERE rn = 1 OR (email_promotion IS NOT NULL AND email_promotion <> coalesce(prev_nn, -1)))
SELECT row_number() OVER (ORDER BY extract_id, business_entity_id) AS history_sk, business_entity_id,
       email_promotion, extracted_at AS start_date,
       lead(extracted_at) OVER (PARTITION BY business_entity_id ORDER BY extract_id) AS end_date
FROM v
"""


def person_scd6_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 6 person dimension: versions carrying the latest and the replaced value."""
    state = load_extracts(
        spark, data_dir, "person_scd6", {"dim": SCD6_DDL},
        lambda s, rows, as_of: {
            "dim": scd.scd6_load(
                s["dim"], rows, as_of, KEY, NAMES, TRACKED,
                "current_email_promotion", "previous_email_promotion", "person_sk",
            )
        },
    )
    return state["dim"]


PERSON_SCD6_LOAD_SQL = _EXTRACT_HISTORY + """
SELECT sk AS person_sk, business_entity_id, first_name, last_name, last_version AS current_email_promotion,
       prev_version AS previous_email_promotion, extracted_at AS start_date, end_date,
       end_date IS NULL AS is_current
FROM vv
"""


def person_current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every person in the type 2 dimension."""
    return person_scd2_load(spark, data_dir).filter(F.col("is_current")).select(
        KEY, *NAMES, TRACKED, F.col("start_date").alias("since")
    )


PERSON_CURRENT_ROWS_SQL = _EXTRACT_HISTORY + """
SELECT business_entity_id, first_name, last_name, email_promotion, extracted_at AS since FROM vv
WHERE end_date IS NULL
"""


def orders_with_person_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with the version of its customer's person in force at the order date.

    An equi-join on the person with a residual interval test; a person has at
    most one version per extract, so the residual filters a short list.
    """
    versions = person_scd2_load(spark, data_dir).select(
        F.col(KEY).alias("person_id"),
        F.col("start_date").alias("version_start"),
        F.col("end_date").alias("_end"),
        TRACKED,
    )
    acc = read_table(spark, data_dir, "customer_accounts").filter(F.col("person_id").isNotNull()).select(
        "customer_id", "person_id"
    )
    hdr = read_table(spark, data_dir, "order_headers").select("sales_order_id", "customer_id", "order_date")
    orders = hdr.join(acc, "customer_id")
    cond = (
        (orders["person_id"] == versions["person_id"])
        & (versions["version_start"] <= orders["order_date"])
        & (versions["_end"].isNull() | (orders["order_date"] < versions["_end"]))
    )
    return orders.join(versions, cond, "left").select(
        "sales_order_id", orders["person_id"], "version_start", TRACKED
    )


ORDERS_WITH_PERSON_VERSION_SQL = _EXTRACT_HISTORY + """
SELECT h.sales_order_id, c.person_id, vv.extracted_at AS version_start, vv.email_promotion
FROM order_headers h JOIN customer_accounts c USING (customer_id)
LEFT JOIN vv ON vv.business_entity_id = c.person_id AND vv.extracted_at <= h.order_date
             AND (vv.end_date IS NULL OR h.order_date < vv.end_date)
WHERE c.person_id IS NOT NULL
"""


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar rows for every year with orders, appended only for years not yet loaded."""
    years = read_table(spark, data_dir, "order_headers").select(F.year("order_date").alias("year"))
    store = SnapshotStore(spark, job_root(spark, "date_dimension", table_path(data_dir, "order_headers")))
    latest = store.latest()
    target = store.read(latest, "calendar") if latest else None
    new_rows = extend_calendar(target, years)
    if target is None:
        store.commit(1, {"calendar": new_rows})
        return store.read(1, "calendar").select(*CALENDAR_COLUMNS)
    if new_rows.isEmpty():
        return target.select(*CALENDAR_COLUMNS)
    store.commit(latest + 1, {"calendar": target.unionByName(new_rows)})
    return store.read(latest + 1, "calendar").select(*CALENDAR_COLUMNS)


DATE_DIMENSION_SQL = """
WITH y AS (SELECT DISTINCT year(order_date) AS y FROM order_headers),
d AS (SELECT CAST(unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY)) AS DATE) AS d FROM y)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS sk_date, d AS key_date, d AS date,
       CAST(day(d) AS INTEGER) AS calendar_day, CAST(month(d) AS INTEGER) AS calendar_month,
       CAST(quarter(d) AS INTEGER) AS calendar_quarter, CAST(year(d) AS INTEGER) AS calendar_year,
       strftime(d, '%A') AS day_name_long, strftime(d, '%a') AS day_name_short,
       CAST(dayofweek(d) + 1 AS INTEGER) AS day_number_of_week, CAST(dayofyear(d) AS INTEGER) AS day_number_of_year,
       lpad(CAST(day(d) AS VARCHAR), 2, '0') ||
         CASE WHEN day(d) IN (11, 12, 13) THEN 'th' WHEN day(d) % 10 = 1 THEN 'st'
              WHEN day(d) % 10 = 2 THEN 'nd' WHEN day(d) % 10 = 3 THEN 'rd' ELSE 'th' END AS day_suffix,
       CAST((dayofyear(d) + dayofweek(make_date(year(d), 1, 1)) + 1 - 2) // 7 + 1 AS INTEGER) AS fiscal_week,
       CAST(month(d) AS INTEGER) AS fiscal_period, CAST(quarter(d) AS INTEGER) AS fiscal_quarter,
       CAST(year(d) AS INTEGER) AS fiscal_year, strftime(d, '%Y%m') AS fiscal_year_period
FROM d
"""

# The key rules of the sales tables: (check, child table, column, parent table, parent column).
SALES_KEY_CHECKS = [
    KeyCheck("line_id", "order_lines", "sales_order_detail_id"),
    KeyCheck("line_order", "order_lines", "sales_order_id", "order_headers", "sales_order_id"),
    KeyCheck("line_product", "order_lines", "product_id", "products", "product_id"),
    KeyCheck("order_customer", "order_headers", "customer_id", "customer_accounts", "customer_id"),
    KeyCheck("order_address", "order_headers", "ship_to_address_id", "addresses", "address_id"),
    KeyCheck("customer_person", "customer_accounts", "person_id", "persons", "business_entity_id"),
    KeyCheck("inventory_product", "inventory", "product_id", "products", "product_id"),
]


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate, NULL and orphan keys of the sales tables, written as an audit table."""
    names = {c.table for c in SALES_KEY_CHECKS} | {c.parent_table for c in SALES_KEY_CHECKS if c.parent_table}
    tables = {n: read_table(spark, data_dir, n) for n in names}
    violations = audit_keys(tables, SALES_KEY_CHECKS)
    store = SnapshotStore(
        spark, job_root(spark, "key_audit", *[table_path(data_dir, n) for n in sorted(names)])
    )
    version = (store.latest() or 0) + 1
    store.commit(version, {"violations": violations})
    return store.read(version, "violations").select(*[f.split()[0] for f in AUDIT_SCHEMA.split(", ")])


def _audit_sql() -> str:
    parts = []
    for c in SALES_KEY_CHECKS:
        parts.append(
            f"SELECT '{c.name}' AS \"check\", 'null' AS problem, CAST(NULL AS BIGINT) AS key_value, count(*) AS rows "
            f"FROM {c.table} WHERE {c.column} IS NULL HAVING count(*) > 0"
        )
        if c.parent_table is None:
            parts.append(
                f"SELECT '{c.name}', 'duplicate', {c.column}, count(*) FROM {c.table} "
                f"WHERE {c.column} IS NOT NULL GROUP BY {c.column} HAVING count(*) > 1"
            )
        else:
            parts.append(
                f"SELECT '{c.name}', 'orphan', {c.column}, count(*) FROM {c.table} WHERE {c.column} IS NOT NULL "
                f"AND {c.column} NOT IN (SELECT {c.parent_column} FROM {c.parent_table} "
                f"WHERE {c.parent_column} IS NOT NULL) GROUP BY {c.column}"
            )
    return "\nUNION ALL\n".join(parts)


KEY_AUDIT_SQL = _audit_sql()
