"""Order maintenance jobs over the request table.

Requests are read as a batch and applied in ``request_id`` order. The order tables are
stored in parts by order or product. Every job reads and writes only the parts that its requests
name, and commits them together as one version: its marker lists the folders of
each whole table ("tables"). The old tables stay readable. The result is one status row per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.operators import maintenance as ops
from spokes.plans.stored_orders import TouchedParts, touched_by
from spokes.sources import read_table
from spokes.sources.snapshots import SnapshotStore, inputs_state, job_root
from spokes.sources.tables import table_path


def _requests(spark: SparkSession, data_dir: str, action: str) -> DataFrame:
    return read_table(spark, data_dir, "line_requests").filter(F.col("action") == F.lit(action))


def _write(store: SnapshotStore, statuses: DataFrame, changes: dict[str, tuple[TouchedParts, DataFrame]]) -> DataFrame:
    """Write the statuses and the new rows of all touched parts as one version; return the statuses."""
    version = (store.latest() or 0) + 1
    tables = {name: touched.rewritten(rows, f"{store.version_dir(version)}/{name}").as_info() for name, (touched, rows) in changes.items()}
    store.commit(version, {"statuses": statuses}, {"tables": tables})
    return store.read(version, "statuses")


def job_store(spark: SparkSession, data_dir: str, job: str) -> SnapshotStore:
    """The versions that one of the jobs below has written."""
    return SnapshotStore(spark, job_root(spark, job, *[table_path(data_dir, name) for name in JOB_INPUTS[job]]))


#: The tables that each job reads.
JOB_INPUTS = {
    "order_line_inserts": ["line_requests", "order_lines", "inventory", "products"],
    "order_line_updates": ["line_requests", "order_lines", "inventory"],
    "order_line_deletes": ["line_requests", "order_lines"],
    "order_cancellations": ["line_requests", "order_lines", "order_headers"],
}


def order_line_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply insert requests with the stock check; write new lines and inventory."""
    requests = _requests(spark, data_dir, "insert")
    lines, inventory = (touched_by(requests, data_dir, name) for name in ("order_lines", "inventory"))
    products = read_table(spark, data_dir, "products")
    statuses, new_lines, new_inventory = ops.insert_lines(lines.rows, inventory.rows, products, requests, all_lines=lines.table.read(spark))
    store = job_store(spark, data_dir, "order_line_inserts")
    return _write(store, statuses, {"order_lines": (lines, new_lines), "inventory": (inventory, new_inventory)})


def order_line_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply update requests; write updated lines and the inventory moved by quantity changes."""
    requests = _requests(spark, data_dir, "update")
    lines, inventory = (touched_by(requests, data_dir, name) for name in ("order_lines", "inventory"))
    statuses, new_lines, new_inventory = ops.update_lines(lines.rows, inventory.rows, requests)
    store = job_store(spark, data_dir, "order_line_updates")
    return _write(store, statuses, {"order_lines": (lines, new_lines), "inventory": (inventory, new_inventory)})


ORDER_LINE_UPDATES_SQL = """
WITH t AS (SELECT sales_order_id, product_id, min(sales_order_detail_id) AS id FROM order_lines GROUP BY 1, 2),
o AS (SELECT DISTINCT l.sales_order_detail_id AS id, l.order_qty, l.unit_price, l.unit_price_discount
      FROM order_lines l JOIN t ON t.id = l.sales_order_detail_id),
r AS (SELECT q.request_id, t.id, q.order_qty AS r_qty, q.unit_price AS r_price, q.unit_price_discount AS r_disc
      FROM line_requests q LEFT JOIN t ON t.sales_order_id = q.sales_order_id AND t.product_id = q.product_id
      WHERE q.action = 'update'),
s AS (SELECT r.request_id, r.id, o.order_qty AS orig,
        coalesce(last_value(r_qty IGNORE NULLS) OVER w, o.order_qty) AS qty,
        coalesce(last_value(r_price IGNORE NULLS) OVER w, o.unit_price) AS price,
        coalesce(last_value(r_disc IGNORE NULLS) OVER w, o.unit_price_discount) AS disc
      FROM r LEFT JOIN o ON o.id = r.id
      WINDOW w AS (PARTITION BY r.id ORDER BY r.request_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT request_id, CASE WHEN id IS NULL THEN 'not_found' ELSE 'updated' END AS status,
       id AS sales_order_detail_id,
       CAST(CASE WHEN id IS NOT NULL THEN qty END AS INTEGER) AS order_qty,
       CAST(CASE WHEN id IS NOT NULL THEN price END AS DECIMAL(19,4)) AS unit_price,
       CAST(CASE WHEN id IS NOT NULL THEN disc END AS DECIMAL(5,2)) AS unit_price_discount,
       CAST(CASE WHEN id IS NOT NULL THEN
            qty - coalesce(lag(qty) OVER (PARTITION BY id ORDER BY request_id), orig) END AS INTEGER) AS qty_delta
FROM s
"""


def order_line_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply delete requests; write the lines without the deleted rows."""
    requests = _requests(spark, data_dir, "delete")
    lines = touched_by(requests, data_dir, "order_lines")
    statuses, new_lines = ops.delete_lines(lines.rows, requests)
    return _write(job_store(spark, data_dir, "order_line_deletes"), statuses, {"order_lines": (lines, new_lines)})


ORDER_LINE_DELETES_SQL = """
WITH q AS (SELECT * FROM line_requests WHERE action = 'delete'),
f AS (SELECT sales_order_id, product_id, min(request_id) AS rid FROM q WHERE product_id IS NOT NULL GROUP BY 1, 2),
n AS (SELECT f.rid, count(*) AS n FROM f JOIN order_lines l USING (sales_order_id, product_id) GROUP BY 1)
SELECT q.request_id, CASE WHEN n.n IS NULL THEN 'not_found' ELSE 'deleted' END AS status,
       CAST(coalesce(n.n, 0) AS BIGINT) AS lines_removed
FROM q LEFT JOIN n ON n.rid = q.request_id
"""


def order_lines_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer 'get' requests against the order lines as given."""
    return ops.lookup_lines(read_table(spark, data_dir, "order_lines"), _requests(spark, data_dir, "get"))


ORDER_LINES_LOOKUP_SQL = """
SELECT q.request_id, q.sales_order_id, CASE WHEN l.sales_order_detail_id IS NULL THEN 'missing' ELSE 'found' END AS status,
       l.sales_order_detail_id, l.product_id, l.order_qty, l.unit_price, l.unit_price_discount
FROM line_requests q LEFT JOIN order_lines l ON l.sales_order_id = q.sales_order_id
WHERE q.action = 'get'
"""


def order_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancel whole orders; write lines and headers without them as one version."""
    requests = _requests(spark, data_dir, "cancel_order")
    lines, headers = (touched_by(requests, data_dir, name) for name in ("order_lines", "order_headers"))
    statuses, new_lines, new_headers = ops.cancel_orders(lines.rows, headers.rows, requests)
    store = job_store(spark, data_dir, "order_cancellations")
    return _write(store, statuses, {"order_lines": (lines, new_lines), "order_headers": (headers, new_headers)})


ORDER_CANCELLATIONS_SQL = """
WITH q AS (SELECT * FROM line_requests WHERE action = 'cancel_order'),
f AS (SELECT sales_order_id, min(request_id) AS rid FROM q GROUP BY 1)
SELECT q.request_id, q.sales_order_id,
       CAST(CASE WHEN f.rid IS NOT NULL THEN (SELECT count(*) FROM order_lines l WHERE l.sales_order_id = q.sales_order_id)
            ELSE 0 END AS BIGINT) AS lines_removed,
       f.rid IS NOT NULL AND EXISTS (SELECT 1 FROM order_headers h WHERE h.sales_order_id = q.sales_order_id)
         AS header_removed
FROM q LEFT JOIN f ON f.rid = q.request_id
"""


def order_line_insert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert requests consumed as a stream; the final statuses equal request-order processing.

    Runs the stream over every request available now (restartable: a rerun
    resumes from its checkpoint), then writes the accepted lines and the stock
    as results and returns one status row per insert request.
    """
    from spokes.streaming.insert_stream import run_insert_stream

    inventory = read_table(spark, data_dir, "inventory")
    products = read_table(spark, data_dir, "products")
    read_table(spark, data_dir, "line_requests")  # schema check of the stream's files
    root = job_root(
        spark, "order_line_insert_stream",
        *[table_path(data_dir, t) for t in ["line_requests", "inventory", "products", "order_lines"]],
    )
    stock_state = inputs_state(spark, table_path(data_dir, "inventory"))
    stream = run_insert_stream(spark, table_path(data_dir, "line_requests"), inventory, root, inventory_state=stock_state)
    log, decided = stream.results()
    full = ops.insert_statuses(log, decided, products)
    lines, stock = (touched_by(log, data_dir, name) for name in ("order_lines", "inventory"))
    new_lines, new_stock = ops.insert_effects(full, lines.rows, stock.rows, all_lines=lines.table.read(spark))
    changes = {"order_lines": (lines, new_lines), "inventory": (stock, new_stock)}
    return _write(SnapshotStore(spark, f"{root}/results"), full, changes).select("request_id", "status", "min_stock_after")
