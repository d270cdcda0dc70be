"""Stock-checked order-line inserts from a stream of requests.

Requests arrive in ``received_at`` order, which can differ from their
processing order (``request_id``). The stream keeps, in committed snapshots:

* ``requests`` -- every insert request seen, once per request id;
* ``decided``  -- the fold result (accepted, stock after) of every request on
  a product with inventory rows.

Each micro-batch adds its new requests to the log and re-folds only the
products it touches, starting at the batch's earliest request id for that
product from the stock recorded just before it; requests arriving in order
therefore cost one step each, and a late request re-folds only the requests
after it. The result after any prefix of the stream equals processing the
requests seen so far in request-id order.

Exactly once: Structured Streaming's checkpoint tracks the source offsets, and
each batch commits one snapshot tagged with its batch id; a batch replayed
after a failure finds its id committed and is skipped.

Decisions hold for the stock they were made on. If the inventory has changed when the job starts again, all
logged requests are decided anew from the new stock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokes.operators import maintenance as ops
from spokes.sources.schemas import table_schema
from spokes.sources.fs import path_exists, is_directory
from spokes.sources.snapshots import SnapshotStore

_LOG_DDL = (
    "request_id BIGINT, received_at TIMESTAMP_NTZ, sales_order_id BIGINT, product_id BIGINT, "
    "unit_price DECIMAL(19,4), order_qty INT, unit_price_discount DECIMAL(5,2)"
)
_DECIDED_DDL = "request_id BIGINT, product_id BIGINT, accepted BOOLEAN, min_after BIGINT"


class InsertStream:
    """State and batch logic of the insert stream, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, inventory: DataFrame, inventory_state: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = SnapshotStore(spark, f"{self.root}/state")
        self.stock = ops.stock_levels(inventory)
        self.inventory_state = inventory_state

    def _state(self) -> tuple[int, int, DataFrame, DataFrame]:
        latest = self.store.latest()
        if latest is None:
            empty_log = self.spark.createDataFrame([], StructType.fromDDL(_LOG_DDL))
            empty_decided = self.spark.createDataFrame([], StructType.fromDDL(_DECIDED_DDL))
            return 0, -1, empty_log, empty_decided
        info = self.store.info(latest)
        return latest, info["batch_id"], self.store.read(latest, "requests"), self.store.read(latest, "decided")

    def follow_inventory(self) -> None:
        """Decide all logged requests anew if the inventory is not the one they were decided on."""
        version, last_batch, log, _ = self._state()
        if version and self.store.info(version).get("inventory") != self.inventory_state:
            stocked = log.join(self.stock, "product_id").select("request_id", "product_id", "order_qty", ops.valid_insert().alias("valid"), "stock")
            self._commit(version + 1, log, ops.fold_stock(stocked), last_batch)

    def _commit(self, version: int, log: DataFrame, decided: DataFrame, batch_id: int) -> None:
        self.store.commit(version, {"requests": log, "decided": decided}, {"batch_id": batch_id, "inventory": self.inventory_state})

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        version, last_batch, log, decided = self._state()
        if batch_id <= last_batch:
            return
        new = (
            batch.filter(F.col("action") == "insert")
            .select(*ops.INSERT_REQUEST_COLUMNS)
            .dropDuplicates(["request_id"])
            .join(log.select("request_id"), "request_id", "left_anti")
            .checkpoint(eager=True)
        )
        log = log.unionByName(new)
        touched = (
            new.join(self.stock.select("product_id"), "product_id", "left_semi")
            .groupBy("product_id")
            .agg(F.min("request_id").alias("r0"))
        )
        before = (
            decided.join(touched, "product_id")
            .filter(F.col("request_id") < F.col("r0"))
            .groupBy("product_id")
            .agg(F.max_by("min_after", "request_id").alias("left"))
        )
        start = touched.join(self.stock, "product_id").join(before, "product_id", "left").select(
            "product_id", "r0", F.coalesce("left", "stock").alias("stock")
        )
        redo = log.join(start, "product_id").filter(F.col("request_id") >= F.col("r0")).select(
            "request_id", "product_id", "order_qty", ops.valid_insert().alias("valid"), "stock"
        )
        refolded = ops.fold_stock(redo)
        kept = decided.join(refolded.select("request_id"), "request_id", "left_anti")
        self._commit(version + 1, log, kept.unionByName(refolded), batch_id)

    def results(self) -> tuple[DataFrame, DataFrame]:
        """The request log and fold results as last committed."""
        _, _, log, decided = self._state()
        return log, decided


def run_insert_stream(
    spark: SparkSession,
    requests_path: str,
    inventory: DataFrame,
    root: str,
    max_files_per_trigger: int | None = None,
    inventory_state: str = "",
) -> InsertStream:
    """Consume every request file available now, then stop; restartable from ``root``.

    ``inventory_state`` is any text that differs when the inventory does.
    """
    stream = InsertStream(spark, root, inventory, inventory_state)
    stream.follow_inventory()
    reader = spark.readStream.schema(table_schema("line_requests"))
    if path_exists(spark, requests_path) and not is_directory(spark, requests_path):
        # A table stored as one file: the file source only reads single files
        # through a glob, so stream from a pattern that matches exactly it.
        requests_path = requests_path[:-1] + "[" + requests_path[-1] + "]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(requests_path)
        .writeStream.foreachBatch(stream.apply_batch)
        .option("checkpointLocation", f"{stream.root}/stream-checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return stream
