"""The order tables as jobs store them: in parts by order or product, so that a job writes only the parts it changes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spokes.sources import read_table
from spokes.sources.parts import PartedTable, store_table
from spokes.sources.snapshots import SnapshotStore, inputs_state, job_root
from spokes.sources.tables import table_path

#: The stored tables and the key that their parts are ranges of.
STORED = {"order_lines": "sales_order_id", "order_headers": "sales_order_id", "inventory": "product_id"}


def stored_table(spark: SparkSession, data_dir: str, name: str) -> PartedTable:
    """One of the order tables as given, in parts; written once for each state of its source files."""
    path = table_path(data_dir, name)
    store, made_from = SnapshotStore(spark, job_root(spark, f"stored_{name}", path)), {"inputs": inputs_state(spark, path)}
    version = store.latest_made_from(made_from)
    if not version:
        version = (store.latest() or 0) + 1
        table = store_table(read_table(spark, data_dir, name), STORED[name], f"{store.version_dir(version)}/{name}")
        store.commit(version, {}, made_from | {"table": table.as_info()})
    return PartedTable(**store.info(version)["table"])


def stored_tables(spark: SparkSession, data_dir: str) -> dict[str, PartedTable]:
    """All stored order tables by name."""
    return {name: stored_table(spark, data_dir, name) for name in STORED}


@dataclass(frozen=True)
class TouchedParts:
    """The parts of a stored table that some requests can change, and the rows that these parts hold."""

    table: PartedTable
    parts: list[str]
    rows: DataFrame

    def rewritten(self, rows: DataFrame, folder: str) -> PartedTable:
        """The table with ``rows`` in these parts; all others stay where they are."""
        return self.table.with_parts(self.parts, rows, folder)


def touched_by(requests: DataFrame, data_dir: str, name: str) -> TouchedParts:
    """The parts of a table with the orders or products that requests name."""
    spark = requests.sparkSession
    table = stored_table(spark, data_dir, name)
    parts = table.parts_with(requests)
    return TouchedParts(table, parts, table.read(spark, parts))
