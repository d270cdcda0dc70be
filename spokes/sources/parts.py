"""Tables stored in parts by ranges of a key, so that a change writes only the parts it touches.

Each part is a folder of Parquet files that holds the rows of one range, ``width`` key values wide. A changed table is a
new list of folders: the rewritten ones, and for all other parts those of the version before. Nothing is overwritten, so
every earlier list stays readable. The lists are small (a path per part) and are kept in the markers of committed
versions (``SnapshotStore``).
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokes.sources.fs import hadoop_fs

#: Rows of a part when a table is first stored; with usual keys, some 100 MB.
ROWS_PER_PART = 2_000_000
_PART = "_part"
_WRITERS_PER_PART = 4


@dataclass(frozen=True)
class PartedTable:
    """The folders of one version of a table, by part."""

    key: str
    width: int
    schema: str
    folders: dict[str, str]

    def part_of(self, key: Column | None = None) -> Column:
        """The part that a key value belongs to; rows without a key have one of their own."""
        return F.coalesce(F.floor((F.col(self.key) if key is None else key) / self.width).cast("string"), F.lit("none"))

    def parts_with(self, rows: DataFrame) -> list[str]:
        """The parts that the keys of some rows belong to, whether stored yet or not."""
        return [row.part for row in rows.select(self.part_of().alias("part")).distinct().collect()]

    def read(self, spark: SparkSession, parts: Iterable[str] | None = None) -> DataFrame:
        """All rows, or those of some parts."""
        folders = [self.folders[p] for p in (self.folders if parts is None else parts) if p in self.folders]
        schema = StructType.fromJson(json.loads(self.schema))
        return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)

    def with_parts(self, parts: Iterable[str], rows: DataFrame, folder: str, in_ranges: bool = False) -> PartedTable:
        """The table with ``rows`` as the new content of some parts, which are written to ``folder``.

        ``rows`` must hold all rows of these parts, and none of others. Rows that already lie ``in_ranges`` of the key are
        written from the tasks that have them.
        """
        written = _write(self, rows, folder, in_ranges)
        kept = {part: path for part, path in self.folders.items() if part not in set(parts)}
        if stray := written.keys() & kept.keys():
            raise ValueError(f"rows of parts that were not to change: {sorted(stray)[:5]}")
        return replace(self, folders=kept | written)

    def as_info(self) -> dict:
        return asdict(self)


def store_table(rows: DataFrame, key: str, folder: str, rows_per_part: int = ROWS_PER_PART) -> PartedTable:
    """Store a whole table in parts of about equal size, as far as its keys are evenly spread."""
    low, high, n = rows.agg(F.min(key), F.max(key), F.count(F.lit(1))).first()
    width = 1 if low is None else max(1, (high - low + 1) * rows_per_part // n)
    table = PartedTable(key, width, rows.schema.json(), {})
    return replace(table, folders=_write(table, rows, folder))


def _write(table: PartedTable, rows: DataFrame, folder: str, in_ranges: bool = False) -> dict[str, str]:
    """Write rows by part; return the folders. A few tasks share each part, even if one key holds most of its rows.

    Rows that lie in ranges of the key aren't dealt out again: a task then has rows of few parts anyway.
    """
    spark = rows.sparkSession
    placed = rows.withColumn(_PART, table.part_of())
    if not in_ranges:
        placed = placed.repartition(_PART, F.pmod(F.xxhash64(*rows.columns), F.lit(_WRITERS_PER_PART)))
    placed.write.mode("overwrite").partitionBy(_PART).parquet(folder)
    fs, path = hadoop_fs(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory()]
    return {name.removeprefix(f"{_PART}="): f"{folder}/{name}" for name in names if name.startswith(f"{_PART}=")}
