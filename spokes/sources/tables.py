"""Schema-checked reads of the source tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. A read
compares the schema of each of its files with the declared one and refuses the table if
any lacks a declared column or carries it with another type; extra columns are dropped.
Only Parquet footers are read, those of many files by the executors in one job, and a file is
checked once a session unless it changes; the scan itself uses the declared schema, so it needs no inference, and
filters and column pruning still reach the files.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.sources.fs import data_files, is_directory
from spokes.sources.schemas import table_schema

_verified: set[tuple[str, str]] = set()
_CHECKS_AT_ONCE = 16
#: Files whose footers one task reads; up to so many are checked without a job of their own.
_FOOTERS_PER_TASK = 64


class SchemaMismatch(ValueError):
    """A source file does not match its declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a declared table, rejecting it if the schema of any file differs."""
    declared = table_schema(name)
    path = table_path(data_dir, name)
    new = [(file, (name, state)) for file, state in data_files(spark, path) if (name, state) not in _verified]
    reader = spark.read.option("basePath", path) if is_directory(spark, path) else spark.read
    with ThreadPoolExecutor(_CHECKS_AT_ONCE) as pool:
        list(pool.map(lambda file: check_schema(reader.parquet(file), name), distinct_footers(spark, [file for file, _ in new])))
    _verified.update(identity for _, identity in new)
    return spark.read.schema(declared).parquet(path)


def distinct_footers(spark: SparkSession, files: list[str]) -> list[str]:
    """One file for each different schema that the footers of many files state."""
    if len(files) <= _FOOTERS_PER_TASK:
        return files
    paths = spark.createDataFrame(pd.DataFrame({"path": files})).repartition(-(-len(files) // _FOOTERS_PER_TASK))
    schemas = paths.mapInPandas(_footer_schemas(), "path string, schema string")
    return [row.path for row in schemas.groupBy("schema").agg(F.min("path").alias("path")).collect()]


def _footer_schemas():
    """A function that is sent to executors whole, so that they need no copy of this package."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow.parquet as pq
        from pyarrow import fs

        for batch in batches:
            schemas = []
            for path in batch["path"]:
                try:
                    store, name = fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path[:7] != "file://" else path)
                    footer = pq.read_metadata(name, filesystem=store)
                    stated = f"{footer.schema}{(footer.metadata or {}).get(b'org.apache.spark.sql.parquet.row.metadata')}"
                    schemas.append(hashlib.sha256(stated.split("\n", 1)[1].encode()).hexdigest())
                except (OSError, ValueError):
                    schemas.append(path)  # only Spark can open it, so it is checked alone
            yield batch.assign(schema=schemas)

    return read


def check_schema(df: DataFrame, name: str) -> None:
    """Raise ``SchemaMismatch`` unless ``df`` has every declared column with its type."""
    declared = table_schema(name)
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
