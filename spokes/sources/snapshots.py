"""Versioned snapshot storage for jobs that rewrite tables.

Spark's Parquet tables cannot be updated in place, so every job that changes a
table writes a complete new version into a fresh directory and then publishes
it with a small commit marker. Readers only ever see committed versions, the
old version stays readable until the new one is committed, and a job that
stops half way leaves an uncommitted directory that the next run replaces.

Layout::

    <root>/v000001/<table>/...parquet
    <root>/v000001/_COMMITTED         (written last)

A version may hold several tables that form one change (for example order
lines and headers after a cancellation).
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spokes.session import work_root
from spokes.sources.fs import hadoop_fs, path_exists, stamp

_MARKER = "_COMMITTED"


def _write_marker(spark: SparkSession, path: str, payload: dict) -> None:
    fs, jpath = hadoop_fs(spark, path)
    out = fs.create(jpath, True)
    out.write(bytearray(json.dumps(payload).encode("utf-8")))
    out.close()


def _read_marker(spark: SparkSession, path: str) -> dict:
    fs, jpath = hadoop_fs(spark, path)
    stream = fs.open(jpath)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(text) if text else {}


def job_root(spark: SparkSession, job: str, *inputs: str) -> str:
    """The folder of one job over given inputs, under the checkpoint dir.

    Its name carries a digest of the inputs' locations only. A job therefore finds its earlier
    versions when new data arrives at the same place, and goes on from them.
    """
    return f"{work_root(spark)}/{job}-{_digest(inputs)}"


def inputs_state(spark: SparkSession, *inputs: str) -> str:
    """A digest of the inputs' locations, sizes and modification times."""
    return _digest([stamp(spark, path) for path in inputs])


def _digest(parts: Sequence[str]) -> str:
    return hashlib.sha1("\n".join(parts).encode("utf-8")).hexdigest()[:12]


class SnapshotStore:
    """Committed, numbered versions of one or more tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def version_dir(self, version: int) -> str:
        return f"{self.root}/v{version:06d}"

    def committed_versions(self) -> list[int]:
        fs, jpath = hadoop_fs(self.spark, self.root)
        if not fs.exists(jpath):
            return []
        versions = []
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if name.startswith("v") and name[1:].isdigit():
                if path_exists(self.spark, f"{self.root}/{name}/{_MARKER}"):
                    versions.append(int(name[1:]))
        return sorted(versions)

    def latest(self) -> int | None:
        versions = self.committed_versions()
        return versions[-1] if versions else None

    def latest_made_from(self, info: dict) -> int | None:
        """The latest version, if its marker says the same as ``info``; a job that finds none runs again."""
        latest = self.latest()
        return latest if latest and info.items() <= self.info(latest).items() else None

    def info(self, version: int) -> dict:
        return _read_marker(self.spark, f"{self.version_dir(version)}/{_MARKER}")

    def read(self, version: int, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.version_dir(version)}/{table}")

    def commit(self, version: int, tables: dict[str, DataFrame], info: dict | None = None) -> None:
        """Write all tables of one version, then publish it with the marker.

        A rerun of an uncommitted version overwrites its partial files.
        """
        base = self.version_dir(version)
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(f"{base}/{name}")
        _write_marker(self.spark, f"{base}/{_MARKER}", info or {})
