"""Small Hadoop FileSystem helpers (work on any file system Spark can reach)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem of ``path`` and the path as a Hadoop Path."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return fs.exists(jpath)


def data_files(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """All data files at or below a path, each with a text that changes when the file does."""
    fs, jpath = hadoop_fs(spark, path)
    found, listing = [], fs.listFiles(jpath, True)
    while listing.hasNext():
        status = listing.next()
        if not status.getPath().getName().startswith(("_", ".")):
            name = status.getPath().toString()
            found.append((name, f"{name}|{status.getLen()}|{status.getModificationTime()}"))
    return found


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def stamp(spark: SparkSession, path: str) -> str:
    """Location, total size and modification time of a file or folder."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return path
    summary = fs.getContentSummary(jpath)
    return f"{path}|{summary.getLength()}|{fs.getFileStatus(jpath).getModificationTime()}"
