"""Schema-checked reads and versioned snapshots."""

from __future__ import annotations

import os
import tempfile

import pytest

from spokes.sources import SchemaMismatch, read_table
from spokes.sources.snapshots import SnapshotStore


def test_declared_schema_is_enforced(spark):
    folder = tempfile.mkdtemp(prefix="drift-", dir=os.environ.get("TMPDIR", "/tmp"))
    # A made-up subjects file whose seat count drifted to a string.
    spark.createDataFrame(
        [("EL1", "Made-up subject", "ten", 3)], "subject_id string, subject_name string, max_seats string, remaining_seats int"
    ).write.parquet(f"{folder}/subjects.parquet")
    with pytest.raises(SchemaMismatch, match="max_seats"):
        read_table(spark, folder, "subjects")


def test_missing_column_is_rejected(spark):
    folder = tempfile.mkdtemp(prefix="drift-", dir=os.environ.get("TMPDIR", "/tmp"))
    spark.createDataFrame([("EL1", 3)], "subject_id string, remaining_seats int").write.parquet(
        f"{folder}/subjects.parquet"
    )
    with pytest.raises(SchemaMismatch, match="missing column"):
        read_table(spark, folder, "subjects")


def test_reads_project_to_declared_columns(spark, sf_dir):
    df = read_table(spark, sf_dir, "subjects")
    assert df.columns == ["subject_id", "subject_name", "max_seats", "remaining_seats"]


def test_snapshots_publish_only_committed_versions(spark):
    root = tempfile.mkdtemp(prefix="store-", dir=os.environ.get("TMPDIR", "/tmp"))
    store = SnapshotStore(spark, root)
    assert store.latest() is None
    df = spark.range(3)
    # A version whose files exist but whose marker was never written stays invisible.
    df.write.parquet(f"{store.version_dir(1)}/t")
    assert store.latest() is None
    store.commit(1, {"t": df, "u": df}, {"note": "first"})
    assert store.latest() == 1 and store.info(1) == {"note": "first"}
    assert store.read(1, "u").count() == 3


def test_sql_views_and_functions(spark, sf_dir):
    from pyspark.sql import functions as F

    from spokes.functions.dates import us_date, us_week_of_year
    from spokes.plans import orders
    from spokes.sources.catalog import register_functions, register_tables

    register_tables(spark, sf_dir, ["order_headers", "addresses"])
    register_functions(spark)
    by_sql = spark.sql(
        "SELECT sales_order_id, us_date(order_date) AS us, us_week_of_year(to_date(order_date)) AS wk "
        "FROM order_headers"
    )
    by_api = read_table(spark, sf_dir, "order_headers").select(
        "sales_order_id", us_date("order_date").alias("us"), us_week_of_year(F.to_date("order_date")).alias("wk")
    )
    assert sorted(by_sql.collect()) == sorted(by_api.collect())
    top = spark.sql(
        "SELECT a.country_name, CAST(sum(h.total_due) AS DECIMAL(38,4)) AS sales FROM order_headers h "
        "JOIN addresses a ON a.address_id = h.ship_to_address_id GROUP BY a.country_name"
    )
    assert sorted(top.collect()) == sorted(orders.sales_by_country(spark, sf_dir).collect())


def test_one_bad_file_among_many_is_found(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    folder = tmp_path / "subjects.parquet"
    folder.mkdir()
    good = pa.table({"subject_id": ["E1"], "subject_name": ["Made up"], "max_seats": pa.array([3], pa.int32()), "remaining_seats": pa.array([1], pa.int32())})
    for k in range(300):
        pq.write_table(good, folder / f"part-{k}.parquet")
    assert read_table(spark, str(tmp_path), "subjects").count() == 300
    pq.write_table(good.set_column(2, "max_seats", pa.array([3], pa.int64())), folder / "part-later.parquet")
    with pytest.raises(SchemaMismatch, match="max_seats is bigint"):
        read_table(spark, str(tmp_path), "subjects")
    for k in range(200):  # and where the bad one is among many new files
        pq.write_table(good, folder / f"more-{k}.parquet")
    with pytest.raises(SchemaMismatch, match="max_seats is bigint"):
        read_table(spark, str(tmp_path), "subjects")
