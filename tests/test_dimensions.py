"""Dimension loads: resuming after a stop, reloading an extract, and key rules."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from spokes.operators import scd
from spokes.plans import dimensions
from spokes.sources import read_table

KEY, NAMES, TRACKED = "business_entity_id", ["first_name", "last_name"], "email_promotion"


@pytest.fixture()
def fresh_work(spark):
    """Run a test's jobs in their own work folder, then restore the session's."""
    before = spark.conf.get("spokes.work.subdir", None)
    spark.conf.set("spokes.work.subdir", f"{before or 'work'}/t-{uuid.uuid4().hex[:8]}")
    yield
    spark.conf.set("spokes.work.subdir", before)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize(
    "job", [dimensions.person_scd0_load, dimensions.person_scd2_load, dimensions.person_scd4_load,
            dimensions.person_scd6_load],
    ids=lambda f: f.__name__,
)
def test_extracts_that_arrive_later_equal_one_run(spark, odd_dir, fresh_work, tmp_path, job):
    extracts = read_table(spark, odd_dir, "person_extracts")
    for some in ("extract_id <= 3", "extract_id > 3"):
        extracts.filter(some).write.mode("append").parquet(f"{tmp_path}/person_extracts.parquet")
        in_steps = rows(job(spark, str(tmp_path)))
    assert in_steps == rows(job(spark, odd_dir))


def _extract(spark, data_dir, extract_id):
    ex = read_table(spark, data_dir, "person_extracts").filter(F.col("extract_id") == extract_id)
    return ex, ex.agg(F.min("extracted_at")).first()[0]


def test_reloading_an_extract_changes_nothing(spark, odd_dir, fresh_work):
    dim2 = dimensions.person_scd2_load(spark, odd_dir)
    dim6 = dimensions.person_scd6_load(spark, odd_dir)
    dim1 = dimensions.person_scd1_load(spark, odd_dir)
    dim3 = dimensions.person_scd3_load(spark, odd_dir)
    last, as_of = _extract(spark, odd_dir, 7)
    assert rows(scd.scd2_load(dim2, last, as_of, KEY, NAMES, TRACKED, "person_sk")) == rows(dim2)
    assert rows(
        scd.scd6_load(dim6, last, as_of, KEY, NAMES, TRACKED, "current_email_promotion",
                      "previous_email_promotion", "person_sk")
    ) == rows(dim6)
    assert rows(scd.scd1_load(dim1, last, KEY, NAMES, TRACKED)) == rows(dim1)
    assert rows(
        scd.scd3_load(dim3, last, KEY, NAMES, TRACKED, "current_email_promotion", "previous_email_promotion")
    ) == rows(dim3)


def test_type2_rules(spark, odd_dir, fresh_work):
    dim = dimensions.person_scd2_load(spark, odd_dir).toPandas()
    assert dim.person_sk.is_unique
    assert (dim.groupby(KEY).is_current.sum() == 1).all()
    for _, versions in dim.sort_values("start_date").groupby(KEY):
        ends = versions.end_date.iloc[:-1].tolist()
        starts = versions.start_date.iloc[1:].tolist()
        assert ends == starts


def test_calendar_rerun_adds_nothing(spark, sf_dir, fresh_work):
    first = dimensions.date_dimension(spark, sf_dir).count()
    assert first % 365 in (0, 1, 2, 3, 4) and first >= 365
    assert dimensions.date_dimension(spark, sf_dir).count() == first


def test_surrogate_keys_are_dense_and_ordered(spark):
    from spokes.operators.keys import assign_surrogate_keys

    df = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("k"))
    out = assign_surrogate_keys(df, "sk", ["k"], 100).toPandas().sort_values("k")
    assert out.sk.tolist() == list(range(101, 5101))


@pytest.mark.parametrize("job", [dimensions.person_scd0_load, dimensions.person_scd1_load, dimensions.person_scd2_load, dimensions.person_scd3_load], ids=lambda f: f.__name__)
def test_late_extract_is_put_in_its_place(spark, odd_dir, fresh_work, tmp_path, job):
    extracts = read_table(spark, odd_dir, "person_extracts")
    for some in ("extract_id in (1, 2, 4)", "extract_id = 3", "extract_id > 4"):
        extracts.filter(some).write.mode("append").parquet(f"{tmp_path}/person_extracts.parquet")
        in_steps = rows(job(spark, str(tmp_path)))
    assert in_steps == rows(job(spark, odd_dir))


def test_late_extract_without_the_later_ones_is_refused(spark, odd_dir, fresh_work, tmp_path):
    extracts = read_table(spark, odd_dir, "person_extracts")
    path = f"{tmp_path}/person_extracts.parquet"
    extracts.filter("extract_id in (1, 3)").write.parquet(path)
    dimensions.person_scd1_load(spark, str(tmp_path))
    extracts.filter("extract_id in (1, 2)").write.mode("overwrite").parquet(path)
    with pytest.raises(dimensions.LateExtract):
        dimensions.person_scd1_load(spark, str(tmp_path))
