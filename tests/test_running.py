"""Running values over several ranges against plain loops, and the reports built on them with other parameters."""

from __future__ import annotations

import random

import pytest

from spokes.operators.running import running


@pytest.fixture
def many_ranges(spark):
    """Small tables keep all their ranges, so that values are carried across them."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("before", [False, True])
@pytest.mark.parametrize("keys", [[], ["k"], ["k", "j"]])
def test_equals_a_loop(many_ranges, keys, before):
    rng = random.Random(len(keys))
    # Made-up rows: one key holds most of them, some keys and values are null.
    rows = [(rng.choice(["hot", "hot", "hot", "hot", "b", None]), rng.choice([1, None]), n, rng.choice([None, 1, 5, -3])) for n in rng.sample(range(3000), 900)]
    frame = many_ranges.createDataFrame(rows, "k string, j int, n int, v int")
    got = running(frame, keys, ["n"], sums={"total": "v"}, latest={"last": "v"}, before=before)
    want, state = [], {}
    for k, j, n, v in sorted(rows, key=lambda r: r[2]):
        key = (k, j)[: len(keys)]
        old = state.get(key, (0, None))
        new = (old[0] + (v or 0), old[1] if v is None else v)
        state[key] = new
        want.append((k, j, n, v, *(old if before else new)))
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))
