import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from spokes.llm.components import connected_components
from spokes.llm.simhash import covering_masks, simhash, simhash_groups, simhash_links

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_simhash(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lower)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    # Made up for the test: texts, edited copies, repeats, odd white space, empty and null texts.
    words = ["Alpha", "beta", "ÉTÉ", "été", "x", "1,2", "gamma\x00"]
    texts = [None, "", "\t", "One", "one", "two words"]
    for _ in range(60):
        base = rng.choices(words, k=rng.randrange(1, 200))
        texts += [rng.choice([" ", "\n", "\r\n  "]).join(base)]
        for _ in range(rng.randrange(3)):
            base[rng.randrange(len(base))] = rng.choice(words)
            texts.append(" ".join(base))
    rows = [(100 - k, t, 1) for k, t in enumerate(texts)]
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash_groups(spark.createDataFrame(rows, "doc_id long, text string, node int")).collect()}
    prints = {i: plain_simhash(t) for i, t, _ in rows}
    assert {i: p for i, (p, _) in found.items()} == prints
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {i: c for i, (_, c) in found.items()} == plain_components(list(prints), links)
    assert len(links) > 30


def test_shingle_hash_is_that_of_spark(spark):
    row = spark.createDataFrame([("a bc d é",)], "text string").select(simhash("text").alias("ours"), F.xxhash64("text").alias("theirs")).first()
    assert row.ours == row.theirs


def test_masks_cover_every_pair_within_the_radius():
    rng = random.Random(1)
    masks = covering_masks(4)
    assert len(masks) == 31 and min(m.bit_count() for m in masks) >= 32
    for _ in range(3000):
        differ = sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 5)))
        assert any(not differ & m for m in masks)


@pytest.mark.parametrize("large_bucket", [3, 1 << 16])
def test_crowded_buckets_lose_no_link(spark, large_bucket):
    rng = random.Random(2)
    prints = {0}
    while len(prints) < 400:  # many fingerprints close to one another
        prints.add(rng.choice(sorted(prints)) ^ sum(1 << b for b in rng.sample(range(64), rng.choice([2, 4, 5, 9]))))
    rows = [(k, p - 2**64 if p >> 63 else p) for k, p in enumerate(sorted(prints))]
    batches = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(batches, "50")
    links = simhash_links(spark.createDataFrame(rows, "node long, fingerprint long"), large_bucket=large_bucket)
    found = {r.node: r.component for r in connected_components(links).collect()}
    spark.conf.unset(batches)
    values = np.array([p for _, p in rows]).view(np.uint64)
    linked = [(a, int(b)) for a in range(len(rows)) for b in np.flatnonzero(np.bitwise_count(values ^ values[a]) <= 4) if a < b]
    assert {k: found.get(k, k) for k, _ in rows} == plain_components([k for k, _ in rows], linked)


def test_components(spark):
    chain = [(k, k + 1) for k in range(0, 300)] + [(500, 900), (900, 500), (700, 900), (7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(301)} | {500: 500, 700: 500, 900: 500}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_empty_table(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
