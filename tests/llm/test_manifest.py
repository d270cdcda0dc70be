"""Merkle manifests against a plain recursive version."""

from __future__ import annotations

import hashlib
import uuid
import zlib

import pytest

from spokes.llm import manifest
from spokes.session import work_root

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, node string, digest string, rows int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return sha(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def combine(nodes):
    """The top of a tree, and for each node its siblings on every level and their positions."""
    paths = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, members = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at : at + 16]
            for k in range(len(run)):
                for i in under[at + k]:
                    paths[i].append((run[:k], run[k + 1 :]))
            above.append(sha(*run))
            members.append([i for k in range(len(run)) for i in under[at + k]])
        nodes, under = above, members
    return nodes[0], paths


def plain_version(rows):
    sources = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r))):
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    tops = {name: combine([leaf(*row) for row in sources[name]]) for name in names}
    root, upper = combine([tops[name][0] for name in names])
    out = []
    for name, above in zip(names, upper):
        for row, path in zip(sources[name], tops[name][1]):
            doc_id, _, lang, n_chars, text = row
            if doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0 and text is not None:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            fold = leaf(doc_id, name, lang, n_chars, text)
            for left, right in path + above:
                fold = sha(*left, fold, *right)
            proof = sha(*(digest for left, right in path + above for digest in left + right))
            out.append((doc_id, leaf(*row), tops[name][0], root, proof, fold, fold == root))
    return out


def made_up(sizes):
    """Made-up documents: ``sizes`` gives the number of each source's."""
    rows, n = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            n += 1
            rows.append((n * 7 % 1009, source, "en" if n % 3 else None, n, [None, "", "Ä Text", "lower", "É"][n % 5]))
    return rows


def proofs(spark, rows, partitions=5):
    documents = spark.createDataFrame([(*row, "x", "y", 1) for row in rows], COLUMNS).repartition(partitions)
    changed = manifest.F.when(manifest.F.crc32(manifest.F.col("doc_id").cast("string")) % 5 == 0, manifest.ascii_lower("text"))
    tree = manifest.build(manifest.leaves(documents, changed), f"{work_root(spark)}/manifest-test-{uuid.uuid4().hex}")
    return sorted(map(repr, map(tuple, manifest.prove(tree).collect())))


@pytest.mark.parametrize(
    "sizes",
    [{"a": 1}, {None: 2, "a": 1}, {"a": 16}, {"a": 17}, {"b": 300, None: 33, "": 16, "é": 1, "z": 257}, {f"s{i}": 1 + i % 2 for i in range(40)}],
)
def test_equals_plain_version(spark, sizes):
    rows = made_up(sizes)
    assert proofs(spark, rows) == sorted(map(repr, plain_version(rows)))


def test_null_and_repeated_rows(spark):
    rows = made_up({"a": 20}) + [(None, "a", None, None, None)] * 2 + [(5, "a", "en", 1, "Again")] * 18
    assert proofs(spark, rows) == sorted(map(repr, plain_version(rows)))


def test_no_documents(spark):
    assert proofs(spark, []) == []
