"""Fill-in-the-middle texts against a plain version on whole strings."""

from __future__ import annotations

import hashlib
import re

import pytest

from spokes.llm import fill_middle


def plain_version(doc_id, text):
    """The same rule on one whole string: (n, form, prefix_chars, middle_chars, output)."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = h1 % (n + 1), h2 % (n + 1)
    a, b = min(a, b), max(a, b)
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


# Made-up texts: none, empty, one unit, marks inside, half a mark, other scripts, line ends, and a very long one.
TEXTS = [None, "", "a", "!", "say <P> here", "<P", ">", "<<S", "Größe 42\n\nß über, 漢字 😀 x", "two  words ", "ab " * 40_000, "é" * 9000]
ROWS = [(i, TEXTS[i % len(TEXTS)]) for i in range(240)] + [(None, "no id"), (None, None), (7, "other text"), (8, "twice"), (8, "twice")]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def documents(spark):
    # The last three columns have the names of the operator's own.
    return spark.createDataFrame([(*row, "x", 1, "y") for row in ROWS], "doc_id long, text string, form string, position int, piece string")


def test_digests_equal_whole_strings(documents):
    got = fill_middle.digests(fill_middle.output_pieces(documents.repartition(3))).collect()
    want = []
    for doc_id, text in ROWS:
        *facts, output = plain_version(doc_id, text)
        want.append((doc_id, *facts, sha(output), sha(text or "")))
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert {row.form for row in got} == {"plain", "psm", "spm"}


def test_texts_from_pieces(documents):
    got = {(row.id, row.output) for row in fill_middle.output_texts(fill_middle.output_pieces(documents)).collect()}
    assert got == {(doc_id, plain_version(doc_id, text)[-1]) for doc_id, text in ROWS}


def test_pieces_are_bounded(documents):
    pieces = fill_middle.output_pieces(documents)
    assert pieces.filter("length(piece) > 20000").isEmpty()
    assert pieces.filter("id = 10").count() > 10


def test_no_documents(documents):
    assert fill_middle.digests(fill_middle.output_pieces(documents.limit(0))).collect() == []


def test_one_shuffle_for_output_and_restoration(documents):
    plan = fill_middle.digests(fill_middle.output_pieces(documents))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
