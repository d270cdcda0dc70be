import random
import re
import string

import pytest

from spokes.llm.quality import text_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    """The counted measures, one text at a time."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    repeated = sum(line in lines[:i] for i, line in enumerate(lines))
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(covered), failed)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    some = ["a", "É b", "<|", "x#y", "\x00z", "ça"]
    # Made up for the test: random words, blank and repeated lines, and odd white space.
    made = ["".join(rng.choice(some) + rng.choice([" ", "\n", "\t", "\r\n", "\n\n", "\x0b"]) for _ in range(rng.randrange(60))) for _ in range(60)]
    syllables = [a + b for a in "bcdfglmnprst" for b in ("a", "en", "i", "or", "ut")]
    prose = " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(40_000))
    noise = "".join(rng.choice(string.ascii_letters + string.digits + "+/") + " " * (rng.random() < 0.1) for _ in range(9000))
    return [None, "", " \n", "one", *made, prose, "spam " * 5000, noise, prose[:100_000] + " spam" * 40_000, "one", None]


def test_measures_equal_a_plain_count(spark, texts):
    rows = [(k, t, "mine") for k, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_words string").withColumn("q", text_quality("text"))
    found = {r.doc_id: r.q for r in frame.collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        if text is None or len(text) < 10_000:
            assert tuple(found[k][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) == plain_measures(text), repr(text)
        assert not (found[k].base_failed and found[k].kept)


def test_verdicts(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select("doc_id", text_quality("text")["kept"].alias("kept"))
    kept = {r.doc_id: r.kept for r in frame.collect()}
    prose = next(k for k, t in enumerate(texts) if t and len(t) > 100_000)
    assert kept[prose]
    assert not kept[prose + 1]  # one word over and over
    assert not kept[prose + 2]  # random characters
    assert not kept[prose + 3]  # ordinary at the start, then one word over and over
    assert not kept[0]


def test_empty_table(spark):
    assert spark.createDataFrame([], "text string").select(text_quality("text")).count() == 0
