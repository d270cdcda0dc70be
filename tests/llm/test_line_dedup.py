import random
import re

import pytest

from spokes.llm.line_dedup import _doubled, _numbered, drop_repeated_runs


def plain_dedup(rows, min_lines, long_line):
    """One text after the other, in order of id."""
    blocks, singles, texts = set(), set(), {}
    for doc, text in sorted(rows):
        units = re.split(r"\n(?=[^\S\n]*\S)", text or "")
        lines = [(k, u.strip()) for k, u in enumerate(units) if u.strip()]
        gone = set()
        for i, (k, line) in enumerate(lines):
            if line in singles and len(line) >= long_line:
                gone.add(k)
            singles.add(line)
            block = tuple(x for _, x in lines[i : i + min_lines])
            if len(block) == min_lines:
                if block in blocks:
                    gone |= set(range(k, k + min_lines))
                blocks.add(block)
        texts[doc] = "\n".join(u for k, u in enumerate(units) if k not in gone) if gone else text
    return texts


@pytest.mark.parametrize("min_lines", [1, 2, 3, 5])
def test_equals_a_plain_pass(spark, min_lines):
    rng = random.Random(min_lines)
    # Made up for the test: texts of few different lines, with blank lines and odd white space.
    some = ["a", "b", " b", "É", "c c", "d\t", "x" * 20, "y" * 19]
    texts = [None, "", "\n \n", "a", "\n\na\n\n", "a\n" * 9000]
    texts += ["\n".join(rng.choice(some) + "\n" * (rng.random() < 0.2) for _ in range(rng.randrange(12))) for _ in range(120)]
    rows = [(7 * k % 1001, t) for k, t in enumerate(texts)]
    frame = spark.createDataFrame([(d, t, "old", k) for k, (d, t) in enumerate(rows)], "doc_id long, text string, removed_runs string, id int")
    found = drop_repeated_runs(frame, min_lines=min_lines, long_line=20, min_words=10**6)
    assert found.columns == ["doc_id", "text", "id", "removed_runs"]
    assert {r.doc_id: r.text for r in found.collect()} == plain_dedup(rows, min_lines, 20)


def plain_runs(rows, min_lines, min_words):
    """Lines in the longest repeat from each line on, if it has enough lines or words; every earlier place is tried."""
    lines = [(doc, k, line) for doc, text in sorted(rows) for k, line in enumerate(text.split("\n"))]
    gone = set()
    for i in range(len(lines)):
        longest = 0
        for j in range(i):
            n = 0
            while i + n < len(lines) and lines[i + n][0] == lines[i][0] and lines[j + n][0] == lines[j][0] and lines[i + n][2] == lines[j + n][2]:
                n += 1
            longest = max(longest, n)
        if longest >= min_lines or sum(len(line.split()) for _, _, line in lines[i : i + longest]) >= min_words:
            gone |= {line[:2] for line in lines[i : i + longest]}
    return gone


@pytest.mark.parametrize("min_lines", [3, 6])
def test_repeats_are_judged_by_all_their_words(spark, min_lines):
    rng = random.Random(min_lines)
    # Made up for the test: lines of one to nine words.
    some = [" ".join(rng.choice("abc") for _ in range(n)) for n in (1, 1, 2, 2, 3, 3, 4, 5, 6, 7, 8, 9)]
    rows = [(k, "\n".join(rng.choices(some, k=rng.randrange(1, 9)))) for k in range(90)]
    found = drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string"), min_lines=min_lines).collect()
    gone = {(r.doc_id, k) for r in found for run in r.removed_runs or [] for k in range(run[0], run[1] + 1)}
    assert gone == plain_runs(rows, min_lines, 8) and len(gone) > 50


def test_ranks_are_places_in_the_suffix_array(spark):
    rng = random.Random(8)
    texts = [[rng.randrange(4) for _ in range(12)] for _ in range(20)]
    rows = [(i, 0, k, x, 0, 1, 1) for i, text in enumerate(texts) for k, x in enumerate(text)]
    lines = spark.createDataFrame(rows, "id long, text_hash long, line int, key long, key2 int, size int, n_words int")
    found = {(r.id, r.line): r for r in _doubled(_doubled(_numbered(lines), 1), 2).collect()}
    for length in (1, 2, 4):
        prefixes = {(i, k): texts[i][k : k + length] for i, k in found if k + length <= 12}
        repeated = sorted(p for p in prefixes.values() if list(prefixes.values()).count(p) > 1)
        for place, prefix in prefixes.items():
            assert found[place][f"rank{length}"] == (repeated.index(prefix) if prefix in repeated else None)


def test_removed_runs_are_maximal(spark):
    run = "one\ntwo\nthree\nfour"
    found = drop_repeated_runs(spark.createDataFrame([(1, f"x\n{run}"), (2, f"{run}\ny\n{run}\nz"), (None, run)], "doc_id long, text string"))
    runs = {r.doc_id: (r.text, r.removed_runs and [tuple(x) for x in r.removed_runs]) for r in found.collect()}
    assert runs == {None: (run, None), 1: ("x", [(1, 4)]), 2: ("y\nz", [(0, 3), (5, 8)])}


def test_repeated_rows_and_empty_table(spark):
    found = drop_repeated_runs(spark.createDataFrame([(1, "a\nb\nc"), (1, "a\nb\nc")], "doc_id long, text string")).collect()
    assert [r.text for r in found] == ["a\nb\nc"] * 2
    assert drop_repeated_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
