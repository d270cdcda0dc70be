import random
import re

from spokes.llm.unit_dedup import document_repeated_units, drop_repeated_units, repeated_units

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LINE = re.compile(r"[^\n]*(?:\n|\Z)")
UNIT = re.compile(r"(?:[^\n.!?]|[.!?](?![ \t\n\v\f\r]|\Z))*(?:\n|[.!?]|\Z)")


def plain_units(rows, min_words):
    """Spans that repeat an earlier line or sentence, one text after the other in order of id."""
    seen, found = {}, set()
    for doc, text in sorted(rows):
        pieces = {}
        for pattern in (LINE, UNIT):
            for m in pattern.finditer(text or ""):
                words = tuple(WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), m[0])))
                # The sentence replaces a line with the same words.
                pieces = {k: v for k, v in pieces.items() if v != words or not k[0] <= m.start() < k[1]} if pattern is UNIT and words else pieces
                if len(words) >= min_words:
                    pieces[m.span()] = words
        for span, words in sorted(pieces.items()):
            if words in seen:
                found.add((doc, *span, len(words), *seen[words]))
            seen.setdefault(words, (doc, span[0]))
    return found


def test_equals_a_plain_pass(spark):
    rng = random.Random(12)
    # Made up for the test: few words, odd separators, sentences within lines, and very long texts.
    some = ["One", "one", "É", "x-y", "a.b", "3.5", "\x00"]
    ends = [". ", ".\n", "\n", "! ", " ?! ", "\n\n", ".", ".\t"]
    texts = [None, "", "\n", ".", "one two. " * 9000]
    texts += ["".join(" ".join(rng.choices(some, k=rng.randrange(4))) + rng.choice(ends) for _ in range(rng.randrange(15))) for _ in range(150)]
    rows = [(11 * k % 1009, t) for k, t in enumerate(texts)]
    frame = spark.createDataFrame([(d, t, 5) for d, t in rows], "doc_id long, text string, start int")
    expected = plain_units(rows, 2)
    found = repeated_units(frame, min_words=2).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 100
    left = {r.doc_id: r.text for r in drop_repeated_units(frame, min_words=2).collect()}
    for doc, text in rows:
        gone = {at for span in expected if span[0] == doc for at in range(*span[1:3])}
        assert left[doc] == (text and "".join(c for at, c in enumerate(text) if at not in gone))


def test_copied_passages_are_found_and_others_left(spark):
    passage = "This passage of more than eight words stands in two texts. So does this sentence with its own nine words."
    texts = [(1, f"Before it. {passage}"), (2, f"Another start {passage[59:]} And an end."), (3, "Read more.\nRead more."), (None, None), (1, f"Before it. {passage}")]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    assert [(r.id, r.kept_id) for r in repeated_units(frame).collect()] == []
    frame = spark.createDataFrame([*texts, (4, f"See: no.\n{passage}\nEnd.")], "doc_id long, text string")
    assert {(r.id, r.kept_id) for r in repeated_units(frame).collect()} == {(4, 1)}
    assert {r.text for r in drop_repeated_units(frame).filter("doc_id = 4").collect()} == {"See: no.\n\nEnd."}


def test_a_repeated_line_of_short_sentences_goes(spark):
    line = "It rained. We stayed in. Nobody came. We read."
    frame = spark.createDataFrame([(1, f"One.\n{line}\nTwo."), (2, f"Three.\n{line}\nFour.")], "doc_id long, text string")
    assert [tuple(r) for r in repeated_units(frame).collect()] == [(2, 7, 8 + len(line), 9, 1, 5)]
    assert {r.doc_id: r.text for r in drop_repeated_units(frame).collect()} == {1: f"One.\n{line}\nTwo.", 2: "Three.\nFour."}


def test_documents_come_without_repeated_units(spark, tmp_path):
    line = "It rained all day. We stayed in the house and read one book each."
    rows = [(1, line), (2, f"É.\n{line}\nFour."), (3, None), (4, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.text, r.removed_units and [tuple(u) for u in r.removed_units]) for r in document_repeated_units(spark, str(tmp_path)).collect()}
    assert found == {1: (line, None), 2: ("É.\nFour.", [(3, 4 + len(line), 14, 1, 0)]), 3: (None, None), 4: ("", None)}


def test_texts_that_share_an_id_are_cut_each_for_itself(spark):
    line = "this line of nine words stands in both texts"
    frame = spark.createDataFrame([(1, f"{line}\na"), (1, f"b\n{line}\nc")], "doc_id long, text string")
    left = {r.text for r in drop_repeated_units(frame).collect()}
    assert left in ({f"{line}\na", "b\nc"}, {"a", f"b\n{line}\nc"})


def test_empty_table(spark):
    assert repeated_units(spark.createDataFrame([], "doc_id long, text string")).count() == 0
