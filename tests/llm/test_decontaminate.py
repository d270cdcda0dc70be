import random

import numpy as np
import pyarrow as pa

from spokes.llm import decontaminate
from spokes.llm.decontaminate import align, drop_leaked_documents, find_leaks


def plain_alignment(passage, item):
    best, above = 0, [0] * (len(passage) + 1)
    for word in item:
        row = [0]
        for j, other in enumerate(passage):
            row.append(max(0, above[j] + (1 if word == other else -0.5), above[j + 1] - 0.5, row[j] - 0.5))
        best, above = max(best, *row), row
    return best


def test_alignment_equals_the_plain_recurrence():
    rng = random.Random(1)
    pairs = [([rng.randrange(2, 8) for _ in range(rng.randrange(40))], [rng.randrange(2, 8) for _ in range(rng.randrange(25))]) for _ in range(300)]
    found = align(*(pa.array([p[k] for p in pairs], pa.list_(pa.int64())) for k in (0, 1))).to_pylist()
    assert [f["earned"] for f in found] == [plain_alignment(*p) for p in pairs]


def test_copies_and_edits_are_found(spark):
    rng = random.Random(2)
    vocabulary = [f"w{k}" for k in range(300)] + ["the", "of", "and"] * 40
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = {k: text(rng.randrange(15, 60)) for k in range(12)}
    # Made up for the test: items in texts, whole, in capitals, and with words changed, added or left out.
    documents, expected = {}, set()
    for k, item in items.items():
        edited = list(item)
        for at in range(4, len(edited), 9):
            edited[at] = "changed"
        edited.insert(7, "added")
        del edited[12]
        documents[10 * k] = text(rng.randrange(400)) + item + text(50)
        documents[10 * k + 1] = text(rng.randrange(400)) + edited + text(50)
        documents[10 * k + 2] = [w.upper() for w in item]
        documents[10 * k + 3] = text(500)
        documents[10 * k + 4] = item[: len(item) // 4] + text(100)
        expected |= {(10 * k + j, k) for j in range(3)}
    rows = [(d, ", ".join(words), "other") for d, words in documents.items()] + [(1000, None, None), (1001, "", None), (0, ", ".join(documents[0]), None)]
    tests = [(k, " ".join(words), 1) for k, words in items.items()] + [(50, None, 1), (51, "the of", 1), (52, "", 1)]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string, item_id string"), spark.createDataFrame(tests, "item_id long, text string, id int")).collect()
    assert {(r.id, r.item_id) for r in found} == expected and len(found) == len(expected)
    exact = {(r.id, r.item_id): r for r in found}
    for k, item in items.items():
        assert exact[10 * k, k].score == 1 and exact[10 * k, k].last_word == len(documents[10 * k]) - 51
        assert 0.5 <= exact[10 * k + 1, k].score < 1


def test_copies_with_every_fourth_to_sixth_word_changed_are_found(spark):
    # Made up for the test: one copy of each item, with changed words from another offset on.
    changes = [(step, offset) for step in (4, 5, 6) for offset in range(step)]
    items = [[f"w{n}x{k}" for k in range(24)] for n in range(len(changes))]
    copies = [["changed" if k % step == offset else word for k, word in enumerate(item)] for item, (step, offset) in zip(items, changes)]
    documents, tests = ([(n, " ".join(words)) for n, words in enumerate(texts)] for texts in (copies, items))
    found = find_leaks(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(tests, "item_id long, text string")).collect()
    assert {(r.id, r.item_id) for r in found} == {(n, n) for n in range(len(changes))} and min(r.score for r in found) > 0.5


def test_an_item_in_every_text_is_found(spark):
    item = " ".join(f"w{k}" for k in range(30))
    found = find_leaks(spark.createDataFrame([(k, item) for k in range(500)], "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert found.count() == 500


def test_empty_tables(spark):
    some, none = [(1, "a b c d e f g h i")], []
    for documents, items in ((some, none), (none, some), (none, none)):
        frames = spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
        assert find_leaks(*frames).count() == 0


def plain_leaks(documents, items):
    """Every item aligned with every text that shares three words in a row with it."""
    words = lambda text: "".join(c if c.isalnum() else " " for c in text.lower()).split()
    grams = lambda w: set(zip(w, w[1:], w[2:]))
    found = set()
    for d, text in documents:
        for k, item in items:
            n = len(words(item))
            if grams(words(item)) & grams(words(text)):
                enough = max(n / 2, min(8, n - 1.5 if n >= 5 else n))
                if plain_alignment(words(text), words(item)) >= enough:
                    found.add((d, k))
    return found


def test_equals_aligning_every_item_with_every_text(spark):
    rng = random.Random(9)
    # Made-up questions and texts of everyday words; items of all lengths stand in texts with a word changed.
    common = "what is the capital city of northern france and how many people live in one of the old towns by the sea".split()
    items = [(k, " ".join(rng.choices(common, k=n))) for k, n in enumerate([3, 4, 5, 5, 6, 7, 8, 8, 9, 12, 20, 40])] + [(90, "what is the capital city of northern france")]
    documents = [(n, " ".join(rng.choices(common, k=rng.randrange(60)))) for n in range(60)]
    for n, (_, item) in enumerate(items):
        edited = item.split()
        edited[n % len(edited)] = "changed"
        documents.append((100 + n, f"once upon a time {' '.join(edited)} as they say"))
    frames = spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.id, r.item_id) for r in find_leaks(*frames).collect()}
    assert found == plain_leaks(documents, items) and (112, 90) in found


def test_leaked_rows_without_an_id_go_alone(spark, tmp_path):
    item = " ".join(f"w{k}" for k in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"so {item}", "a"), (None, "clean text of its own", "b"), (7, item, "c"), (7, "another text", "d"), (8, None, "e"), (9, "", "f")]
    left = drop_leaked_documents(spark, spark.createDataFrame(rows, "doc_id long, text string, key string"), str(tmp_path))
    assert left.columns == ["doc_id", "text", "key"] and {r.key for r in left.collect()} == set("bdef")


def test_chunks_of_pairs_do_not_change_the_leaks(monkeypatch):
    rng = random.Random(4)
    # Made up for the test: everyday words, so that most passages share seeds with most items.
    text = lambda n: " ".join(rng.choices(["one", "of", "the", "old", "towns"], k=n))
    items = [text(n) for n in (3, 8, 30, 90)] + [text(12) for _ in range(30)]
    parts = next(decontaminate.scan(pa.array(items), decontaminate.ALNUM_WORDS))
    block = decontaminate._Items(np.arange(len(items)), decontaminate.word_hashes(parts), parts.bounds, 0.7 * parts.n_words)
    batch = pa.RecordBatch.from_pydict({"id": [1, 2, 3, 4], "text": [text(700), None, f"{text(300)} {items[3]}", items[2]]})
    leaks = lambda: sorted((*row.values(),) for found in decontaminate._leaks(iter([batch]), block) for row in found.to_pylist())
    whole = leaks()
    monkeypatch.setattr(decontaminate, "CHUNK_WORDS", 1000)
    monkeypatch.setattr(decontaminate, "CELLS", 500)
    assert leaks() == whole and {(1, 0), (3, 3), (4, 2)} <= {row[:2] for row in whole}
