import random
import re

import pyarrow as pa

from spokes.llm.licenses import NOTICES, document_licenses, in_order, license_matches

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def plain_scan(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def write(spark, rows, folder):
    spark.createDataFrame(rows, "doc_id long, text string, label int, at int").write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_phrases_equal_a_plain_search(spark, tmp_path):
    rng = random.Random(4)
    # Made up for the test: phrase words in any order, with odd separators and characters.
    words = ["CC", "by", "General", "public", "LICENSE", "all", "rights", "reserved", "é", "x_y", "by"]
    texts = [None, "", "--", "cc", "cc by", "CC-BY cc  by\x00cc\nby", "ccé by", "cc é by", "cc by " * 3000]
    texts += ["".join(rng.choice(words) + rng.choice([" ", "-", "\n", "_", "/"]) for _ in range(rng.randrange(80))) for _ in range(80)]
    found = {r.doc_id: r for r in document_licenses(spark, write(spark, [(k, t, 1, 2) for k, t in enumerate(texts)], tmp_path)).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        r = found[k]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain_scan(text), repr(text)
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and r.score == (1.0 if r.n_base else 0.0)


def test_notices_are_found_when_edited(spark):
    mit = NOTICES[0].text.split()
    edited = mit[:9] + ["gladly"] + mit[9:25] + mit[27:]  # one word added, two left out
    texts = {1: "before " * 7 + " ".join(edited) + " after", 2: " ".join(mit[:12]), 3: " ".join(random.Random(1).sample(mit, len(mit))), 4: " ".join(mit + ["and"] * 30 + mit)}
    found = license_matches(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    spans = {(r.id, r.label, r.first_word, r.last_word) for r in found}
    assert spans == {(1, "mit", 7, 6 + len(edited)), (4, "mit", 0, len(mit) - 1), (4, "mit", len(mit) + 30, 2 * len(mit) + 29)}
    assert all(0.5 < r.share <= 1 for r in found)


def test_a_repeated_part_of_a_notice_is_no_notice(spark):
    texts = [(1, "with or without modification " * 12), (2, NOTICES[2].text + " with or without modification" * 12)]
    found = license_matches(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r.id, r.label, r.share) for r in found} == {(2, "bsd", 1.0)}


def test_parts_out_of_order_are_no_notice(spark):
    bsd = NOTICES[2].text.split()
    parts = [bsd[:8], bsd[6:14], bsd[13:]]
    texts = {
        1: [w for part in parts for w in part * 4],
        2: parts[2] + parts[1] + parts[0],
        3: bsd[:10] + ["gladly"] + bsd[10:],
    }
    found = license_matches(spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], "doc_id long, text string")).collect()
    assert {(r.id, r.label, r.first_word, r.last_word) for r in found} == {(3, "bsd", 0, len(bsd))}


def test_spans_equal_a_plain_comparison():
    rng = random.Random(5)
    spans = [[{"diagonal": d, "places": rng.sample(range(9), rng.randrange(1, 6))} for d in rng.sample(range(12), 4)] for _ in range(60)]

    def longest(hits, at=-1, place=-1):
        return max((1 + longest(hits, a, p) for a, p in hits if a > at and p > place), default=0)

    plain = [longest({(row["diagonal"] + p, p) for row in span for p in row["places"]}) for span in spans]
    assert in_order(pa.array(spans)).to_pylist() == plain


def test_texts_under_one_id_are_searched_apart(spark):
    rows = [(1, "general public x"), (1, "x public license")]
    assert license_matches(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0


def test_repeated_and_missing_ids_and_empty_table(spark, tmp_path):
    rows = [(1, "cc by", None, None), (1, "cc by", None, None), (None, "all rights reserved", 1, 1)]
    found = {r.doc_id: (r.n_words, r.n_base) for r in document_licenses(spark, write(spark, rows, tmp_path / "a")).collect()}
    assert found == {1: (2, 1), None: (3, 1)}
    assert document_licenses(spark, write(spark, [], tmp_path / "b")).count() == 0
