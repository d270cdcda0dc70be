import os
import random

import tiktoken

from corpus_pipeline import STAGES, run
from spokes.llm.bpe import RANKS_FILE, SPLIT_PATTERN, _ranks


def test_each_stage_takes_out_what_it_should(spark, tmp_path):
    rng = random.Random(21)
    syllables = [a + b for a in "bcdfglmnprst" for b in ("a", "en", "i", "or", "ut")]
    # Made up for the test: prose-like lines, and documents that one stage each must catch.
    prose = lambda lines: "\n".join(" ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(15)) for _ in range(lines))
    clean = {k: prose(12) for k in range(20)}
    item, notice = prose(2), prose(4)
    others = {
        100: "spam " * 400, 101: "", 102: None,  # quality rules
        103: clean[5],  # every line of it stands in an earlier document
        104: clean[3].replace("\n", " ").upper(),  # the same shingles in other lines and letters
        105: prose(5) + "\n" + item + "\n" + prose(5),  # benchmark item
        106: notice + "\n" + prose(12), 107: prose(12) + "\n" + notice,  # a repeated run: only its copy goes
    }
    rows = [(k, t, "en", "own", 0) for k, t in (clean | others).items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    documents = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for _, stage in STAGES[:-1]:
        kept = stage(spark, documents, str(tmp_path))
        assert kept.columns == documents.columns
        documents = kept.checkpoint()
        left.append({r.doc_id for r in documents.collect()})
    everything = set(clean) | set(others)
    assert [before - after for before, after in zip([everything, *left], left)] == [{100, 101, 102}, {103}, {104}, {105}]
    texts = {r.doc_id: r.text for r in documents.collect()}
    assert all(texts[k] == clean[k] for k in clean)
    assert texts[106] == others[106] and texts[107] == others[107].removesuffix("\n" + notice)

    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=_ranks(file.read()), special_tokens={})
    assert {r.doc_id: r.ids for r in run(spark, str(tmp_path)).collect()} == {k: library.encode_ordinary(t) for k, t in texts.items()}


def test_stages_take_odd_rows_and_empty_tables(spark, tmp_path):
    spark.createDataFrame([(1, "one two three four five six seven eight nine")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    good = " ".join(f"word{k} lies{k * k}" for k in range(40))
    # Made-up rows: no id, no text, a repeated row, a column whose name an operator uses too.
    rows = [(None, good, 1), (None, None, 2), (1, good + " end", 3), (2, "", 4), (3, good[::-1], 5), (3, good[::-1], 5)]
    for some in (rows, []):
        documents = spark.createDataFrame(some, "doc_id long, text string, fingerprint int")
        for _, stage in STAGES[:-1]:
            documents = stage(spark, documents, str(tmp_path)).checkpoint()
            assert documents.columns == ["doc_id", "text", "fingerprint"]
        encoded = STAGES[-1][1](spark, documents, str(tmp_path))
        assert encoded.columns == ["doc_id", "fingerprint", "ids"] and encoded.filter("ids is null").isEmpty()
