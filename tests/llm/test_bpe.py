import hashlib
import os
import random

import pytest
import tiktoken

from spokes.llm.bpe import RANKS_FILE, SPLIT_PATTERN, BytePairCodec, _ranks, document_tokens, merge as merge_all



def merge(word, ranks):
    ids, ends = merge_all([word], ranks)
    assert ends.tolist() == [len(ids)]
    return ids.tolist()


PATH = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


@pytest.fixture(scope="module")
def library():
    with open(PATH, "rb") as file:
        return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=_ranks(file.read()), special_tokens={})


def odd_texts():
    rng = random.Random(8)
    some = ["the", " The", "ing", "É", "ß", "²", "٣", "\x00", "\x1c", "\x1f", "\x85", "​", "᠎", "　", "\n", "\r\n", "  ", "'s", "'LL", "_", "<|endoftext|>", "漢字", "👩‍👩‍👧", "é", "a" * 9, "##"]
    return [None, "", " ", *["".join(rng.choices(some, k=rng.randrange(60))) for _ in range(300)]]


def test_equals_the_library_and_decodes_to_the_text(spark, library):
    codec, texts = BytePairCodec(PATH), odd_texts()
    frame = spark.createDataFrame([(k, t, "mine") for k, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    frame = frame.withColumn("ids", codec.encode("text")).withColumn("back", codec.decode("ids"))
    for r in frame.collect():
        assert r.ids == library.encode_ordinary(texts[r.doc_id] or ""), repr(texts[r.doc_id])
        assert bytes(r.back).decode() == (texts[r.doc_id] or "")


def test_very_long_pre_tokens(library):
    rng = random.Random(9)
    ranks = _ranks(open(PATH, "rb").read())
    for word in ("a" * 50_000, "ab" * 20_001, "".join(rng.choices("etaoin", k=60_000))):
        assert merge(word.encode(), ranks) == library.encode_ordinary(word)


def test_ranks_that_are_out_of_order():
    # Made up for the test: a longer token that ranks before the pairs that lead to it.
    ranks = {bytes([b]): 300 + b for b in range(256)} | {b"ab": 9, b"abc": 1, b"cd": 5, b"aa": 3}
    assert merge(b"abcd", ranks) == [9, 5]
    assert merge(b"abcabd", ranks) == [1, 9, 300 + ord("d")]
    assert merge(b"aaab", ranks) == [3, 9]


def test_digests_and_empty_table(spark, tmp_path, library):
    schema = "doc_id long, text string, ids int"
    spark.createDataFrame([(1, "Some text, twice.", 0), (1, "Some text, twice.", 0), (2, None, None)], schema).write.parquet(f"{tmp_path}/a/documents.parquet")
    found = document_tokens(spark, f"{tmp_path}/a").collect()
    hexed = lambda text: hashlib.sha256(text.encode()).hexdigest()
    ids = library.encode_ordinary("Some text, twice.")
    one, none = (1, len(ids), hexed(" ".join(map(str, ids))), hexed("Some text, twice.")), (2, 0, hexed(""), hexed(""))
    assert sorted(map(tuple, found)) == [one, one, none]
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/b/documents.parquet")
    assert document_tokens(spark, f"{tmp_path}/b").count() == 0
