import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from spokes.llm.token_files import TOKENIZER_FILE, TokenFile, document_token_files, library_ids, pack, read_documents, unpack, write_token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.mark.parametrize("bits", [1, 7, 8, 16, 17, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001, dtype=np.uint64).astype(np.uint32)
    data = pack(ids, bits)
    assert len(data) == -(-1001 * bits // 8) and (unpack(data, 1001, bits) == ids).all()
    assert pack(ids[:0], bits) == b""


def test_too_large_id_is_an_error():
    with pytest.raises(ValueError):
        pack(np.array([8], np.uint32), 3)


def test_files_hold_all_ids_in_order(spark, tmp_path):
    rng = random.Random(6)
    lists = [(k, [rng.randrange(50_257) for _ in range(n)]) for k, n in enumerate([0, 3, 65_536, 1, 200_000, 0, 0, 70_000, 5])] + [(9, None)]
    frame = spark.createDataFrame(rng.sample(lists, len(lists)), "doc_id long, ids array<int>").repartitionByRange(3, "doc_id").sortWithinPartitions("doc_id")
    manifest = write_token_files(frame, f"{tmp_path}/files", 50_257)
    everything = np.array([i for _, ids in lists for i in ids or []], np.uint32)
    files = manifest.orderBy("position").collect()
    assert len(files) > 1
    for row in files:
        file = TokenFile(row.path)
        assert file.bits == 16 and (file.ids() == everything[row.start : row.start + row.n_ids]).all()
        for _ in range(20):  # any range can be read alone
            a, b = sorted(rng.randrange(row.n_ids + 1) for _ in range(2))
            assert (file.ids(a, b) == everything[row.start + a : row.start + b]).all()
        file.close()
    start = 0
    found = {r.id: r for r in read_documents(manifest).collect()}
    for doc, ids in lists:
        ids = np.array(ids or [], "<u4")
        assert (found[doc].start, found[doc].n_tokens, found[doc].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_documents_equal_the_library(spark, tmp_path):
    rng = random.Random(7)
    some = ["the", " The", "É", "²", "٣", "\x00", "\x1c", "\x85", "​", "　", "\n", "\r\n", "  ", "'s", "<|endoftext|>", "漢字", "👩‍👩‍👧", "é", "b" * 50, "##"]
    texts = [None, "", *["".join(rng.choices(some, k=rng.randrange(80))) for _ in range(200)]]
    rows = [(5 * k, t, 1) for k, t in enumerate(texts)]
    spark.createDataFrame(rng.sample(rows, len(rows)), "doc_id long, text string, id int").write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = Tokenizer.from_file(PATH)
    start, expected = 0, {}
    for doc, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected[doc] = (doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert {r.doc_id: tuple(r) for r in document_token_files(spark, str(tmp_path)).collect()} == expected


def test_empty_and_repeated_rows(spark, tmp_path):
    schema = "doc_id long, text string"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/a/documents.parquet")
    assert document_token_files(spark, f"{tmp_path}/a").count() == 0
    spark.createDataFrame([(1, "a"), (1, "a"), (None, "a")], schema).write.parquet(f"{tmp_path}/b/documents.parquet")
    found = document_token_files(spark, f"{tmp_path}/b").collect()
    assert sorted((r.start, r.doc_id) for r in found) == [(0, None), (2, 1), (4, 1)]


def test_other_kinds_of_tokenizer_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file, pytest.raises(ValueError):
        library_ids("text", file.read(), 0)
