"""Token files: ids packed into the fewest bits that the vocabulary needs.

A file holds the ids of some documents, one after the other, in blocks:

    block, block, ...        ``BLOCK_IDS`` ids each (the last may have fewer), ``bits`` bits an id
    index                    Arrow stream with one row (id, n_ids) per document
    footer                   as ``FOOTER`` says: size of the index, ids, ids a block, bits, mark

All blocks but the last have the same size, so block k begins at k times that size, and any
range of ids can be read without the rest. A block is unpacked by numpy at once.

Each task writes its own file under a new name and reports it once it is complete. The
manifest lists the files of the tasks that counted, in order; files that a lost or repeated
task left behind are not in it.
"""

from __future__ import annotations

import json
import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spokes.llm.pretokens import PreTokenEncoder
from spokes.session import work_root

TOKENIZER_FILE = "byte_bpe_50k.json"
BLOCK_IDS = 1 << 16
FOOTER = struct.Struct("<QQIB3s")
MARK = b"IDS"
#: Documents whose ids are packed at a time.
_ROWS = 256


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as ``bits`` bits each, lowest bit first."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"id {ids.max()} needs more than {bits} bits")
    rows = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return np.packbits(rows, bitorder="little").tobytes()


def unpack(data: bytes, n: int, bits: int) -> np.ndarray:
    rows = np.zeros((n, 32), np.uint8)
    rows[:, :bits] = np.unpackbits(np.frombuffer(data, np.uint8), count=n * bits, bitorder="little").reshape(n, bits)
    return np.packbits(rows, axis=1, bitorder="little").view("<u4").ravel()


class TokenFile:
    """Random access to the ids of one file."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(name)
        end = self.file.size() - FOOTER.size
        index_size, self.n_ids, self.block_ids, self.bits, mark = FOOTER.unpack(self.file.read_at(FOOTER.size, end))
        if mark != MARK:
            raise ValueError(f"{path} is not a token file")
        self.documents = pa.ipc.open_stream(self.file.read_at(index_size, end - index_size)).read_all()

    def blocks(self, first: int = 0, last: int | None = None) -> Iterator[np.ndarray]:
        """The ids from ``first`` up to but without ``last``, a block at a time."""
        last = self.n_ids if last is None else min(last, self.n_ids)
        for block in range(first // self.block_ids, -(-last // self.block_ids) if last > first else 0):
            begin = block * self.block_ids
            n = min(self.block_ids, self.n_ids - begin)
            data = self.file.read_at(-(-n * self.bits // 8), block * (self.block_ids * self.bits // 8))
            yield unpack(data, n, self.bits)[max(0, first - begin) : last - begin]

    def ids(self, first: int = 0, last: int | None = None) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint32), *self.blocks(first, last)])

    def close(self) -> None:
        self.file.close()


def write_token_files(documents: DataFrame, folder: str, vocabulary_size: int, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """Write the ids of all documents in ascending order of id; return the manifest.

    The manifest has a row (position, path, n_ids, start) per file: its place in the order, and the ids in all
    files before it. It is kept in ``folder`` too. A null list of ids counts as empty; a null id comes
    first, and documents with equal ids stand next to each other. Other columns are not read.
    """
    bits = max(1, (vocabulary_size - 1).bit_length())
    rows = documents.select(F.col(id_column).alias("id"), F.col(ids_column).alias("ids"))
    written = rows.mapInArrow(lambda batches: _write(batches, folder, bits), "position int, path string, n_ids bigint")
    written.write.parquet(f"{folder}/manifest")
    manifest = documents.sparkSession.read.schema(written.schema).parquet(f"{folder}/manifest")
    before = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    return manifest.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def in_id_order(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The ids and texts, dealt out by ranges of id and sorted within each."""
    return documents.select(id_column, text_column).repartitionByRange(id_column).sortWithinPartitions(id_column, text_column)


def _write(batches: Iterator[pa.RecordBatch], folder: str, bits: int) -> Iterator[pa.RecordBatch]:
    store, name = fs.FileSystem.from_uri(folder)
    position = TaskContext.get().partitionId()
    file, index, held, n_ids = f"ids-{position:06d}-{uuid.uuid4().hex}.bin", [], np.zeros(0, np.uint32), 0
    store.create_dir(name, recursive=True)
    with store.open_output_stream(f"{name}/{file}") as out:
        for batch in (part.slice(at, _ROWS) for part in batches for at in range(0, part.num_rows, _ROWS)):
            lists = batch.column("ids")
            index.append(pa.RecordBatch.from_arrays([batch.column("id"), pa.array([len(x.values) if x.is_valid else 0 for x in lists], pa.int64())], ["id", "n_ids"]))
            held = np.concatenate([held, lists.flatten().to_numpy().astype(np.uint32)])
            full = len(held) - len(held) % BLOCK_IDS
            for at in range(0, full, BLOCK_IDS):
                out.write(pack(held[at : at + BLOCK_IDS], bits))
            n_ids, held = n_ids + full, held[full:]
        out.write(pack(held, bits))
        n_ids += len(held)
        if index:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, index[0].schema) as stream:
                for part in index:
                    stream.write_batch(part)
            data = sink.getvalue()
            out.write(data)
            out.write(FOOTER.pack(len(data), n_ids, BLOCK_IDS, bits, MARK))
    if index:
        yield pa.RecordBatch.from_arrays([pa.array([position], pa.int32()), pa.array([f"{folder}/{file}"]), pa.array([n_ids])], ["position", "path", "n_ids"])


def read_documents(manifest: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Rows (id, start, n_tokens, ids_crc32) read back from the files of a manifest.

    ``start`` counts the ids of all documents before; the checksum is that of the ids as unsigned
    little-endian 32-bit integers. A document may span any number of blocks; one block is held at a time.
    """
    files = manifest.select("path", "start").repartition(max(1, manifest.count()))  # a task for each file
    return files.mapInArrow(_read, f"id {id_type}, start bigint, n_tokens bigint, ids_crc32 bigint")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(*(column.to_pylist() for column in batch.columns)):
            file = TokenFile(path)
            sizes = file.documents.column("n_ids").to_numpy()
            ends = np.cumsum(sizes)
            sums, document, at = np.zeros(len(sizes), np.int64), 0, 0
            for ids in file.blocks():
                data, begin = memoryview(ids.astype("<u4")).cast("B"), at
                while at < begin + len(ids):
                    upto = min(int(ends[document]), begin + len(ids))
                    sums[document] = zlib.crc32(data[4 * (at - begin) : 4 * (upto - begin)], int(sums[document]))
                    at = upto
                    while document < len(ends) and ends[document] <= at:
                        document += 1
            file.close()
            table = pa.table([file.documents.column("id"), pa.array(start + ends - sizes), pa.array(sizes), pa.array(sums)], ["id", "start", "n_tokens", "ids_crc32"])
            yield from table.to_batches()


#: Pre-tokens that go to the library in one call.
_CALL_WORDS = 1000


@lru_cache(maxsize=2)
def _pre_tokens(config: str) -> PreTokenEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_str(config)

    def encode_words(words: list[str]) -> list[bytes]:
        out = []
        calls = [words[at : at + _CALL_WORDS] for at in range(0, len(words), _CALL_WORDS)]
        for call, found in zip(calls, tokenizer.encode_batch(calls, is_pretokenized=True, add_special_tokens=False)):
            ids = np.array(found.ids, np.int32).tobytes()
            borders = [0, *(4 * np.cumsum(np.bincount(np.array(found.word_ids, np.int64), minlength=len(call)))).tolist()]
            out += [ids[a:b] for a, b in zip(borders, borders[1:])]
        return out

    return PreTokenEncoder(encode_words, marks=[token["content"] for token in json.loads(config)["added_tokens"]])


def library_ids(text: Column | str, config: str, end_id: int) -> Column:
    """Token ids of each text by a byte-level tokenizer of the tokenizers library, with ``end_id`` after them.

    The ids are those of ``encode(text, add_special_tokens=False)``: none are added, but the name of a special token in
    a text stands for that token. ``config`` is the content of a tokenizer file. It must split texts by the usual
    pattern of byte-level vocabularies and not change them first. A null text counts as empty.
    """
    settings = json.loads(config)
    split = settings.get("pre_tokenizer") or {}
    if settings.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
        raise ValueError("not a byte-level tokenizer with the usual split pattern")
    return F.arrow_udf(lambda texts: _pre_tokens(config).encode(texts, end=[end_id]), "array<int>")(text)


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack the token ids of all documents into files, and describe each document as read back from them."""
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        config = file.read()
    documents = in_id_order(spark.read.parquet(f"{data_dir}/documents.parquet"))
    tokens = documents.select("doc_id", library_ids("text", config, end_id=0).alias("ids"))
    folder = f"{work_root(spark)}/token-files-{uuid.uuid4().hex}"
    manifest = write_token_files(tokens, folder, Tokenizer.from_str(config).get_vocab_size())
    return read_documents(manifest).withColumnRenamed("id", "doc_id")
