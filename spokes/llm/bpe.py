"""Byte-level BPE encoding and decoding by merge ranks.

Texts are split into pre-tokens by a pattern. In each one, the neighbouring tokens whose
joined bytes have the lowest rank are merged first, the leftmost of equals, until no pair has a
rank. A queue of rank buckets finds the next merge in constant time, so a pre-token
of a million characters takes as long per character as a short one.
"""

from __future__ import annotations

import base64
import os
import sys
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.llm.pretokens import SPLIT_PATTERN, PreTokenEncoder
from spokes.llm.wordscan import run_positions

RANKS_FILE = "byte_bpe_50k.tiktoken"


class RankQueue:
    """Positions by rank: the lowest rank comes first, then the leftmost position.

    A bit for each rank with positions, and above that a bit for each 256 of those, make the
    next rank two searches for the first set bit.
    """

    def __init__(self) -> None:
        self.blocks = 0
        self.ranks: dict[int, int] = {}
        self.positions: dict[int, list[int]] = {}

    def open(self, rank: int, positions: list[int]) -> None:
        """Start the bucket of a rank that has none; further positions may be appended to it."""
        self.positions[rank] = positions
        self.ranks[rank >> 8] = self.ranks.get(rank >> 8, 0) | 1 << (rank & 255)
        self.blocks |= 1 << (rank >> 8)

    def take(self) -> tuple[int, list[int]]:
        """The lowest rank and its positions in ascending order; they leave the queue."""
        block = (self.blocks & -self.blocks).bit_length() - 1
        bits = self.ranks[block]
        rank = block << 8 | (bits & -bits).bit_length() - 1
        self.ranks[block] = bits & (bits - 1)
        if not self.ranks[block]:
            self.blocks &= self.blocks - 1
        return rank, sorted(self.positions.pop(rank))


def merge(words: list[bytes], ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all pre-tokens, one after the other, and where those of each end.

    All pre-tokens lie in one sequence and share the queue. Pairs never reach over a border, so each is
    merged as it would be alone, while a rank is searched for once instead of once for each of them.
    """
    data = b"".join(words)
    size, ends = len(data), np.cumsum([len(w) for w in words], dtype=np.int64)
    letters = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
    ids = array("i", letters[np.frombuffer(data, np.uint8)].tobytes())
    after = array("i", range(1, size + 1))  # by a token's first byte: that of the next token
    before = array("i", range(-1, size))
    begins = bytearray(size + 1)  # marks the first byte of each pre-token, and the end
    for end in (0, *ends.tolist()):
        begins[end] = 1

    rank_of = ranks.get
    pairs = array("i", [-1 if begins[k + 1] else rank_of(data[k : k + 2], -1) for k in range(size)])  # rank of a token joined with the next
    queue, rated = RankQueue(), np.array(pairs)
    order = np.argsort(rated, kind="stable")
    found, first = np.unique(rated[order], return_index=True)
    for rank, positions in zip(found.tolist(), np.split(order, first[1:])):
        if rank >= 0:
            queue.open(rank, positions.tolist())

    buckets = queue.positions
    while queue.blocks:
        rank, bucket = queue.take()
        for place, left in enumerate(bucket, 1):
            if pairs[left] != rank:
                continue  # one of the two tokens has been merged since
            right = after[left]
            end = after[right]
            ids[left] = rank
            ids[right] = pairs[right] = pairs[left] = -1
            after[left], before[end] = end, left
            lowest = rank
            if not begins[end]:
                pairs[left] = joined = rank_of(data[left : after[end]], -1)
                if joined in buckets:
                    buckets[joined].append(left)
                elif joined >= 0:
                    queue.open(joined, [left])
                if 0 <= joined < lowest:
                    lowest = joined
            if not begins[left]:
                other = before[left]
                pairs[other] = joined = rank_of(data[other:end], -1)
                if joined in buckets:
                    buckets[joined].append(other)
                elif joined >= 0:
                    queue.open(joined, [other])
                if 0 <= joined < lowest:
                    lowest = joined
            if lowest < rank and place < len(bucket):
                queue.open(rank, bucket[place:])  # a lower rank goes first
                break
    tokens = np.array(ids, np.int32)
    return tokens[tokens >= 0], np.cumsum(tokens >= 0)[ends - 1] if words else ends


@lru_cache(maxsize=4)
def _ranks(file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines())}


@lru_cache(maxsize=4)
def _pre_tokens(file: bytes, pattern: str) -> PreTokenEncoder:
    ranks = _ranks(file)

    def encode_words(words: list[str]) -> list[bytes]:
        data = [word.encode() for word in words]
        ids, ends = merge([word for word in data if word not in ranks], ranks)
        ids, borders = ids.tobytes(), [0, *(4 * ends).tolist()]
        merged = (ids[a:b] for a, b in zip(borders, borders[1:]))
        return [ranks[word].to_bytes(4, sys.byteorder) if word in ranks else next(merged) for word in data]

    return PreTokenEncoder(encode_words, pattern)


class BytePairCodec:
    """Encodes and decodes columns with the ranks of one vocabulary.

    ``ranks_path`` names a file with a base64 token and its rank on each line. It is read where the job is
    planned and travels with the tasks, so executors need no copy.
    """

    def __init__(self, ranks_path: str, pattern: str = SPLIT_PATTERN):
        with open(ranks_path, "rb") as file:
            self.file = file.read()
        self.pattern = pattern

    def encode(self, text: Column | str) -> Column:
        """Token ids of each text as array<int>; none for a null or empty text."""
        return F.arrow_udf(_encoder(self.file, self.pattern), "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """The bytes that the ids stand for; none for a null or empty list. An unknown id is an error."""
        return F.arrow_udf(_decoder(self.file), "binary")(ids)

    def encode_and_decode(self, text: Column | str) -> Column:
        """A struct of the ids of each text and the bytes decoded from them.

        ``decode(encode(text))`` beside ``encode(text)`` would make Spark encode each text twice.
        """
        encode, decode = _encoder(self.file, self.pattern), _decoder(self.file)

        def both(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            return pa.StructArray.from_arrays([ids, decode(ids)], ["ids", "decoded"])

        return F.arrow_udf(both, "ids array<int>, decoded binary")(text)


def _encoder(file: bytes, pattern: str) -> Callable[[pa.Array], pa.Array]:
    return lambda texts: _pre_tokens(file, pattern).encode(texts)


@lru_cache(maxsize=4)
def _token_bytes(file: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ranks = _ranks(file)
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    tokens = sorted(ranks, key=ranks.__getitem__)
    sizes[[ranks[t] for t in tokens]] = [len(t) for t in tokens]
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(sizes) - sizes, sizes


def _decoder(file: bytes) -> Callable[[pa.Array], pa.Array]:
    def decode(lists: pa.Array) -> pa.Array:
        data, starts, sizes = _token_bytes(file)
        texts = []
        for ids in lists:
            ids = ids.values.to_numpy() if ids.is_valid else np.zeros(0, np.int64)
            if len(ids) and (ids.min() < 0 or not sizes[ids].all()):
                raise ValueError("an id is not in the vocabulary")
            parts = [ids[at : at + (1 << 18)] for at in range(0, len(ids), 1 << 18)]
            texts.append(b"".join(data[run_positions(starts[p], sizes[p])].tobytes() for p in parts))
        return pa.array(texts, pa.binary())

    return decode


def document_tokens(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Per document: how many tokens it has, and digests of their ids and of the bytes decoded from them."""
    codec = BytePairCodec(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return documents.select("doc_id", codec.encode_and_decode("text").alias("tokens")).select("doc_id", "tokens.*").select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their token ids in place of the text.

    A null or empty text has no ids. All rows and other columns are kept, but a column ``ids`` is replaced.
    """
    codec = BytePairCodec(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return documents.withColumn("ids", codec.encode("text")).drop("text")
