"""Benchmark decontamination: n-gram seeds, then Smith-Waterman alignment.

Test items are sought in all training texts, copied or edited:

1. Every n-gram of an item is a seed, so any copy that has ``SEED_WORDS`` words in a row as
   the item has them is aligned. None is left out for being common: an edited copy may have no other.
2. For each item, texts are read as passages that overlap by half, each half as long as any copy that counts. Passages
   with a seed are joined with the items that own it.
3. An alignment earns no more than the item has words that stand in the passage. Pairs with too few are left out:
   everyday seeds such as "one of the" make many pairs, and nearly all of them go here.
4. The others are aligned word by word. Words that were changed, added or left out cost half of
   what an equal word earns.

Texts stay where they are read; only leaks are shuffled. The items are the
query set: they are taken in blocks of bounded size, each held against all texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.llm.wordscan import ALNUM_WORDS, Slice, gram_hashes, mix, run_positions, scan, word_hashes
from spokes.session import checkpointed

SEED_WORDS = 3
#: Words of items in one block; their words and seeds are sent to every task (up to 40 MB).
BLOCK_WORDS = 1_000_000
#: Passages of short items begin so many words apart.
MIN_STRIDE = 64
#: Words of passages that are compared at once, and cells of the alignments that are worked out at once.
CHUNK_WORDS = 1 << 20
CELLS = 1 << 16
#: An aligned copy earns this share of the item's words at least, and as many words as this. Shorter items may have one
#: word changed, if they have five or more.
MIN_SCORE = 0.5
MIN_ALIGNED = 8
CHANGE_COST = 0.5


def word_codes(text: Column | str) -> Column:
    """The hashes of a text's words: ASCII letters (A-Z as a-z), digits and all characters beyond ASCII."""
    return F.arrow_udf(_codes, "array<bigint>")(text)


def _codes(texts: pa.Array) -> pa.Array:
    parts = list(scan(texts, ALNUM_WORDS, lower=True))
    return _lists([word_hashes(p) for p in parts], np.concatenate([np.zeros(0, np.int64), *[p.n_words for p in parts]]))


def _lists(values: list[np.ndarray], sizes: np.ndarray) -> pa.Array:
    flat = np.concatenate([np.zeros(0, np.uint64), *values]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)), pa.array(flat))


class _Seeds:
    """A set of hashes that large arrays are tested against."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self.table = np.zeros(1 << 22, bool)
        self.table[self.hashes & np.uint64(len(self.table) - 1)] = True

    def among(self, grams: np.ndarray) -> np.ndarray:
        """Positions of the grams that are in the set."""
        maybe = np.flatnonzero(self.table[grams & np.uint64(len(self.table) - 1)])
        return maybe[np.isin(grams[maybe], self.hashes)]


@dataclass(frozen=True)
class _Items:
    """A block of items: their words one after the other, and what an alignment must earn."""

    hashes: np.ndarray
    words: np.ndarray
    bounds: np.ndarray
    enough: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def seeds(self) -> tuple[np.ndarray, np.ndarray]:
        """The n-grams of all items, sorted, and the item of each."""
        first, grams = gram_hashes(self.words, self.bounds, SEED_WORDS)
        order = np.argsort(grams, kind="stable")
        return grams[order], (np.searchsorted(self.bounds, first, "right") - 1)[order]

    def strides(self) -> np.ndarray:
        """How far apart passages begin for each item: a power of two, and at least the longest copy that counts."""
        longest = np.maximum(self.sizes / MIN_SCORE, MIN_STRIDE)
        return (1 << np.ceil(np.log2(longest)).astype(np.int64)).astype(np.int64)

    def word_keys(self, words: np.ndarray, item: np.ndarray) -> np.ndarray:
        return mix(words + item.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _leaks(batches: Iterator[pa.RecordBatch], items: _Items) -> Iterator[pa.RecordBatch]:
    """Rows (id, item_hash, earned, last_word) of the passages that hold an item."""
    grams, owner = items.seeds()
    seeds, strides = _Seeds(grams), items.strides()
    owners = {int(s): np.flatnonzero(strides[owner] == s) for s in np.unique(strides[owner])}
    by_stride = {s: (grams[own], owner[own]) for s, own in owners.items()}
    own_words, n_equal = np.unique(items.word_keys(items.words, np.repeat(np.arange(len(items.sizes)), items.sizes)), return_counts=True)
    for batch in batches:
        for part in scan(batch.column("text"), ALNUM_WORDS, lower=True):
            words = word_hashes(part)
            first, found = gram_hashes(words, part.bounds, SEED_WORDS)
            hits = seeds.among(found)
            for stride, table in by_stride.items():
                for text, begin, end, item in _pairs(part, first[hits], found[hits], stride, *table):
                    held = _held_words(words, begin, end, item, items, own_words, n_equal)
                    text, begin, end, item = (x[held >= items.enough[item]] for x in (text, begin, end, item))
                    best = align(_runs(words, begin, end), _runs(items.words, items.bounds[item], items.bounds[item + 1]))
                    earned, last = (best.field(k).to_numpy() for k in (0, 1))
                    leak = np.flatnonzero(earned >= items.enough[item])
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("id").take(pa.array(part.first + text[leak])), pa.array(items.hashes[item[leak]]), pa.array(earned[leak]),
                            pa.array((begin - part.bounds[text] + last)[leak]),
                        ],
                        ["id", "item_hash", "earned", "last_word"],
                    )


def _pairs(part: Slice, first: np.ndarray, found: np.ndarray, stride: int, grams: np.ndarray, owner: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Text, first word, end and item of each passage of ``2 * stride`` words and item that share a seed, in chunks of bounded size."""
    text = np.searchsorted(part.bounds, first, "right") - 1
    number = (first - part.bounds[text]) // stride
    # A seed lies in the passage that starts before it and in the one before that, if there is one.
    earlier = np.flatnonzero(number > 0)
    rows = np.column_stack([np.append(text, text[earlier]), np.append(number, number[earlier] - 1), np.append(found, found[earlier]).view(np.int64)])
    rows = np.unique(rows, axis=0)
    low, high = (np.searchsorted(grams, np.ascontiguousarray(rows[:, 2]).view(np.uint64), side) for side in ("left", "right"))
    passage = np.cumsum(np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)))[: len(rows)]
    # A chunk ends where a passage does, so that each pair is found once.
    chunk = np.cumsum(high - low) * 2 * stride // CHUNK_WORDS
    last_of_passage = np.searchsorted(passage, passage, "right") - 1
    borders = np.flatnonzero(np.append(True, np.diff(chunk[last_of_passage]) > 0))
    for a, b in zip(borders, np.append(borders[1:], len(rows))):
        n = (high - low)[a:b]
        pairs = np.unique(np.column_stack([np.repeat(rows[a:b, 0], n), np.repeat(rows[a:b, 1], n), owner[run_positions(low[a:b], n)]]), axis=0)
        begin = part.bounds[pairs[:, 0]] + pairs[:, 1] * stride
        if len(pairs):
            yield pairs[:, 0], begin, np.minimum(begin + 2 * stride, part.bounds[pairs[:, 0] + 1]), pairs[:, 2]


def _held_words(
    words: np.ndarray, begin: np.ndarray, end: np.ndarray, item: np.ndarray, items: _Items, own_words: np.ndarray, n_equal: np.ndarray
) -> np.ndarray:
    """How many words of each item stand in its passage, in any order."""
    pair = np.repeat(np.arange(len(item)), end - begin)
    keys = items.word_keys(words[run_positions(begin, end - begin)], item[pair])
    place = np.minimum(np.searchsorted(own_words, keys), len(own_words) - 1)
    equal = own_words[place] == keys
    once = np.unique(pair[equal] * len(own_words) + place[equal])
    return np.bincount(once // len(own_words), n_equal[once % len(own_words)], len(item))


def _runs(words: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    return _lists([words[run_positions(begin, end - begin)]], end - begin)


def align(passages: pa.Array, items: pa.Array) -> pa.Array:
    """Best local alignment of each item's words in its passage: what it earns, and where it ends."""
    scores, ends = np.zeros(len(items)), np.zeros(len(items), np.int64)
    widths, lengths = (np.diff(x.offsets.to_numpy()) for x in (passages, items))
    # Long ones first, with others of about their size.
    order, at = np.lexsort((lengths, widths))[::-1], 0
    while at < len(order):
        some = order[at : at + max(1, CELLS // (int(widths[order[at]]) + 1))]
        scores[some], ends[some] = _align(_padded(passages.take(pa.array(some)), 0), _padded(items.take(pa.array(some)), 1))
        at += len(some)
    return pa.StructArray.from_arrays([pa.array(scores), pa.array(ends)], ["earned", "end"])


def _padded(lists: pa.Array, filler: int) -> np.ndarray:
    """The lists as rows of one array; the two fillers differ, so they never match."""
    sizes = np.diff(lists.offsets.to_numpy())
    rows = np.full((len(lists), max(1, sizes.max(initial=0))), filler, np.int64)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return rows


def _align(passages: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n, width = passages.shape
    slope = CHANGE_COST * np.arange(width + 1)
    above, best, end = np.zeros((n, width + 1)), np.zeros(n), np.zeros(n, np.int64)
    for word in items.T:
        row = np.zeros((n, width + 1))
        row[:, 1:] = np.maximum(above[:, :-1] + np.where(passages == word[:, None], 1.0, -CHANGE_COST), above[:, 1:] - CHANGE_COST)
        # Words added in the passage: the best earlier cell of the row, less the cost of each word since.
        row = np.maximum(np.maximum.accumulate(row + slope, axis=1) - slope, 0)
        last = row.argmax(axis=1)
        top = row[np.arange(n), last]
        end = np.where(top > best, last - 1, end)
        best, above = np.maximum(best, top), row
    return best, end


def find_leaks(documents: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows (id, item_id, score, last_word): the test items that each text holds, whole or edited.

    ``items`` has ``item_id`` and ``text``. ``score`` is what the best alignment earns, by the item's words (1: an
    exact copy); ``last_word`` is the position of its last word in the text. Null and empty
    texts hold nothing. Items of under three words have no seed and are not sought: such words stand
    everywhere. Repeated rows give one result. Other columns are not read.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    items = checkpointed(items.select("item_id", word_codes("text").alias("item")).filter(F.size("item") >= SEED_WORDS).distinct())
    words = items.agg(F.sum(F.size("item"))).first()[0] or 0
    blocks = math.ceil(words / BLOCK_WORDS)
    kind = texts.schema["id"].dataType.simpleString()
    leaks = spark.createDataFrame([], f"id {kind}, item_id {items.schema['item_id'].dataType.simpleString()}, score double, last_word bigint")
    for block in range(blocks):
        leaks = leaks.union(_leaks_of_block(texts, items.filter(F.pmod(F.xxhash64("item_id", "item"), F.lit(blocks)) == block), kind))
    return leaks


def _leaks_of_block(texts: DataFrame, items: DataFrame, kind: str) -> DataFrame:
    size = F.size("item")
    whole = size - F.when(size >= SEED_WORDS + 2, 1 + CHANGE_COST).otherwise(0)
    items = items.withColumn("enough", F.greatest(MIN_SCORE * size, F.least(whole, F.lit(MIN_ALIGNED))).cast("double"))
    items = items.withColumn("item_hash", F.xxhash64("item"))
    # A block has a bounded number of words. Items with equal words are sought once.
    block = items.dropDuplicates(["item_hash"]).select("item_hash", "item", "enough").toArrow()
    codes = block.column("item").combine_chunks()
    bounds = np.append(0, np.cumsum(codes.value_lengths().to_numpy())).astype(np.int64)
    sought = _Items(block.column("item_hash").to_numpy(), codes.flatten().to_numpy().view(np.uint64), bounds, block.column("enough").to_numpy())
    found = texts.mapInArrow(lambda batches: _leaks(batches, sought), f"id {kind}, item_hash bigint, earned double, last_word bigint")
    leaks = found.join(F.broadcast(items), "item_hash").select("id", "item_id", (F.col("earned") / size).alias("score"), "last_word")
    best = F.max(F.struct("score", -F.col("last_word")))
    return leaks.groupBy("id", "item_id").agg(best.alias("best")).select("id", "item_id", "best.score", (-F.col("best.col2")).alias("last_word"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents hold, copied or edited, with their scores."""
    leaks = find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return leaks.withColumnRenamed("id", "doc_id")


def drop_leaked_documents(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents that hold no benchmark item, unchanged.

    Rows are told apart by id and text, so a null or repeated id takes no other row along. Null and empty texts stay.
    """
    key = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.xxhash64("text").cast("string"))
    leaks = find_leaks(documents.select(key.alias("key"), "text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"), id_column="key")
    leaked = leaks.select(F.col("id").alias("leaked_row")).distinct()
    return documents.join(leaked, key == F.col("leaked_row"), "left_anti").select(*documents.columns)
