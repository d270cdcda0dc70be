"""SimHash near-duplicates: fingerprints, and groups linked by few differing bits.

A fingerprint has a bit for each of the 64 bits of a shingle's hash: set if over
half of the text's shingles have it set. Texts whose fingerprints differ in at most
``radius`` bits are linked, and linked texts form a group.

Links are found with covering locality-sensitive hashing. Each bit gets a
non-zero code of ``radius + 1`` binary digits. For each non-zero vector ``v`` of that
length one table is kept, whose mask holds the bits whose code has an odd product with
``v``. Any ``radius`` codes leave some ``v`` orthogonal to all of them, so two
fingerprints that differ in those bits agree under that mask: every pair within the
radius meets in some table, none is missed. Equal fingerprints are merged first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.llm.components import connected_components
from spokes.llm.wordscan import SPACED_WORDS, run_positions, scan
from spokes.session import checkpointed

SHINGLE_WORDS = 4
MAX_BITS = 4
BITS = 64
HASH_SEED = 42
#: No bucket with 16 open bits is larger, so that one finer deal is enough for all.
LARGE_BUCKET = 1 << 16


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The 64-bit SimHash of each text, as a long.

    A-Z count as a-z. Words are split at white space, and each run of
    ``shingle_words`` words, joined by single spaces, is hashed with XXH64; repeats count.
    A text with fewer words is one shingle. A null text or one without words gets 0.
    """
    return F.arrow_udf(lambda texts: _fingerprints(texts, shingle_words), "bigint")(text)


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    found = [np.zeros(0, np.uint64)]
    for part in scan(texts, SPACED_WORDS, lower=True):
        prints = np.zeros(len(part.n_words), np.uint64)
        lengths = part.ends - part.starts
        # All words of the slice again, with one space after each.
        to = np.cumsum(lengths + 1) - lengths - 1
        joined = np.full(int(lengths.sum()) + len(lengths), 0x20, np.uint8)
        joined[run_positions(to, lengths)] = part.data[run_positions(part.starts, lengths)]
        joined, ends = joined.tobytes(), to + lengths
        for k, (first, last) in enumerate(zip(part.bounds[:-1], part.bounds[1:])):
            if last > first:
                n = max(1, last - first - shingle_words + 1)
                begin, end = to[first : first + n].tolist(), ends[last - n : last].tolist()
                hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(begin, end)], np.uint64)
                prints[k] = _majority(hashes)
        found.append(prints)
    return pa.array(np.concatenate(found).view(np.int64))


def _majority(hashes: np.ndarray) -> np.uint64:
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0]


def covering_masks(radius: int, bits: np.ndarray | None = None) -> list[int]:
    """Masks of which any two words that differ in at most ``radius`` of ``bits`` agree under one."""
    bits = np.arange(BITS) if bits is None else bits
    codes = np.arange(len(bits)) % (2 ** (radius + 1) - 1) + 1
    return [sum(1 << int(b) for b, code in zip(bits, codes) if (int(code) & v).bit_count() % 2) for v in range(1, 2 ** (radius + 1))]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def simhash_links(prints: DataFrame, radius: int = MAX_BITS, large_bucket: int = LARGE_BUCKET) -> DataFrame:
    """Links (a, b) between ``node`` values that connect all fingerprints within the radius.

    ``prints`` has one row per distinct ``fingerprint``, with its ``node``. In each bucket only
    links that join two of its groups are returned, never all pairs; the groups are
    the same. A bucket of over ``large_bucket`` fingerprints is dealt out once more, by a
    covering of the bits that its mask leaves open. After that at most 16 bits are open, so no
    bucket can hold more than 2**16 fingerprints, however many copies the input has.
    """
    masks = covering_masks(radius)
    found = checkpointed(_deal(prints, F.array(*[F.lit(_signed(m)) for m in masks]), radius, large_bucket))
    finer = []
    for mask in masks:
        open_bits = np.array([b for b in range(BITS) if not mask >> b & 1])
        finer.append(F.array(*[F.lit(_signed(mask | m)) for m in covering_masks(radius, open_bits)]))
    large = found.filter("b is null").select(F.col("a").alias("node"), "fingerprint", "mask")
    by_mask = F.element_at(F.array(*finer), F.col("mask") + 1)
    return found.union(_deal(large, by_mask, radius, LARGE_BUCKET)).filter("b is not null").select("a", "b").distinct()


def _deal(prints: DataFrame, masks: Column, radius: int, large_bucket: int) -> DataFrame:
    """Rows (a, b) for links, and (a, null) for each member of a large bucket."""
    dealt = prints.select("node", "fingerprint", F.posexplode(masks).alias("table", "bits")).select(
        "node", "fingerprint", "table", "bits", F.col("fingerprint").bitwiseAND(F.col("bits")).alias("bucket")
    )
    ordered = dealt.repartition("bits", "bucket").sortWithinPartitions("bits", "bucket", "fingerprint")
    return ordered.mapInArrow(lambda batches: _bucket_links(batches, radius, large_bucket), "a bigint, b bigint, fingerprint bigint, mask int")


def _bucket_links(batches: Iterator[pa.RecordBatch], radius: int, large_bucket: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal (bits, bucket); rows come sorted and a run may span batches."""
    held, size, large = [], 0, False  # the bucket that may go on, and whether it has proved too large

    def close() -> pa.RecordBatch:
        rows = np.concatenate(held) if held else np.zeros((0, 5), np.int64)
        return _members(rows) if large else _links(rows, np.array([0]), np.array([len(rows)]), radius)

    last = None
    for batch in batches:
        rows = np.column_stack([batch.column(name).to_numpy().astype(np.int64) for name in ("bits", "bucket", "node", "fingerprint", "table")])
        if not len(rows):
            continue
        cuts = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
        starts, ends = np.concatenate(([0], cuts)), np.append(cuts, len(rows))
        if last is None or (rows[0, :2] != last).any():
            yield close()
            held, size, large = [], 0, False
        if len(starts) > 1:
            held.append(rows[: ends[0]])
            yield close()
            yield _links(rows, starts[1:-1], ends[1:-1], radius)
            held, size, large = [], 0, False
        held.append(rows[starts[-1] :])
        size += len(held[-1])
        last = rows[-1, :2]
        if size > large_bucket:
            large = True
            yield close()
            held = []
    yield close()


_LINK_COLUMNS = ["a", "b", "fingerprint", "mask"]


def _members(rows: np.ndarray) -> pa.RecordBatch:
    none = pa.nulls(len(rows), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(rows[:, 2]), none, pa.array(rows[:, 3]), pa.array(rows[:, 4].astype(np.int32))], _LINK_COLUMNS)


def _links(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int) -> pa.RecordBatch:
    several = np.flatnonzero(ends - starts > 1)
    found = [_join_groups(rows[a:b, 2], rows[a:b, 3], radius) for a, b in zip(starts[several], ends[several])]
    pairs = np.concatenate([np.zeros((0, 2), np.int64), *found])
    return pa.RecordBatch.from_arrays(
        [pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.nulls(len(pairs), pa.int64()), pa.nulls(len(pairs), pa.int32())], _LINK_COLUMNS
    )


def _join_groups(nodes: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """Links that join each group of one bucket; a fingerprint leaves the search once it is reached."""
    found, rest = [], np.arange(len(nodes))
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = np.bitwise_count((prints[rest] ^ prints[one]).view(np.uint64)) <= radius
            if near.any():
                joined = rest[near]
                found.append(np.column_stack([np.full(len(joined), nodes[one]), nodes[joined]]))
                reached.extend(joined)
                rest = rest[~near]
    return np.concatenate(found) if found else np.zeros((0, 2), np.int64)


def simhash_groups(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS
) -> DataFrame:
    """One row (id, fingerprint, component_id) per document.

    ``component_id`` is the smallest id that links reach, the document's own included. Null and
    wordless texts have fingerprint 0 and are linked like any other. Rows that repeat an id
    are linked by their texts alone. A row without an id takes part in no link of its own; it gets
    the group of its fingerprint, or null. Other columns are not read.
    """
    prints = checkpointed(documents.select(F.col(id_column).alias("id"), simhash(text_column, shingle_words).alias("fingerprint")))
    nodes = prints.groupBy("fingerprint").agg(F.min("id").alias("node"))
    components = connected_components(simhash_links(nodes.filter("node is not null"), radius))
    groups = nodes.join(components, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash of every document, and the smallest id among its near copies."""
    groups = simhash_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents without near copies, and of each group of near copies the one with the smallest id.

    Rows that share an id count as one document: they stay or go together. Rows without an id stay. Null and wordless
    texts are copies of each other. All columns are kept as they are.
    """
    copies = simhash_groups(documents).filter("doc_id <> component_id").select("doc_id")
    return documents.join(copies, "doc_id", "left_anti").select(*documents.columns)
