"""Substring dedup: lines and sentences that stand in the corpus before are removed.

Each line is a unit, and so is each of its sentences: a copied passage is found wherever it begins, and a
copied line also if its sentences are short. Units are normalised (letters of ASCII in lower case, words
only) and digested. Of equal units anywhere in the corpus the earliest stays, by document id and
position; the others are removed, and their offsets in the original text are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokes.llm.wordscan import ALNUM_WORDS, Slice, mix, run_positions, scan, word_hashes
from spokes.session import checkpointed

#: Shorter units ("Read more.") repeat by chance, so they are left alone.
MIN_WORDS = 8

_SENTENCE_END = np.isin(np.arange(256), list(b".!?"))
_WHITE = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))
#: Two digests of 64 bits, so that even 10**12 units have no equal ones by chance.
_BASES = (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F))


def text_units(documents: DataFrame, id_column: str, text_column: str, min_words: int) -> DataFrame:
    """Rows (id, text_hash, start, end, n_words, digest_a, digest_b), one per unit of enough words; offsets count characters."""
    text = F.col(text_column)
    texts = documents.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(
        lambda batches: _units(batches, min_words), f"id {kind}, text_hash bigint, start int, end int, n_words int, digest_a bigint, digest_b bigint"
    )


def _units(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in scan(batch.column("text"), ALNUM_WORDS, lower=True):
            if len(part.starts):
                yield _units_of(batch, part, min_words)


def _units_of(batch: pa.RecordBatch, part: Slice, min_words: int) -> pa.RecordBatch:
    data, hashes = part.data, word_hashes(part)
    line_end = data == ord("\n")
    sentence_end = line_end | _SENTENCE_END[data] & np.append(_WHITE[data[1:]], True)
    sentences, lines = (_pieces(part, end) for end in (sentence_end, line_end))
    # A line with words in one sentence only is that sentence.
    several = np.diff(np.searchsorted(sentences[2], np.append(lines[2], len(hashes)))) > 1
    start, end, first, n_words = (np.concatenate([s, x[several]]) for s, x in zip(sentences, lines))
    enough = n_words >= min_words
    start, end, first, n_words = (x[enough] for x in (start, end, first, n_words))
    digests = _digests(hashes, first, n_words)
    text = np.searchsorted(part.offsets, start, "right") - 1
    characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    before = characters[part.offsets[text]]
    columns = [characters[start] - before, characters[end] - before, n_words]
    row = pa.array(part.first + text)
    return pa.RecordBatch.from_arrays(
        [batch.column("id").take(row), batch.column("text_hash").take(row), *(pa.array(c.astype(np.int32)) for c in columns), *(pa.array(d.view(np.int64)) for d in digests)],
        ["id", "text_hash", "start", "end", "n_words", "digest_a", "digest_b"],
    )


def _pieces(part: Slice, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, first word and number of words of the pieces with words; ``last`` flags the last byte of each piece."""
    border = np.append(False, last)
    border[part.offsets] = True
    borders = np.flatnonzero(border)
    words = np.searchsorted(part.starts, borders)  # index of the first word after each border
    full = np.flatnonzero(np.diff(words) > 0)
    return borders[full], borders[full + 1], words[full], np.diff(words)[full]


def _digests(hashes: np.ndarray, first: np.ndarray, n_words: np.ndarray) -> list[np.ndarray]:
    if not len(first):
        return [np.zeros(0, np.uint64) for _ in _BASES]
    at, begin = run_positions(first, n_words), np.cumsum(n_words) - n_words
    within = at - np.repeat(first, n_words)
    return [mix(np.add.reduceat(hashes[at] * np.cumprod(np.full(int(n_words.max()), base))[within], begin)) for base in _BASES]


def repeated_units(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Rows (id, start, end, n_words, kept_id, kept_start), one per unit that repeats an earlier one.

    ``start`` and ``end`` are character offsets in the original text, ``kept_id`` and ``kept_start`` say where the
    earliest equal unit stands. A repeated line is listed besides its repeated sentences. A null id comes
    first. Null and empty texts have no units. Rows that repeat both id and text are taken as one
    text, so a repeated row repeats nothing.
    """
    return _repeated(documents, id_column, text_column, min_words).drop("text_hash")


def _repeated(documents: DataFrame, id_column: str, text_column: str, min_words: int) -> DataFrame:
    units = text_units(documents, id_column, text_column, min_words)
    digest, place = ["digest_a", "digest_b"], F.struct("id", "text_hash", "start")
    earliest = units.groupBy(*digest).agg(F.count("*").alias("n"), F.min(place).alias("kept")).filter("n > 1").drop("n")
    # Written out, so that both sides of the join are dealt anew and a very common unit can be split.
    found = units.join(checkpointed(earliest), digest).filter(~place.eqNullSafe(F.col("kept")))
    return found.select("id", "text_hash", "start", "end", "n_words", F.col("kept.id").alias("kept_id"), F.col("kept.start").alias("kept_start"))


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts without the given spans, which are in order and don't overlap."""
    left = texts.to_pylist()
    for k, gone in enumerate(spans.to_pylist()):
        if gone:
            borders = [0, *(border for span in gone for border in (span["start"], span["end"])), len(left[k])]
            left[k] = "".join(left[k][a:b] for a, b in zip(borders[::2], borders[1::2]))
    return pa.array(left, pa.string())


def drop_repeated_units(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS, units_column: str | None = None
) -> DataFrame:
    """The documents with repeated units cut out of their texts; other columns and untouched texts stay as they are.

    ``units_column``, if given, lists what was cut as (start, end, n_words, kept_id, kept_start), like the rows of
    ``repeated_units``, and replaces a column of that name. It is null where nothing was cut.
    """
    # Units of a text are apart or one within the other: those within another one go with it.
    before = Window.partitionBy("id", "text_hash").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    units = _repeated(documents, id_column, text_column, min_words).distinct().withColumn("gone", F.coalesce(F.max("end").over(before), F.lit(0)))
    spans = F.collect_list(F.struct("start", "end", "n_words", "kept_id", "kept_start"))
    by_text = units.filter(F.col("end") > F.col("gone")).groupBy("id", "text_hash").agg(F.sort_array(spans).alias("spans"))
    text = F.col(f"d.{text_column}")
    found = documents.alias("d").join(by_text.alias("s"), F.col(f"d.{id_column}").eqNullSafe(F.col("s.id")) & (F.xxhash64(text) == F.col("s.text_hash")), "left")
    left = F.arrow_udf(_cut, "string")(text, F.transform("s.spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    columns = [left.alias(c) if c == text_column else F.col(f"d.{c}") for c in documents.columns if c != units_column]
    return found.select(*columns, *([F.col("s.spans").alias(units_column)] if units_column else []))


def document_repeated_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines and sentences that stand in the corpus before, and which went: offsets and source."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return drop_repeated_units(documents.select("doc_id", "text"), units_column="removed_units")
