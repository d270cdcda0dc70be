"""Fill-in-the-middle training texts, put together from pieces by a secondary sort.

A text is cut at two places into prefix, middle and suffix, and its parts are put in another order behind marks, so
that a model learns to write the middle from both sides:

    psm     <P>prefix<S>suffix<M>middle
    spm     <S>suffix<P>prefix<M>middle
    plain   the text as it was

Both places and the form follow from a digest of the document's id, so a rerun gives the same texts. No task puts a
long output together: it is a row of pieces of at most ``PIECE_UNITS`` units, keyed by document and place in the
output. One shuffle by document with a sort inside each partition (what ``repartitionAndSortWithinPartitions`` does,
as ``repartition`` and ``sortWithinPartitions``) streams every text in order. To restore the texts, the same
partitions are sorted again by the part that each mark names, with no second shuffle.

Rows with equal id and text are copies; each gets its own result. A null text counts as empty, a null id as the
empty id. Only the id and the text are read, whatever other columns there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKS = {"prefix": "<P>", "suffix": "<S>", "middle": "<M>"}
ORDERS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
#: Share of texts that stay plain, and of suffix-first texts among the others, in percent.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
#: A unit is a run of ASCII letters or any other single character.
PIECE_UNITS = 4096

_KEY = ["id", "text_hash"]
_FACTS = "n bigint, form string, prefix_chars bigint, middle_chars bigint"
_FLUSH_ROWS = 4096
#: Where each part stands in the plain text; a mark's first two characters name it.
_PLACE = {MARKS["prefix"].encode(): 0, MARKS["middle"].encode(): 1, MARKS["suffix"].encode(): 2}


def unit_starts(text: str) -> np.ndarray:
    """The character at which each unit of a text begins."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    letter = ((codes | 32) - np.uint32(97)) < 26
    inner = letter.copy()
    inner[1:] &= letter[:-1]
    inner[:1] = False
    return np.flatnonzero(~inner)


def arrange(text: str, digest: str) -> tuple[tuple, list[str]]:
    """The facts (n, form, prefix_chars, middle_chars) and output pieces of one text."""
    starts = unit_starts(text)
    n = len(starts)
    h1, h2, h3, h4 = (int(digest[at : at + 8], 16) for at in range(0, 32, 8))
    borders = np.append(starts, len(text))
    if not text or any(mark in text for mark in MARKS.values()) or h3 % 100 >= 100 - PLAIN_PERCENT:
        return (n, "plain", None, None), _chunks(text, borders, 0, n)
    first, second = sorted((h1 % (n + 1), h2 % (n + 1)))
    parts = {"prefix": (0, first), "middle": (first, second), "suffix": (second, n)}
    form = "spm" if h4 % 100 < SUFFIX_FIRST_PERCENT else "psm"
    pieces = []
    for name in ORDERS[form]:
        chunks = _chunks(text, borders, *parts[name])
        pieces += [MARKS[name] + chunks[0], *chunks[1:]]
    return (n, form, int(borders[first]), int(borders[second] - borders[first])), pieces


def _chunks(text: str, borders: np.ndarray, first: int, last: int) -> list[str]:
    """The units from ``first`` up to ``last`` in chunks; one empty chunk if there are none."""
    cuts = [int(borders[at]) for at in (*range(first, last, PIECE_UNITS), last)]
    return [text[a:b] for a, b in zip(cuts, cuts[1:])] or [""]


def output_pieces(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The pieces of all outputs, one document after the other and each in output order.

    Columns: id, text_hash, position, piece, and in a document's first row n, form, prefix_chars, middle_chars.
    """
    rows = documents.select(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"),
        F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256).alias("digest"),
        F.coalesce(text_column, F.lit("")).alias("text"),
    )
    id_type = rows.schema["id"].dataType.simpleString()
    pieces = rows.mapInArrow(_cut, f"id {id_type}, text_hash bigint, position int, piece string, {_FACTS}")
    return pieces.repartition(*_KEY).sortWithinPartitions(*_KEY, "position")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("id")
        hashes, digests = (batch.column(name).to_pylist() for name in ("text_hash", "digest"))
        row_of, positions, pieces, facts = [], [], [], []
        for row, text in enumerate(batch.column("text")):
            found, own = arrange(text.as_py(), digests[row])
            row_of += [row] * len(own)
            positions += range(len(own))
            pieces += own
            facts += [found, *[(None,) * 4] * (len(own) - 1)]
            if len(pieces) >= _FLUSH_ROWS or row == batch.num_rows - 1:
                n, form, prefix, middle = zip(*facts)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array(row_of)), pa.array([hashes[r] for r in row_of], pa.int64()), pa.array(positions, pa.int32()),
                        pa.array(pieces, pa.string()), pa.array(n, pa.int64()), pa.array(form, pa.string()),
                        pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()),
                    ],
                    ["id", "text_hash", "position", "piece", "n", "form", "prefix_chars", "middle_chars"],
                )
                row_of, positions, pieces, facts = [], [], [], []


def output_texts(pieces: DataFrame) -> DataFrame:
    """Whole training texts (id, form, output) from their pieces; copies of a document give one row."""
    in_order = F.sort_array(F.collect_set(F.struct("position", "piece")))
    texts = pieces.groupBy(*_KEY).agg(F.max("form").alias("form"), in_order.alias("pieces"))
    return texts.select("id", "form", F.array_join(F.col("pieces")["piece"], "").alias("output"))


def digests(pieces: DataFrame) -> DataFrame:
    """Facts and digests of every output, and of the text restored from it, as streams of pieces.

    Columns: id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256.
    """
    id_type = pieces.schema["id"].dataType.simpleString()
    placed = f"id {id_type}, text_hash bigint, part int, position int, piece binary, copies int, output_sha256 string, {_FACTS}"
    outputs = pieces.mapInArrow(_digest_outputs, placed).sortWithinPartitions(*_KEY, "part", "position")
    return outputs.mapInArrow(_digest_restored, f"id {id_type}, {_FACTS}, output_sha256 string, restored_sha256 string")


def _digest_outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read outputs in order; give each piece the part that the last mark named, and each document a row for its digest.

    That row has part -1, so that the next sort puts it first.
    """
    key, place, copies, facts, sha, part = None, -1, 0, (), None, 0
    schema = None

    def summary() -> tuple:
        return (*key, -1, 0, None, copies, sha.hexdigest(), *facts)

    for batch in batches:
        schema = schema or _schema(batch, [("part", pa.int32()), ("position", pa.int32()), ("piece", pa.binary()), ("copies", pa.int32()), ("output_sha256", pa.string())])
        rows = []
        columns = [batch.column(name) for name in ("id", "text_hash", "position", "piece", "n", "form", "prefix_chars", "middle_chars")]
        columns[3] = columns[3].cast(pa.binary())
        for id_, text_hash, position, piece, *found in zip(*(column.to_pylist() for column in columns)):
            if key != (id_, text_hash):
                if key:
                    rows.append(summary())
                key, place, copies, facts, sha, part = (id_, text_hash), -1, 0, tuple(found), hashlib.sha256(), 0
            copies += position == 0
            if position == place:
                continue  # the same piece of another copy
            place = position
            sha.update(piece)
            if facts[1] != "plain" and piece[:3] in _PLACE:
                part, piece = _PLACE[piece[:3]], piece[3:]
            rows.append((id_, text_hash, part, position, piece, None, None, None, None, None, None))
        yield _batch(rows, schema)
    if key:
        yield _batch([summary()], schema)


def _digest_restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the parts in the order of the plain text, each document's own row first."""
    head, sha, schema = None, None, None

    def result() -> list[tuple]:
        id_, copies, output, *facts = head
        return [(id_, *facts, output, sha.hexdigest())] * copies

    for batch in batches:
        schema = schema or pa.schema([batch.schema.field("id"), *_FACT_FIELDS, ("output_sha256", pa.string()), ("restored_sha256", pa.string())])
        rows = []
        names = ("part", "piece", "id", "copies", "output_sha256", "n", "form", "prefix_chars", "middle_chars")
        for part, piece, *found in zip(*(batch.column(name).to_pylist() for name in names)):
            if part >= 0:
                sha.update(piece)
                continue
            rows += result() if head else []
            head, sha = found, hashlib.sha256()
        yield _batch(rows, schema)
    if head:
        yield _batch(result(), schema)


_FACT_FIELDS = [("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())]


def _schema(batch: pa.RecordBatch, fields: list[tuple]) -> pa.Schema:
    return pa.schema([batch.schema.field("id"), ("text_hash", pa.int64()), *fields, *_FACT_FIELDS])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(columns, schema)], schema=schema)


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The form and digests of every document's training text, and of the text restored from it."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return digests(output_pieces(documents)).withColumnRenamed("id", "doc_id")
