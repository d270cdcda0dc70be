"""Quality rules: text that zstandard packs too well or too badly is rejected.

Repetitive text (one word over and over, copied boilerplate) compresses far below
the ratio of prose, random characters far above it. Short texts compress worse than long
ones, so the accepted band depends on the length. The whole text is judged, and
so is each chunk of ``CHUNK_BYTES``, which finds bad parts in a long text that
looks ordinary on the whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.llm.wordscan import SPACED_WORDS, Slice, byte_set, gram_hashes, mix, scan, word_hashes

#: (bytes up to, lowest ratio, highest ratio) of packed to plain size. The packer's
#: header weighs on short texts, so those have no upper limit.
RATIO_BANDS = (
    (256, 0.35, float("inf")),
    (1024, 0.35, 0.90),
    (4096, 0.32, 0.74),
    (16384, 0.30, 0.70),
    (float("inf"), 0.25, 0.70),
)
CHUNK_BYTES = 4096
#: A text goes if more than this share of its chunks lies outside their band.
BAD_CHUNK_SHARE = 0.25

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_LINE_BLANKS = " \t\n\v\f\r"

QUALITY_TYPE = (
    "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint,"
    " ratio: double, bad_chunk_share: double, base_failed: boolean, kept: boolean>"
)


def text_quality(text: Column | str) -> Column:
    """Measures and verdict for each text, as one struct column.

    * ``n_words``, ``word_chars``: words between white space, and their characters.
    * ``n_symbols``: characters out of ``#*$%&|<>``.
    * ``n_dup_lines``: lines with a word that equal an earlier line of the text.
    * ``n_repeat_words``: words in 8-word windows that the text holds twice or more.
    * ``ratio``: packed size by plain size; null for an empty text.
    * ``bad_chunk_share``: share of chunks outside their band.
    * ``base_failed``: fewer than 20 words, or over 30 % of them repeated.
    * ``kept``: neither base_failed nor outside the compression bands.

    A null or empty text has no words and is not kept. Nothing else about a row
    matters, so repeated rows get equal results and other columns stay untouched.
    """
    return F.arrow_udf(_measure, QUALITY_TYPE)(text)


def _measure(texts: pa.Array) -> pa.Array:
    packer = zstandard.ZstdCompressor(level=3)
    parts = [_measure_slice(part, packer) for part in scan(texts, SPACED_WORDS)]
    n_dup_lines = np.array([_repeated_lines(t) for t in texts.to_pylist()], np.int64)
    n_words, word_chars, n_symbols, n_repeat, ratio, bad = (
        np.concatenate([p[k] for p in parts]) if parts else np.zeros(0) for k in range(6)
    )
    base_failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEATED_PERCENT * n_words)
    low, high = _bands(np.concatenate([p[6] for p in parts]) if parts else np.zeros(0))
    kept = ~base_failed & (ratio >= low) & (ratio <= high) & (bad <= BAD_CHUNK_SHARE)
    whole = lambda values: pa.array(values.astype(np.int64))
    return pa.StructArray.from_arrays(
        [
            whole(n_words), whole(word_chars), whole(n_symbols), whole(n_dup_lines), whole(n_repeat),
            pa.array(ratio, pa.float64(), mask=np.isnan(ratio)), pa.array(bad, pa.float64()),
            pa.array(base_failed.astype(bool)), pa.array(kept.astype(bool)),
        ],
        ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio", "bad_chunk_share", "base_failed", "kept"],
    )


def _measure_slice(part: Slice, packer: zstandard.ZstdCompressor) -> tuple[np.ndarray, ...]:
    in_word = SPACED_WORDS[part.data] & ((part.data & 0xC0) != 0x80)  # one byte for each character
    n_bytes = np.diff(part.offsets)
    ratio, bad = np.full(len(n_bytes), np.nan), np.zeros(len(n_bytes))
    for k, (start, size) in enumerate(zip(part.offsets[:-1], n_bytes)):
        if size:
            text = part.data[start : start + size].tobytes()
            ratio[k] = len(packer.compress(text)) / size
            chunks = [text[at : at + CHUNK_BYTES] for at in range(0, size, CHUNK_BYTES)] if size > CHUNK_BYTES else []
            if chunks:
                sizes = np.array([len(c) for c in chunks])
                ratios = np.array([len(packer.compress(c)) for c in chunks]) / sizes
                low, high = _bands(sizes)
                bad[k] = np.mean((ratios < low) | (ratios > high))
    return part.n_words, part.per_text(in_word), part.per_text(_SYMBOLS[part.data]), _repeated_words(part), ratio, bad, n_bytes


def _bands(n_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.searchsorted([b[0] for b in RATIO_BANDS], n_bytes, "left")
    return np.array([b[1] for b in RATIO_BANDS])[at], np.array([b[2] for b in RATIO_BANDS])[at]


def _repeated_words(part: Slice) -> np.ndarray:
    """Words of each text that lie in a window of words which the text holds twice or more."""
    at, grams = gram_hashes(word_hashes(part), part.bounds, REPEAT_WINDOW)
    text = np.searchsorted(part.bounds, at, "right") - 1
    _, which, counts = np.unique(mix(grams + text.astype(np.uint64)), return_inverse=True, return_counts=True)
    repeated = at[counts[which] > 1]
    steps = np.zeros(int(part.bounds[-1]) + 1, np.int64)
    np.add.at(steps, repeated, 1)
    np.add.at(steps, repeated + REPEAT_WINDOW, -1)
    covered = np.concatenate(([0], np.cumsum(np.cumsum(steps[:-1]) > 0)))
    return covered[part.bounds[1:]] - covered[part.bounds[:-1]]


def _repeated_lines(text: str | None) -> int:
    lines = [line for line in (text or "").split("\n") if line.strip(_LINE_BLANKS)]
    return len(lines) - len(set(lines))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return documents.select("doc_id", text_quality("text").alias("quality")).select("doc_id", "quality.*")


def keep_good_documents(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents that pass the quality rules, unchanged.

    Null and empty texts fail. Only the text is judged, so rows without an id and repeated rows are treated like any other.
    """
    return documents.filter(text_quality("text")["kept"])
