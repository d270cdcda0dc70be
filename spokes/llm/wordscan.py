"""Words and word n-grams of whole Arrow text columns, found and hashed in numpy.

Texts are handled as UTF-8 bytes. A word is a run of bytes from a given set, so
any word rule whose separators are ASCII characters is exact. A column is cut
into slices of about ``SLICE_BYTES``, which bounds the memory of a task; a text
is never split. Hashes have 64 bits: two different words or n-grams share one
with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_GRAM_BASE = np.uint64(0xC2B2AE3D27D4EB4F)
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def byte_set(*ranges: tuple[int, int], inverse: bool = False) -> np.ndarray:
    """Boolean table over the 256 byte values; ``ranges`` include both ends."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return ~table if inverse else table


#: Words separated by space, tab, line feed, vertical tab, form feed or carriage return.
SPACED_WORDS = byte_set((0x20, 0x20), (0x09, 0x0D), inverse=True)
#: Words of ASCII letters and digits and all characters beyond ASCII.
ALNUM_WORDS = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F), inverse=True)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class Slice:
    """Some consecutive texts of a column: their bytes, borders and words."""

    first: int  # row of the first text
    data: np.ndarray  # bytes of all texts, one after the other
    offsets: np.ndarray  # where each text begins in data; one more for the end
    starts: np.ndarray  # where each word begins in data
    ends: np.ndarray  # one past each word's last byte
    bounds: np.ndarray  # index of each text's first word; one more for the end

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.bounds)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of the flags, one per byte, are set in each text."""
        sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


def scan(column: pa.Array, word_bytes: np.ndarray, lower: bool = False, slice_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into slices and find their words; null counts as empty.

    ``lower`` turns A-Z into a-z first and leaves all other characters alone.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, at, data = column.buffers()
    borders = np.frombuffer(at, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(borders, borders[row] + slice_bytes, "right")) - 1)
        part = data[borders[row] : borders[last]]
        yield _with_words(row, _LOWER[part] if lower else part, borders[row : last + 1] - borders[row], word_bytes)
        row = last


def _with_words(first: int, data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Slice:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    own = inside[1:-1]
    starts = np.flatnonzero(own & (~inside[:-2] | border[:-1]))
    ends = np.flatnonzero(own & (~inside[2:] | border[1:])) + 1
    return Slice(first, data, offsets, starts, ends, np.searchsorted(starts, offsets))


def run_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every run, one run after the other."""
    return np.arange(int(lengths.sum())) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the splitmix64 finaliser)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(part: Slice) -> np.ndarray:
    """A 64-bit hash of each word of the slice."""
    lengths = part.ends - part.starts
    if not len(lengths):
        return np.zeros(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    codes = _BYTE_CODES[part.data[within + np.repeat(part.starts, lengths)]]
    powers = np.cumprod(np.full(int(lengths.max()), _BASE))
    return mix(np.add.reduceat(codes * powers[within], first))


def gram_hashes(hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words that lie in one text, and the index of each run's first word."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    weights = np.cumprod(np.full(n, _GRAM_BASE))
    grams = np.zeros(count, np.uint64)
    for k in range(n):
        grams += hashes[k : k + count] * weights[k]
    text_end = np.repeat(bounds[1:], np.diff(bounds))[:count]
    at = np.flatnonzero(np.arange(n, count + n) <= text_end)
    return at, mix(grams[at])


def hash_words(words: list[str], n: int) -> np.ndarray:
    """Hashes of the n-grams of one list of words, equal to those of a scanned text."""
    part = next(scan(pa.array([" ".join(words)]), SPACED_WORDS))
    return gram_hashes(word_hashes(part), part.bounds, n)[1]
