"""Token ids of whole texts by way of their pre-tokens.

A byte-level BPE tokenizer works on each match of its split pattern alone. So the ids of a
pre-token are worked out once and remembered, and a text is put together from them, which gives
the same ids as the whole text in a fraction of the time.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

#: Split pattern of the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pre-tokens that a task remembers, half of them for long, and their greatest length: about 170 bytes each.
REMEMBERED = 600_000
REMEMBERED_LENGTH = 40
#: Texts are encoded together up to about so many characters.
GROUP_CHARACTERS = 1 << 20


@lru_cache(maxsize=4)
def splitter(pattern: str) -> Callable[[str], list[str]]:
    """A function that gives all matches of a pattern in a text.

    For the public pattern, texts without characters beyond the basic plane (emoji, mostly) go through the standard
    library's ``re``, with its character classes spelled out. The matches are the same, in half the time.
    """
    whole = regex.compile(pattern).findall
    if pattern != SPLIT_PATTERN:
        return whole
    plane = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    kind = {c: "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in regex.findall(f"{c}+", plane)) for c in (r"\p{L}", r"\p{N}", r"\s")}
    space = kind[r"\s"]
    spelled = pattern.replace(r"[^\s\p{L}\p{N}]", f"[^{''.join(kind.values())}]").replace(r"\S", f"[^{space}]")
    for name, characters in kind.items():
        spelled = spelled.replace(name, f"[{characters}]")
    common = re.compile(spelled).findall
    beyond = re.compile("[\U00010000-\U0010ffff]").search
    return lambda text: common(text) if text.isascii() or not beyond(text) else whole(text)


class PreTokenEncoder:
    """Encodes string columns; ``encode_words`` gives the ids of each of a list of pre-tokens as native 32-bit integers.

    A text that contains one of ``marks`` goes to ``encode_words`` whole, as such a mark ends a pre-token.
    """

    def __init__(self, encode_words: Callable[[list[str]], Sequence[bytes]], pattern: str = SPLIT_PATTERN, marks: Sequence[str] = ()):
        self.encode_words = encode_words
        self.split = splitter(pattern)
        self.marks = tuple(marks)
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def encode(self, texts: pa.Array, end: Sequence[int] = ()) -> pa.Array:
        """The ids of each text as a list array, followed by ``end``; a null text counts as empty."""
        packed, held, size = [], [], 0
        for text in texts:
            text = text.as_py() or ""
            held.append([text] if any(mark in text for mark in self.marks) else self.split(text))
            size += len(text)
            if size > GROUP_CHARACTERS:
                packed += self._pack(held, end)
                held, size = [], 0
        packed += self._pack(held, end)
        offsets = np.cumsum([0, *map(len, packed)]) // 4
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(np.frombuffer(b"".join(packed), np.int32)))

    def _pack(self, texts: list[list[str]], end: Sequence[int]) -> list[bytes]:
        """Put texts together from remembered pre-tokens.

        When half of the room is used up, those met since the last time are kept for one more, and older ones go. So
        common pre-tokens stay, and those that came once are forgotten.
        """
        if len(self.known) > REMEMBERED // 2:
            self.earlier, self.known = self.known, {}
        missing = set().union(*texts).difference(self.known)
        again = missing & self.earlier.keys()
        self.known.update((word, self.earlier[word]) for word in again)
        new = list(missing - again)
        self.known.update(zip(new, self.encode_words(new)))
        last = array("i", end).tobytes()
        packed = [b"".join(map(self.known.__getitem__, words)) + last for words in texts]
        for word in new:
            if len(word) > REMEMBERED_LENGTH:
                del self.known[word]
        return packed
