"""Encoding texts through their distinct pieces.

A text may be cut before each single space that stands between two characters
that are not white space: byte-level tokenizers start a new word there in any
case. Most pieces recur, so each distinct one is encoded once and remembered.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

_UNEVEN = re.compile(r"^ | (?:\s|$)|[^\S ] ")
_RARE_SPACE = re.compile(r"[^\S \n]")
_CUT = re.compile(r"(?<=\S)(?= \S)")
#: Distinct pieces remembered by a worker before it starts anew.
REMEMBERED = 600_000
#: Characters of text whose new pieces are encoded together.
SLICE = 16_000_000


def cut(text: str) -> list[str]:
    """The pieces of a text; all but the first without the space that begins them."""
    parts = text.split(" ")
    # Two spaces in a row, or one at an end, leave an empty part.
    even = text == "" or not ("" in parts or " \n" in text or "\n " in text)
    if even and not (_RARE_SPACE.search(text) and _UNEVEN.search(text)):
        return parts
    first, *others = _CUT.split(text)
    return [first, *(x[1:] for x in others)]


class PieceEncoder:
    """Token ids of whole texts as bytes; ``encode`` gives those of each of many distinct pieces."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]]):
        self.encode = encode
        self.first: dict[str, bytes] = {}
        self.later: dict[str, bytes] = {}  # without the space that begins them

    def _learn(self, known: dict[str, bytes], pieces: set[str], before: str) -> None:
        new = list(pieces)
        known.update(zip(new, self.encode([before + x for x in new])))

    def texts(self, texts: Sequence[str | None]) -> Iterator[bytes]:
        """The ids of each text; of null as of an empty text, none."""
        start = size = 0
        for end, text in enumerate(texts, 1):
            size += len(text or "")
            if size > SLICE or end == len(texts):
                yield from self._slice([x or "" for x in texts[start:end]])
                start, size = end, 0

    def _slice(self, texts: list[str]) -> Iterator[bytes]:
        if len(self.first) + len(self.later) > REMEMBERED:
            self.first, self.later = {}, {}
        first, later = set(), set()
        for text in texts:
            start, *others = cut(text)
            if start not in self.first:
                first.add(start)
            later.update(set(others).difference(self.later))
        self._learn(self.first, first, "")
        self._learn(self.later, later, " ")
        for text in texts:
            start, *others = cut(text)
            yield self.first[start] + b"".join(map(self.later.__getitem__, others))


def id_lists(encoded: Sequence[bytes], dtype: str) -> pa.ListArray:
    """Ids held as bytes of ``dtype`` as an Arrow array of integer lists."""
    width = np.dtype(dtype).itemsize
    offsets = np.cumsum([0, *(len(x) // width for x in encoded)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), dtype).astype(np.int32)))
