"""Hashes of the words and word runs of many texts at once, in numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z lower-cased. The bytes of a batch are hashed
in one pass: each byte's random 64-bit value is weighted by a power of an odd
base, a running sum gives every prefix, and the difference of two prefixes times
the inverse power gives the hash of the word between them, wherever it stands.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bytes of text hashed at a time; a longer text makes a slice of its own.
SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True

_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) | U64(1)
_CODES[65:91] = _CODES[97:123]
_CODES[SPACE] = 0

_powers: dict[str, np.ndarray] = {}


def _power_table(name: str, base: int, size: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < size:
        table = np.full(size, base, U64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= 4 * SLICE_BYTES:
            _powers[name] = table
    return table


def mixed(x: np.ndarray) -> np.ndarray:
    """A copy of ``x`` with every input bit spread over all 64 output bits."""
    x = x ^ (x >> U64(32))
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    return x


def text_slices(texts: Sequence[str | None], most: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(index of the first text, their UTF-8 bytes) in slices of about ``most`` bytes; null counts as empty."""
    first, size, held = 0, 0, []
    for i, text in enumerate(texts):
        raw = text.encode("utf-8", "replace") if text else b""
        if held and size + len(raw) > most:
            yield first, held
            first, size, held = i, 0, []
        held.append(raw)
        size += len(raw) + 1
    if held:
        yield first, held


def word_spans(raw: Sequence[bytes], breaks: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of texts joined by spaces: their bytes, each word's start and end, and each text's first word (one more at the end)."""
    data = np.frombuffer(b" " + b" ".join(raw) + b" ", np.uint8)
    gap = breaks[data]
    edge = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    starts, ends = edge[::2], edge[1::2]
    offsets = np.cumsum([1, *(len(x) + 1 for x in raw)])
    return data, starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = _CODES) -> np.ndarray:
    """A 64-bit hash of each span of ``data``; equal spans have equal hashes wherever they stand."""
    weighted = codes[data]
    weighted *= _power_table("up", _BASE, len(data))[: len(data)]
    total = np.cumsum(weighted, dtype=U64)
    found = total[ends - 1] - total[starts - 1]
    found *= _power_table("down", _INVERSE, len(data))[starts]
    return mixed(found)


def word_hashes(raw: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of ``raw`` in order, and where each text's words begin (one more at the end)."""
    data, starts, ends, first = word_spans(raw)
    return (span_hashes(data, starts, ends) if len(starts) else np.empty(0, U64)), first


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; of fewer words, the whole sequence as one; of none, nothing."""
    width = min(width, len(words))
    if not width:
        return words
    found = words[: len(words) - width + 1].copy()
    for k in range(1, width):
        found *= U64(_BASE)
        found += words[k : len(words) - width + 1 + k]
    found += U64(width)
    return mixed(found)
