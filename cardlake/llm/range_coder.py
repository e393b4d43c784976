"""Static range asymmetric numeral systems over interleaved lanes, in numpy.

Symbols are dealt to the lanes in turn; one step codes a symbol of every lane, so
each numpy call works on all of them. The state of all lanes is noted at every
checkpoint, and decoding starts at all checkpoints of a block at once.
"""

from __future__ import annotations

import numpy as np

U64 = np.uint64
LANES = 1024
#: Steps between checkpoints.
STRIDE = 64
_LOW = U64(1 << 31)


class FrequencyTable:
    """Symbol frequencies scaled to a power of two; each symbol that occurs keeps at least 1."""

    def __init__(self, symbols: np.ndarray, counts: np.ndarray):
        order = np.argsort(symbols)
        self.symbols, counts = np.asarray(symbols)[order], np.asarray(counts, np.float64)[order]
        self.bits = max(12, int(np.ceil(np.log2(len(counts) + 1))) + 2)
        free = (1 << self.bits) - len(counts)
        sizes = 1 + np.floor(counts / counts.sum() * free).astype(np.int64)
        sizes[counts.argmax()] += (1 << self.bits) - sizes.sum()
        self.sizes = sizes.astype(U64)
        self.starts = np.cumsum(self.sizes, dtype=U64) - self.sizes
        self.slots = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)

    def encode(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(words, lane states at each checkpoint, words before each checkpoint) of a block of symbols."""
        steps = -(-len(values) // LANES)
        at = np.full(steps * LANES, int(self.sizes.argmax()), np.int64)
        at[: len(values)] = np.searchsorted(self.symbols, values)
        at = at.reshape(steps, LANES)
        bits, shift = U64(self.bits), U64(63 - self.bits)
        state = np.full(LANES, _LOW)
        words, states, sizes = [], [], np.zeros(steps + 1, np.int64)
        for step in range(steps - 1, -1, -1):
            size = self.sizes[at[step]]
            full = state >= size << shift
            words.append(state[full].astype(np.uint32))
            sizes[step + 1] = len(words[-1])
            state[full] >>= U64(32)
            quotient = state // size
            state = (quotient << bits) + (state - quotient * size) + self.starts[at[step]]
            if step % STRIDE == 0:
                states.append(state.copy())
        offsets = np.cumsum(sizes)[:-1:STRIDE]
        return np.concatenate(words[::-1] or [np.empty(0, np.uint32)]), np.array(states[::-1], U64), offsets

    def decode(self, words: np.ndarray, states: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` symbols of a block; all its checkpoints are decoded side by side."""
        steps = -(-n // LANES)
        found = np.empty((len(states), STRIDE, LANES), np.int32)
        state, next_word = states.reshape(-1, LANES).copy(), offsets.copy()
        words = np.append(words, np.uint32(0)).astype(U64)
        mask, bits = U64((1 << self.bits) - 1), U64(self.bits)
        for step in range(min(STRIDE, steps)):
            active = len(states) - (steps % STRIDE != 0 and step >= steps % STRIDE)
            own = state[:active]
            slot = own & mask
            symbol = self.slots[slot]
            found[:active, step] = symbol
            own = self.sizes[symbol] * (own >> bits) + slot - self.starts[symbol]
            low = own < _LOW
            place = np.cumsum(low, axis=1) - 1 + next_word[:active, None]
            own[low] = (own[low] << U64(32)) | words[place[low]]
            next_word[:active] += low.sum(axis=1)
            state[:active] = own
        return self.symbols[found.reshape(-1)[:n]]
