"""Token ids of whole texts from a byte-level BPE tokenizer that sees each distinct word once.

A text of Latin letters, digits, ASCII signs and white space is cut into words here,
as the tokenizer would cut it. Of any other text, only the pieces between single
spaces that hold other characters go to the tokenizer whole.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer

from cardlake.llm.pieces import cut

#: Distinct words remembered by a worker before it starts anew.
REMEMBERED = 1_000_000
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
_PLAIN = re.compile(rf"[ -~\n{_LETTERS}]*")
_WORDS = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{_LETTERS}]+| ?[0-9]+| ?[^ \n0-9{_LETTERS}]+|[ \n]+(?![^ \n])|[ \n]+")


def _byte_letters() -> dict[int, str]:
    """What the vocabulary writes for each character of plain texts: one visible letter a byte."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)).difference(visible))
    letters = dict(zip(visible + hidden, map(chr, visible + list(range(256, 256 + len(hidden))))))
    return {c: "".join(letters[b] for b in chr(c).encode()) for c in range(0x250)}


def _cuts_like_here(tokenizer: str) -> bool:
    """Whether the tokenizer's file states the usual byte-level words and plain merges within them."""
    own = json.loads(tokenizer)
    before, model = own["pre_tokenizer"] or {}, own["model"]
    return (before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
            and model["type"] == "BPE" and not any(model.get(x) for x in ("dropout", "continuing_subword_prefix", "end_of_word_suffix"))
            and own["normalizer"] is None and all(x["special"] for x in own["added_tokens"]))


class Remembered(dict):
    """Values of ``learn`` by key; when full, it starts anew."""

    def __init__(self, learn: Callable[[str], bytes]):
        super().__init__()
        self.learn = learn

    def __missing__(self, key: str) -> bytes:
        value = self.learn(key)
        if len(self) >= REMEMBERED:
            self.clear()
        self[key] = value
        return value


class WordEncoder:
    """``ids`` gives a text's token ids as bytes of the integer type ``kind``."""

    def __init__(self, tokenizer: str, kind: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model = self.tokenizer.model
        self.codes = [x.tobytes() for x in np.arange(self.tokenizer.get_vocab_size(), dtype=kind)]
        self.plain = _PLAIN.fullmatch if _cuts_like_here(tokenizer) else lambda text: None
        self.letters = _byte_letters()
        self.words = Remembered(self._word)
        self.pieces = Remembered(self._piece)

    def _word(self, word: str) -> bytes:
        return b"".join([self.codes[x.id] for x in self.model.tokenize(word.translate(self.letters))])

    def _piece(self, piece: str) -> bytes:
        if self.plain(piece):
            return b"".join(map(self.words.__getitem__, _WORDS.findall(piece)))
        return b"".join([self.codes[x] for x in self.tokenizer.encode(piece, add_special_tokens=False).ids])

    def ids(self, text: str | None) -> bytes:
        """The ids of the whole text; none for null or an empty text."""
        text = text or ""
        if self.plain(text):
            return self._piece(text)
        first, *later = cut(text)
        return self.pieces[first] + b"".join([self.pieces[" " + x] for x in later])
