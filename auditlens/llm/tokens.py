"""Encoding whole texts with a public tokenizer inside Spark tasks."""

from __future__ import annotations

import os
import struct
from itertools import islice

WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_file(folder: str | None = None, name: str = WORD_TOKENIZER) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON text, which travels to the executors with the task."""
    with open(path, encoding="utf-8") as file:
        return file.read()


# Byte-level BPE writes a byte as its Latin-1 character, or from U+0100 on where that isn't visible.
_HIDDEN = [b for b in range(256) if b < 33 or 127 <= b <= 160 or b == 173]
_BYTE_LETTERS = {byte: 256 + n for n, byte in enumerate(_HIDDEN)}


class WordEncoder:
    """Encodes texts word by word and remembers the words it has seen.

    It serves tokenizers that drop white space and never merge across it, as
    word-level BPE with word ends does: the ids of a text are then the ids
    of its words in order.  Ids are kept as little-endian unsigned 32-bit
    bytes, so a text is encoded by joining its words' bytes.

    Plain words (Latin letters, perhaps a final comma or full stop) can skip
    the tokenizer's slow normalisation where it only lowers their case; a
    probe tells whether it does.
    """

    def __init__(self, definition: str, remembered: int = 300_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenize = self._tokenizer.model.tokenize
        self._remembered = remembered
        self._ids: dict[str, bytes] = {"": b""}
        probe = ["Probing", "words.", "Été,"]
        self._plain = [self._encode_plain(w) for w in probe] == self._encode_words(probe)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [_as_bytes(e.ids) for e in encodings]

    def _encode_plain(self, word: str) -> bytes | None:
        lower = word.lower()
        letters, mark = (lower[:-1], lower[-1]) if lower[-1] in ",." else (lower, "")
        if not letters.isalpha() or max(letters) >= "\u0250":
            return None
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(_BYTE_LETTERS)
        ids = [token.id for token in self._tokenize(letters)]
        return _as_bytes(ids + [token.id for token in self._tokenize(mark)] if mark else ids)

    def _learn(self, words: list[str]) -> None:
        if len(self._ids) + len(words) > self._remembered:
            # The words met first are the frequent ones.
            self._ids = dict(islice(self._ids.items(), self._remembered // 2))
        others = []
        for word in words:
            ids = self._encode_plain(word) if self._plain else None
            if ids is None:
                others.append(word)
            else:
                self._ids[word] = ids
        self._ids.update(zip(others, self._encode_words(others)))

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        distinct = set(words)
        new = [word for word in distinct if word not in self._ids]
        if new:
            self._learn(new)
            forgotten = [word for word in distinct if word not in self._ids]
            if forgotten:
                self._ids.update(zip(forgotten, self._encode_words(forgotten)))
        return b"".join(map(self._ids.__getitem__, words))


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


_encoders: dict[int, WordEncoder] = {}


def encoder(definition: str) -> WordEncoder:
    """One encoder per tokenizer and Python worker, so that tasks share its words."""
    key = hash(definition)
    if key not in _encoders:
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]
