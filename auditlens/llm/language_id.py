"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  An n-gram is bound from its
letters' vectors, each rotated by its place, by multiplying them; a text is
the sum of its n-grams' vectors, and a language the sum of its texts'
directions.  Unrelated n-grams are almost orthogonal, so the cosine between
a text and a language tells how far they share n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.llm.frames import whole_text

UNKNOWN = "und"
N = 3
SLOTS = 1024  # letters above U+03FF share the slots of their code point modulo SLOTS
BLOCK = 1 << 21  # characters encoded at once
LANGUAGES_AT_ONCE = 2000  # prototypes that a task holds


def _letter_slots() -> np.ndarray:
    # Per code point its letter's slot from 1 on; 0 for everything that is no letter.
    slots = np.zeros(0x110000, dtype=np.int64)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            slots[code] = ord(letter.lower()[0]) % SLOTS + 1
    return slots


class TextEncoder:
    """Turns texts into their hyperdimensional vectors."""

    def __init__(self, dimensions: int, seed: int):
        letters = np.random.default_rng(seed).choice(np.array([-1, 1], dtype=np.float32), (SLOTS + 1, dimensions))
        self._rotated = [np.roll(letters, place, axis=1) for place in range(N)]
        self._slots = _letter_slots()
        self.dimensions = dimensions

    def _grams(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        # Distinct n-grams with counts; white space and marks are one gap, in slot 0.
        found: dict[int, int] = {}
        for at in range(0, max(len(text), 1), BLOCK):
            points = np.frombuffer(f" {text[max(at - N, 0) : at + BLOCK]} ".encode("utf-32-le", "replace"), np.uint32)
            slots = self._slots[points]
            slots = slots[(slots > 0) | np.append(True, slots[:-1] > 0)]
            if len(slots) < N:
                continue
            codes = slots[:-2] * (SLOTS + 1) ** 2 + slots[1:-1] * (SLOTS + 1) + slots[2:]
            codes, counts = np.unique(codes, return_counts=True)
            if len(text) <= BLOCK:
                return codes, counts
            for code, n in zip(codes.tolist(), counts.tolist()):
                found[code] = found.get(code, 0) + n
        return np.array(list(found), np.int64), np.array(list(found.values()), np.int64)

    def directions(self, texts: list[str]) -> np.ndarray:
        """One vector of length 1 per text; all zeros for texts without letters."""
        grams = [self._grams(text) for text in texts]
        codes, column = np.unique(np.concatenate([g[0] for g in grams] or [np.zeros(0, np.int64)]), return_inverse=True)
        out, counts = np.zeros((len(texts), self.dimensions), np.float32), np.zeros((len(texts), len(codes)), np.float32)
        row = np.repeat(np.arange(len(texts)), [len(g[0]) for g in grams])
        counts[row, column] = np.concatenate([g[1] for g in grams]) if grams else 0
        for at in range(0, len(codes), 4096):
            part = codes[at : at + 4096]
            letters = part // (SLOTS + 1) ** 2, part // (SLOTS + 1) % (SLOTS + 1), part % (SLOTS + 1)
            vectors = self._rotated[2][letters[0]] * self._rotated[1][letters[1]] * self._rotated[0][letters[2]]
            out += counts[:, at : at + 4096] @ vectors
        lengths = np.linalg.norm(out, axis=1, keepdims=True)
        return np.divide(out, lengths, out=out, where=lengths > 0)


_encoders: dict[tuple[int, int], TextEncoder] = {}


def _encoder(dimensions: int, seed: int) -> TextEncoder:
    if (dimensions, seed) not in _encoders:
        _encoders[dimensions, seed] = TextEncoder(dimensions, seed)
    return _encoders[dimensions, seed]


def _groups(texts: pa.Array, size: int = 128) -> Iterator[tuple[int, list[str]]]:
    for at in range(0, len(texts), size):
        yield at, texts.slice(at, size).to_pylist()


def learn_languages(docs: DataFrame, text: str = "text", language: str = "lang", dimensions: int = 1024,
                    seed: int = 7) -> dict[str, np.ndarray]:
    """A prototype direction for each language of the labelled rows, learnt from all their whole texts.

    Each task sums the directions of its texts per language, so what comes
    to the driver is one vector for each language.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sums = _encoder(dimensions, seed).directions, {}
        for batch in batches:
            for at, texts in _groups(batch.column(1)):
                names = np.array(batch.column(0).slice(at, len(texts)).to_pylist(), dtype=object)
                vectors = encode(texts)
                for name in set(names.tolist()):
                    sums[name] = sums.get(name, 0) + vectors[names == name].sum(axis=0, dtype=np.float64)
        for name, vector in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * dimensions), pa.array(range(dimensions), pa.int32()), pa.array(vector, pa.float64())],
                ["language", "at", "value"],
            )

    labelled = docs.where(F.col(language).isNotNull()).select(F.col(language).cast("string"), whole_text(text))
    summed = labelled.mapInArrow(bundle, "language string, at int, value double").groupBy("language", "at").agg(F.sum("value").alias("value"))
    vectors = summed.groupBy("language").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("v"))
    found = vectors.select("language", F.col("v.value").cast("array<float>").alias("v")).toArrow()
    learnt = {}
    for batch in found.to_batches():
        learnt |= zip(batch["language"].to_pylist(), batch["v"].flatten().to_numpy().reshape(-1, dimensions))
    return {name: v / np.linalg.norm(v) for name, v in sorted(learnt.items()) if np.linalg.norm(v) > 0}


def _compare(rows: DataFrame, names: list[str], matrix: np.ndarray, dimensions: int, seed: int) -> DataFrame:
    """Give each text the nearest of these languages, if it is nearer than the one that it has."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(dimensions, seed).directions
        for batch in batches:
            languages, scores = batch.column(2).to_pylist(), batch.column(3).to_numpy().copy()
            for at, texts in _groups(batch.column(1)):
                vectors = encode(texts)
                cosines = vectors @ matrix
                best = cosines.argmax(axis=1)
                nearest = cosines[np.arange(len(best)), best]
                for k in np.flatnonzero(vectors.any(axis=1) & (nearest > scores[at : at + len(texts)])):
                    languages[at + k], scores[at + k] = names[best[k]], nearest[k]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(languages, pa.string()), pa.array(scores)], batch.schema.names)

    return rows.mapInArrow(compare, rows.schema)


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray], id_column: str = "doc_id",
                      text: str = "text", dimensions: int = 1024, seed: int = 7) -> DataFrame:
    """``doc_id, lang_pred, score``: the language whose prototype is nearest to the whole text.

    ``score`` is the cosine, with negative values as 0.  Texts that are null
    or have no letter are ``und`` with score 0, as all texts are without
    prototypes; of equally near languages the first by name is given.  Rows
    are judged one by one, whatever their id, and other columns are ignored.
    Texts are compared with ``LANGUAGES_AT_ONCE`` prototypes at a time.
    """
    names = list(prototypes)
    rows = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), whole_text(text).alias("text"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(-2.0).alias("score")
    )
    for at in range(0, len(names), LANGUAGES_AT_ONCE):
        some = names[at : at + LANGUAGES_AT_ONCE]
        rows = _compare(rows, some, np.array([prototypes[n] for n in some], np.float32).T, dimensions, seed)
    return rows.select("doc_id", "lang_pred", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))
