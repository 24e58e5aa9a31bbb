"""Document fingerprints after I-Match: hashes of the terms that say what a text is about.

Only terms within a band of document frequency count: very common ones tell
nothing, and very rare ones are often slips.  A text's distinct terms are
sorted and hashed, not once but for each of several random subsets of the
lexicon.  An edit changes the hashes of the subsets that hold a changed term
and leaves the others, so the share of equal hashes tells how alike two texts
are.

A subset must hold a term or so of a text to be of use, so subsets come in
sizes: on level n, each holds one in 2**n of all terms.  A text is hashed on the
two levels that fit its number of terms.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.llm.frames import whole_text

SUBSETS = 48
WIDTH = 4 * SUBSETS  # four hex digits for each subset
MIN_TERMS = 8
COUNTED = 500_000  # terms a task counts before it passes the counts on
_RANDOM = np.random.default_rng(11)
_FACTORS = (_RANDOM.integers(0, 1 << 63, SUBSETS, np.uint64) | np.uint64(1))[:, None]
_TERM = re.compile(r"\w+")


def distinct_terms(text: str) -> set[str]:
    return set(_TERM.findall(text.lower()))


def term_hash(term: str) -> int:
    return int.from_bytes(blake2b(term.encode("utf-8", "replace"), digest_size=8).digest(), "little")


def learn_lexicon(docs: DataFrame, text: str = "text", min_share: float = 0.001, max_share: float = 0.02) -> list[str]:
    """The terms that at least ``min_share`` and at most ``max_share`` of all documents use.

    Their number is at most the mean number of distinct terms in a document
    divided by ``min_share``, however large the corpus is.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for body in batch.column(0):
                counts.update(distinct_terms(body.as_py()))
                if len(counts) > COUNTED:
                    yield _counted(counts)
        yield _counted(counts)

    def _counted(counts: Counter[str]) -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["term", "n"])
        counts.clear()
        return batch

    documents = docs.count()
    found = docs.select(whole_text(text)).mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
    in_band = found.where(F.col("n").between(min_share * documents, max_share * documents))
    return sorted(row["term"] for row in in_band.select("term").collect())


def fingerprint(text: str, lexicon: dict[str, int]) -> str:
    """The text's level and its subsets' hashes in hex; an empty string for texts without terms.

    ``lexicon`` gives the hash of each of its terms.  A text with fewer than
    ``MIN_TERMS`` of them is judged by all its terms.
    """
    terms = distinct_terms(text)
    hashes = [lexicon[term] for term in terms if term in lexicon]
    if len(hashes) < MIN_TERMS:
        hashes = [term_hash(term) for term in terms]
    if not hashes:
        return ""
    sorted_terms = np.unique(np.array(hashes, np.uint64))
    level = len(sorted_terms).bit_length()
    sums, held = np.zeros((2, SUBSETS), np.uint64), np.zeros((2, SUBSETS), bool)
    for at in range(0, len(sorted_terms), 8192):
        part = sorted_terms[None, at : at + 8192]
        drawn = part * _FACTORS
        drawn ^= drawn >> np.uint64(32)
        drawn *= _FACTORS
        for k in range(2):
            chosen = drawn >> np.uint64(64 - level - k) == 0
            sums[k] += np.where(chosen, part, np.uint64(0)).sum(axis=1, dtype=np.uint64)
            held[k] |= chosen.any(axis=1)
    # 0 says that a subset holds none of the text's terms.
    short = np.where(held, (sums ^ (sums >> np.uint64(31))) % np.uint64(0xFFFF) + np.uint64(1), 0)
    return f"{level:02d}" + short.astype(">u2").tobytes().hex()


def add_fingerprints(docs: DataFrame, lexicon: list[str], texts: dict[str, str]) -> DataFrame:
    """The rows with a fingerprint in place of each text: ``texts`` maps text columns to fingerprint columns.

    Equal texts have equal fingerprints; null counts as empty.  Every row is
    answered, repeated ones too, and all other columns are kept.
    """
    hashes = {term: term_hash(term) for term in lexicon}
    others = [name for name in docs.columns if name not in texts]

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Neighbouring rows often hold the same text.
        of = lru_cache(maxsize=8)(lambda text: fingerprint(text, hashes))
        for batch in batches:
            columns = [pa.array([of(text.as_py()) for text in batch.column(name)], pa.string()) for name in texts]
            yield pa.RecordBatch.from_arrays([*columns, *(batch.column(name) for name in others)], [*texts.values(), *others])

    schema = ", ".join([*(f"`{name}` string" for name in texts.values()), *(f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in others)])
    return docs.select(*[whole_text(name).alias(name) for name in texts], *others).mapInArrow(replace, schema)


def likeness(a: str, b: str) -> Column:
    """How alike the texts behind two fingerprint columns are, from 0 to 1.

    It is the share of equal hashes among the subsets that hold a term of
    either text.  Texts whose numbers of terms differ so much that they have no
    level in common are not alike.
    """
    level = f"greatest(int(left({a}, 2)), int(left({b}, 2)))"

    def hash_at(column: str) -> str:
        return f"substring({column}, 3 + {WIDTH} * ({level} - int(left({column}, 2))) + 4 * k, 4)"

    pairs = f"filter(transform(sequence(0, {SUBSETS - 1}), k -> struct({hash_at(a)} AS x, {hash_at(b)} AS y)), p -> p.x != '0000' OR p.y != '0000')"
    share = f"aggregate({pairs}, struct(0 AS same, 0 AS n), (s, p) -> struct(s.same + int(p.x = p.y) AS same, s.n + 1 AS n), s -> IF(s.n = 0, 0D, s.same / s.n))"
    return F.expr(
        f"CASE WHEN {a} = {b} THEN 1D WHEN {a} = '' OR {b} = '' OR abs(int(left({a}, 2)) - int(left({b}, 2))) > 1 THEN 0D ELSE {share} END"
    )
