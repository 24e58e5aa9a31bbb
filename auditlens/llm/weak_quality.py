"""Quality classifier learnt from overlapping heuristics instead of labels.

Simple labellers each vote good, bad or nothing on a document.  Expectation
maximisation estimates how often each labeller votes what on good and on bad
documents, from nothing but how their votes coincide.  The resulting
posteriors label a sample of documents, on which a linear scorer of hashed
word shapes is trained; the scorer then judges every document.
"""

from __future__ import annotations

import math
import operator
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.llm.frames import whole_text

GOOD, BAD, NONE = "g", "b", "-"
BUCKETS = 1024
PRIOR_WORDS = 20
REPEATED = b"="  # the feature that counts words equal to the word before them


@cache
def _classes() -> np.ndarray:
    # Per code point one byte: A or a for a letter, 0 for a digit, a blank, the ASCII sign itself, or ~.
    table = np.full(0x110000, ord("~"), np.uint8)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            table[code] = ord("A" if c.isupper() else "a")
        elif c.isdigit():
            table[code] = ord("0")
        elif c.isspace():
            table[code] = ord(" ")
        elif 32 < code < 127:
            table[code] = code
    return table


def word_shapes(text: str) -> Counter:
    """Counts of the shapes of a text's words, runs of one class as one sign: ``Aa``, ``a,``, ``a***``."""
    classes = _classes()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    run = np.append(False, classes[1:] == classes[:-1])[: len(classes)] & np.isin(classes, (65, 97, 48))
    shapes = Counter(classes[~run].tobytes().split())
    words = text.split()
    shapes[REPEATED] = sum(map(operator.eq, words, islice(words, 1, None)))
    return shapes


_PLAIN = re.compile(rb"""["'(]*A?a(['-]A?a)*[.,;:?!)"']{0,2}""")
_MARKED = re.compile(rb"[#*$%&|<>~^_=+\\{}\[\]@/]")
_LOUD = re.compile(rb"A[^a]*")


def cast_votes(shapes: Counter) -> str:
    """One letter for each labeller: good, bad or no vote."""
    n = max(1, sum(shapes.values()) - shapes[REPEATED])

    def share(matches) -> float:
        return sum(c for s, c in shapes.items() if s != REPEATED and matches(s)) / n

    plain, marked, loud = share(_PLAIN.fullmatch), share(_MARKED.search), share(_LOUD.fullmatch)
    repeated = shapes[REPEATED] / n
    odd = marked + loud + repeated
    rules = (
        (plain < 0.6, plain > 0.9),
        (marked > 0.15, marked < 0.01),
        (loud > 0.4, loud < 0.15),
        (repeated > 0.3, repeated < 0.03),
        (odd > 0.4, odd < 0.1),
        (plain - repeated < 0.5, plain - repeated > 0.85),
    )
    return "".join(BAD if bad else GOOD if good else NONE for bad, good in rules)


def estimate_posteriors(patterns: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """The probability that a document is good, for each pattern of votes.

    ``patterns`` counts the documents with each pattern.  A document with a
    bad vote is first guessed to be bad.  Each round then re-estimates the
    share of good documents and what each labeller votes on either class,
    with one vote of each kind added so that none is ruled out.
    """
    good = {p: 0.1 if BAD in p else 0.9 for p in patterns}
    total = sum(patterns.values())
    for _ in range(rounds):
        logs = {}
        for side, belief in ((GOOD, good), (BAD, {p: 1 - g for p, g in good.items()})):
            size = sum(n * belief[p] for p, n in patterns.items())
            votes: Counter = Counter()
            for p, n in patterns.items():
                for labeller in enumerate(p):
                    votes[labeller] += n * belief[p]
            logs[side] = {
                p: math.log((size + 1) / (total + 2)) + sum(math.log((votes[v] + 1) / (size + 3)) for v in enumerate(p))
                for p in patterns
            }
        after = {p: 1 / (1 + math.exp(min(700.0, logs[BAD][p] - logs[GOOD][p]))) for p in patterns}
        moved = max((abs(after[p] - good[p]) for p in patterns), default=0)
        good = after
        if moved < 1e-6:
            break
    return good


def _hashed(shapes: Counter) -> dict[int, float]:
    n = max(1, sum(shapes.values()) - shapes[REPEATED])
    out: dict[int, float] = {}
    for shape, count in shapes.items():
        if count:
            bucket = zlib.crc32(shape) % BUCKETS
            out[bucket] = out.get(bucket, 0.0) + count / n
    return out


@dataclass(frozen=True)
class QualityScorer:
    """A linear scorer over the hashed shares of word shapes.

    Shares of a few words say little, so the log-odds start from the
    corpus's own, ``prior``, which weighs as much as ``PRIOR_WORDS`` words.
    """

    weights: np.ndarray
    bias: float
    prior: float = 0.0

    def score(self, text: str) -> float:
        """The probability that a text is good; 0 without words."""
        shapes = word_shapes(text)
        if not any(shapes.values()):
            return 0.0
        n = sum(shapes.values()) - shapes[REPEATED]
        z = self.bias + sum(self.weights[bucket] * share for bucket, share in _hashed(shapes).items())
        z = (n * z + PRIOR_WORDS * self.prior) / (n + PRIOR_WORDS)
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, z))))


def fit_scorer(rows: np.ndarray, good: np.ndarray, steps: int = 500, rate: float = 5.0, decay: float = 1e-4) -> QualityScorer:
    """Logistic regression on posterior labels, each class weighing the same."""
    weights, bias = np.zeros(rows.shape[1]), 0.0
    balance = good / max(good.sum(), 1e-9) + (1 - good) / max((1 - good).sum(), 1e-9)
    balance /= balance.sum()
    for _ in range(steps):
        error = (1 / (1 + np.exp(-(rows @ weights + bias))) - good) * balance
        weights -= rate * (rows.T @ error + decay * weights)
        bias -= rate * error.sum()
    return QualityScorer(weights, float(bias))


def train_quality_scorer(docs: DataFrame, text: str = "text", sample: int = 5_000) -> QualityScorer:
    """Learn a scorer from the documents alone.

    The patterns of votes (a few hundred at most) are counted over all
    documents.  The scorer is fitted on about ``sample`` documents, which the
    hash of their text chooses.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(cast_votes(shapes) for t in batch.column(0) if any((shapes := word_shapes(t.as_py())).values()))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["votes", "n"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = [s for t in batch.column(0) if any((s := word_shapes(t.as_py())).values())]
            hashed = [_hashed(s) for s in shapes]
            yield pa.RecordBatch.from_arrays(
                [pa.array([cast_votes(s) for s in shapes], pa.string()), pa.array([list(h) for h in hashed], pa.list_(pa.int32())),
                 pa.array([list(h.values()) for h in hashed], pa.list_(pa.float64()))],
                ["votes", "buckets", "shares"],
            )

    texts = docs.select(whole_text(text).alias("text"))
    counted = texts.mapInArrow(vote, "votes string, n long").groupBy("votes").agg(F.sum("n").alias("n")).collect()
    patterns = {r["votes"]: r["n"] for r in counted}
    posteriors = estimate_posteriors(patterns)
    share = min(1.0, sample / max(1, sum(patterns.values())))
    chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))
    # Many copies of one text may be chosen together, so the bound is held by a limit too.
    rows = chosen.distinct().mapInArrow(describe, "votes string, buckets array<int>, shares array<double>").limit(2 * sample).collect()
    matrix, good = np.zeros((len(rows), BUCKETS)), np.array([posteriors[r["votes"]] for r in rows])
    for at, row in enumerate(rows):
        matrix[at, row["buckets"]] = row["shares"]
    all_good = sum(n * posteriors[p] for p, n in patterns.items())
    odds = (all_good + 1) / (sum(patterns.values()) - all_good + 1)
    return replace(fit_scorer(matrix, good), prior=math.log(odds))


def quality_column(scorer: QualityScorer, text: str = "text"):
    """The scorer as a column over whole texts; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(scorer.score).astype("float64")

    return score(whole_text(text))


def score_quality(docs: DataFrame, id_column: str = "doc_id", text: str = "text", at_least: float = 0.5) -> DataFrame:
    """``doc_id, quality, kept`` for every document, judged by a scorer learnt from them.

    ``quality`` is the probability that the document is good, and ``kept``
    tells whether it reaches ``at_least``.  Null and empty texts, and texts
    of white space, have quality 0.  Repeated rows and null ids are judged
    row by row; an empty table gives no rows; other columns are ignored.
    """
    scorer = train_quality_scorer(docs, text)
    scored = docs.select(F.col(id_column).alias("doc_id"), quality_column(scorer, text).alias("quality"))
    return scored.withColumn("kept", F.col("quality") >= at_least)


def keep_good_documents(docs: DataFrame, text: str = "text", at_least: float = 0.5) -> DataFrame:
    """The documents that a scorer learnt from them accepts, with all their columns."""
    return docs.where(quality_column(train_quality_scorer(docs, text), text) >= at_least)
