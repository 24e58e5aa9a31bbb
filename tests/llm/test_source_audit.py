"""Divergence of sources against plain Python, with exact whole numbers."""

from __future__ import annotations

import collections
import re

import numpy as np

from auditlens.llm import source_audit

SCHEMA = "doc_id long, text string, lang string, source string, term string, n int"


def plain_audit(rows, min_documents, top):
    groups, documents = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for _, text, lang, source, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        groups[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = set()
    for lang, used in documents.items():
        kept = [t for t, n in used.items() if n >= min_documents]
        sources = {s: c for (of, s), c in groups.items() if of == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // total for t in kept}

        def differ(a, b):
            return (a - b) ** 2 // (a + b)

        p, q = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), collections.Counter()))
        for source in sources:
            pairs = [(-sum(differ(p[source][t], p[s][t]) for t in kept), s) for s in sources if s != source]
            terms = [(-differ(p[source][t], q[t]), t) for t in kept if sources[source][t] and p[source][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


def test_matches_plain_python(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "SLICE_BYTES", 200)
    random = np.random.default_rng(3)
    words = ["The", "the", "ÉTÉ", "été", "a1b", "don't", "世界", "x-y", "zz\x7fz", "A b"]
    rows = [
        (n, " ".join(random.choice(words, random.integers(0, 30))), ["en", "de", "", None][n % 4], f"s{n % 7}" if n % 11 else None, "t", 1)
        for n in range(300)
    ]
    rows += [(None, None, None, None, None, None), (1, "", "fr", "empty", "t", 1), (1, "rare words", "fr", "other", "t", 1), (2, "the " * 50_000, "en", "s1", "t", 1)]
    found = source_audit.audit_sources(spark.createDataFrame(rows, SCHEMA), min_documents=5, top=3)
    assert {tuple(row) for row in found.collect()} == plain_audit(rows, 5, 3)
    assert ("fr", "empty", "pair", "other", 0, 1) in {tuple(row) for row in found.collect()}
    assert source_audit.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shares_are_exact_beyond_64_bits():
    total = 7 * 10**14 + 11
    counts = np.array([0, 1, 10**13 + 7, total - 2])
    assert source_audit.smoothed_shares(counts, np.int64(total)).tolist() == [1 + 10**9 * (int(c) + 2) // total for c in counts]
