"""How far the sources of a language differ in their words.

Words are counted by Arrow kernels where the documents are read.  Counts of
the words that a language uses often enough are dealt to shards by word; each
shard holds its words' counts for all sources as a column of numbers per
source, and adds up what every two sources differ by.  All arithmetic is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.llm.frames import whole_text, written

GAPS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"  # a term is a run of ASCII letters and characters beyond ASCII
SHARDS = 256
CELLS_PER_SHARD = 500_000
SLICE_BYTES = 16 << 20
PARTS_OF = 1_000_000_000  # shares are whole numbers of billionths


def count_terms(batch: pa.RecordBatch) -> pa.Table:
    """``lang, source, term, n, docs`` of some documents given as ``lang, source, text``."""
    terms = pc.split_pattern_regex(pc.ascii_lower(batch.column(2)), pattern=GAPS)
    flat, document = pc.list_flatten(terms), pc.list_parent_indices(terms)
    real = pc.not_equal(flat, "")
    term, document = flat.filter(real).dictionary_encode(), document.filter(real)
    lang, source = (batch.column(k).dictionary_encode() for k in (0, 1))
    inside = pa.table({"document": document, "term": term.indices}).group_by(["document", "term"]).aggregate([([], "count_all")])
    labelled = pa.table({
        "lang": lang.indices.take(inside["document"]), "source": source.indices.take(inside["document"]),
        "term": inside["term"], "n": inside["count_all"],
    })
    counts = labelled.group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ([], "count_all")])
    return pa.table({
        "lang": lang.dictionary.take(counts["lang"]), "source": source.dictionary.take(counts["source"]),
        "term": term.dictionary.take(counts["term"]), "n": counts["n_sum"], "docs": counts["count_all"],
    })


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    # Rows with about SLICE_BYTES of text each, at least one row.
    ends = np.cumsum(pc.binary_length(batch.column(2)).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(ends):
        start = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, start + SLICE_BYTES, side="right")))
        yield batch.slice(at, to - at)
        at = to


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in _slices(batch):
            yield from count_terms(rows).to_batches()


def smoothed_shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(PARTS_OF * (counts + 2) / total)``, by long division: the product may not fit 64 bits."""
    left, share = counts + 2, np.zeros_like(counts)
    for _ in range(3):
        left = left * 1000
        share, left = share * 1000 + left // total, left % total
    return share + 1


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def compare_sources(cells: pa.Table, groups: pa.Table, top: int) -> pa.Table:
    """What the terms of one shard add to each pair of a language's sources, and each source's most typical terms."""
    sources, order = np.unique(np.array(groups["source"].to_pylist(), object), return_index=True)
    totals, whole = groups["total"].to_numpy()[order], groups["lang_total"][0].as_py()
    terms, column = np.unique(np.array(cells["term"].to_pylist(), object), return_inverse=True)
    row = np.searchsorted(sources, np.array(cells["source"].to_pylist(), object))
    n, lang = cells["n"].to_numpy(), np.zeros(len(terms), np.int64)
    lang[column] = cells["lang_n"].to_numpy()
    pairs = np.zeros((len(sources), len(sources)), np.int64)
    found: list[tuple] = []
    width = max(1, 2_000_000 // len(sources))
    by_column = np.argsort(column, kind="stable")
    edges = np.searchsorted(column[by_column], np.arange(0, len(terms) + width, width))
    for at, (start, end) in enumerate(zip(edges[:-1], edges[1:])):
        part = by_column[start:end]
        first, last = at * width, min((at + 1) * width, len(terms))
        counts = np.zeros((len(sources), last - first), np.int64)
        counts[row[part], column[part] - first] = n[part]
        p = smoothed_shares(counts, totals[:, None])
        for k in range(len(sources) - 1):
            pairs[k, k + 1 :] += _difference(p[k + 1 :], p[k]).sum(axis=1)
        q = smoothed_shares(lang[first:last], np.int64(whole))
        for k in range(len(sources)):
            typical = np.flatnonzero((counts[k] > 0) & (p[k] > q))
            value = _difference(p[k][typical], q[typical])
            # Terms are in order, so a stable sort settles ties.
            for best in np.argsort(-value, kind="stable")[:top]:
                found.append((sources[k], "term", terms[first + typical[best]], int(value[best])))
    pairs += pairs.T
    found += [(a, "pair", b, int(pairs[i, j])) for i, a in enumerate(sources) for j, b in enumerate(sources) if i != j]
    columns = list(zip(*found)) or [()] * 4
    return pa.table({
        "source": pa.array(columns[0], pa.string()), "part": pa.array(columns[1], pa.string()),
        "item": pa.array(columns[2], pa.string()), "value": pa.array(columns[3], pa.int64()),
    })


def audit_sources(docs: DataFrame, text: str = "text", language: str = "lang", source: str = "source",
                  min_documents: int = 10, top: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank``: how sources differ, and by which terms.

    Terms are runs of ASCII letters, lower-cased, and of characters beyond
    ASCII.  A language keeps those that at least ``min_documents`` of its
    documents use.  A source gives a kept term the smoothed share
    ``p = 1 + floor(10**9 * (count + 2) / (N + 2 * V))``, where N counts kept
    terms in the source and V is how many the language keeps; two shares differ
    by ``floor((p - q)**2 / (p + q))``.

    Rows with part ``pair`` compare the source with each other one of its
    language, over all kept terms (0 if there are none).  Rows with part
    ``term`` are the ``top`` terms that the source uses more than its language
    does.  Ranks start at 1 for each source and part, ties by item.  Null
    texts, languages and sources count as empty strings; repeated rows count as
    documents; an empty table gives no rows; other columns are ignored.
    """
    rows = docs.select(whole_text(language).alias("lang"), whole_text(source).alias("source"), whole_text(text).alias("text"))
    counts = rows.mapInArrow(_count_batches, "lang string, source string, term string, n long, docs long").groupBy(
        "lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    every = Window.partitionBy("lang", "term")
    kept = written(
        counts.withColumns({"all_docs": F.sum("docs").over(every), "lang_n": F.sum("n").over(every), "one": F.min("source").over(every) == F.col("source")})
        .where(F.col("all_docs") >= min_documents).select("lang", "source", "term", "n", "lang_n", "one"), "source-terms",
    )
    summed = kept.groupBy("lang", "source").agg(F.sum("n").alias("n"), F.count_if("one").alias("terms"))
    language_wide = Window.partitionBy("lang")
    groups = rows.select("lang", "source").distinct().join(summed, ["lang", "source"], "left").fillna(0, ["n", "terms"]).withColumn(
        "smoothing", 2 * F.sum("terms").over(language_wide)
    ).select("lang", "source", (F.col("n") + F.col("smoothing")).alias("total"), (F.sum("n").over(language_wide) + F.col("smoothing")).alias("lang_total"))

    shards = SHARDS + kept.count() // CELLS_PER_SHARD
    dealt = kept.select("lang", F.pmod(F.xxhash64("term"), F.lit(shards)).alias("shard"), "source", "term", "n", "lang_n")
    beside = groups.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))

    def compare(key: tuple, cells: pa.Table, groups: pa.Table) -> pa.Table:
        found = compare_sources(cells, groups, top)
        return found.add_column(0, "lang", pa.array([key[0].as_py()] * len(found), pa.string()))

    parts = dealt.groupBy("lang", "shard").cogroup(beside.groupBy("lang", "shard")).applyInArrow(
        compare, "lang string, source string, part string, item string, value long")
    by_value = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    return (
        parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
        .withColumn("rank", F.row_number().over(by_value)).where((F.col("part") == "pair") | (F.col("rank") <= top))
    )
