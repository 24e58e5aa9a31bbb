"""Near duplicates: a Jaccard join of documents on their word n-grams, by MinHash bands.

Texts that share enough n-grams agree in a whole band of their signatures
almost surely; the numbers of bands and rows follow from the wanted recall.
Band values are shuffled, and documents that meet in a band are linked into
candidate groups.  Inside each group every pair is verified on the full
n-gram sets, in blocks of bounded size, and only sums leave a task: how many
links each document has, and which linked cluster it belongs to.  No pair is
ever a row, so large groups of copies stay cheap to move.

A large group may be a chain, in which few documents ever met.  Where that is
less work, only documents that met are compared: each band's meetings are a group
of their own, and a pair counts in the first band that it met in.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.llm.frames import whole_text
from auditlens.operators.graphs import connected_components
from auditlens.session import cut_lineage

BASE = 0x9E3779B97F4A7C15 | 1  # odd, so that its powers can be undone modulo 2**64
BLOCK_DOCUMENTS = 1000
BLOCK_GRAMS = 2_000_000
BUNDLE_GRAMS = 500_000


def choose_bands(similarity: float, recall: float, most_hashes: int = 512) -> tuple[int, int]:
    """``(bands, rows)`` with the most rows that find pairs at ``similarity`` with the wanted ``recall``.

    A pair agrees in a band of r rows with probability similarity**r.  More
    rows bring fewer strangers together but need more bands, which
    ``most_hashes`` bounds.
    """
    best = None
    for rows in range(1, most_hashes + 1):
        agree = similarity**rows
        bands = 1 if agree >= 1 else math.ceil(math.log(1 - recall) / math.log1p(-agree))
        if bands * rows > most_hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError("the recall needs more hashes")
    return best


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    # BASE**k and its inverse, for k below size.
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        out.append(np.cumprod(factors, dtype=np.uint64))
    return out[0], out[1]


def gram_set(text: str, n: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's runs of ``n`` words; a shorter text is one run."""
    words = " ".join(text.split()).encode("utf-8", "surrogatepass")
    if not words:
        return np.zeros(0, np.uint64)
    data = np.frombuffer(words, np.uint8)
    power, inverse = _powers(1 << max(12, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=sums[1:])
    blanks = np.flatnonzero(data == 32)
    starts, ends = np.append(0, blanks + 1), np.append(blanks, len(data))
    if len(starts) > n:
        starts, ends = starts[: len(starts) - n + 1], ends[n - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    grams = (sums[ends] - sums[starts]) * inverse[starts]
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        grams = (grams ^ (grams >> np.uint64(shift))) * np.uint64(factor)
    return np.unique(grams ^ (grams >> np.uint64(31)))


class Signer:
    """MinHash band values of n-gram sets."""

    def __init__(self, bands: int, rows: int, seed: int = 1):
        random = np.random.default_rng(seed)
        size = bands * rows
        self._factor = (random.integers(0, 1 << 32, size, np.uint32) | np.uint32(1))[:, None]
        self._term = random.integers(0, 1 << 32, size, np.uint32)[:, None]
        self._mix = random.integers(0, 1 << 63, (bands, rows), np.uint64) | np.uint64(1)
        self._band = random.integers(0, 1 << 63, bands, np.uint64)

    def sign(self, grams: np.ndarray) -> np.ndarray:
        low = (grams ^ (grams >> np.uint64(32))).astype(np.uint32)
        least = np.full(len(self._factor), 0xFFFFFFFF, np.uint32)
        for at in range(0, len(low), 2048):
            values = self._factor * low[None, at : at + 2048] + self._term
            # The upper half of a product is its random half.
            np.minimum(least, (values ^ (values >> np.uint32(15))).min(axis=1), out=least)
        mixed = (least.reshape(self._mix.shape).astype(np.uint64) + np.uint64(1)) * self._mix
        bands = mixed.sum(axis=1, dtype=np.uint64) + self._band
        return (bands ^ (bands >> np.uint64(29))).view(np.int64)


def sign_documents(docs: DataFrame, id_column: str, text: str, n: int, bands: int, rows: int) -> DataFrame:
    """``doc_id, text_key, gram_set, grams, bands`` of whole texts; ``gram_set`` identifies the set and is null without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signer = Signer(bands, rows)
        for batch in batches:
            sets, sizes, values = [], [], []
            for body in batch.column(2):
                grams = gram_set(body.as_py(), n)
                sizes.append(len(grams))
                order = np.arange(1, len(grams) + 1, dtype=np.uint64) * np.uint64(BASE)
                sets.append(int(((grams ^ order) * (grams | np.uint64(1))).sum(dtype=np.uint64).view(np.int64)) if len(grams) else None)
                values.append(signer.sign(grams) if len(grams) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sets, pa.int64()), pa.array(sizes, pa.int32()), pa.array(values, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "gram_set", "grams", "bands"],
            )

    rows_in = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(whole_text(text)).alias("text_key"), whole_text(text))
    return rows_in.mapInArrow(sign, "doc_id long, text_key long, gram_set long, grams int, bands array<long>")


def shared_grams(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each set on the left shares with each on the right."""
    sizes = [len(s) for s in (*left, *right)]
    column, counts = np.unique(np.concatenate([*left, *right]), return_inverse=True, return_counts=True)[1:]
    row, common = np.repeat(np.arange(len(sizes)), sizes), counts[column] > 1
    row, column = row[common], (np.cumsum(counts > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out, width = np.zeros((len(left), len(right)), np.float32), 4096
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, (at, at + width)))
        table = np.zeros((len(sizes), min(width, int(column[-1]) + 1 - at)), np.float32)
        table[row[part], column[part] - at] = 1
        out += table[: len(left)] @ table[len(left) :].T
    return out


def _clusters(linked: np.ndarray, keys: np.ndarray) -> np.ndarray:
    # The smallest key of each linked cluster, spread along the links until nothing changes.
    root = keys.copy()
    a, b = np.nonzero(linked)
    while True:
        before = root.copy()
        np.minimum.at(root, a, before[b])
        if (root == before).all():
            return root


def _met_before(left: np.ndarray, right: np.ndarray, band: int) -> np.ndarray:
    """Which pairs of rows of band values agree in a band before this one."""
    met = np.zeros((len(left), len(right)), bool)
    for k in range(band):
        met |= left[:, k, None] == right[None, :, k]
    return met


def verify_group(group: pd.DataFrame, n: int, similarity: float) -> pd.DataFrame:
    """Links and clusters among the members of one candidate group, or between two of its blocks."""
    out = [pd.DataFrame({name: np.zeros(0, np.int64) for name in ("gram_set", "root", "links")})]
    for (_, band, i, j), members in group.groupby(["component", "band", "i", "j"], sort=False):
        members = members.drop_duplicates("gram_set")
        keys, copies, block = (members[name].to_numpy() for name in ("gram_set", "copies", "block"))
        left = np.flatnonzero(block == i)
        right = left if i == j else np.flatnonzero(block == j)
        known = np.zeros((len(left), len(right)), bool)
        if band > 0:
            values = np.stack(members["bands"].to_list())
            known = _met_before(values[left], values[right], band)
            if known.all():
                continue
        sets = [gram_set(t, n) for t in members["text"]]
        sizes = np.array([len(s) for s in sets])
        shared = shared_grams([sets[k] for k in left], [sets[k] for k in right]).astype(np.float64)
        close = shared >= (similarity - 1e-12) * (sizes[left][:, None] + sizes[right][None, :] - shared)
        close &= ~known
        linked = np.zeros((len(keys), len(keys)), bool)
        linked[np.ix_(left, right)] = close
        linked |= linked.T
        np.fill_diagonal(linked, False)
        out.append(pd.DataFrame({"gram_set": keys, "root": _clusters(linked, keys), "links": linked @ copies}))
    return pd.concat(out)


def _candidate_groups(signed: DataFrame) -> DataFrame:
    """``gram_set, component``: sets that met another one in a band, linked transitively."""
    banded = signed.select("gram_set", F.explode("bands").alias("band"))
    met = banded.groupBy("band").agg(F.min("gram_set").alias("low"), F.max("gram_set").alias("high")).where("low < high")
    edges = banded.join(met.select("band", "low"), "band").where("gram_set != low").select(F.col("gram_set").alias("src"), F.col("low").alias("dst"))
    return connected_components(edges).select(F.col("node").alias("gram_set"), "component")


def _measured(members: DataFrame, *group: str) -> DataFrame:
    """Per group, its n-grams and the number of blocks that its verification takes."""
    blocks = F.ceil(F.greatest(F.sum("grams") / BLOCK_GRAMS, F.count(F.lit(1)) / BLOCK_DOCUMENTS)).cast("int")
    return members.groupBy(*group).agg(blocks.alias("blocks"), F.sum("grams").alias("all_grams"), F.count(F.lit(1)).alias("members"))


def groups_to_verify(signed: DataFrame, sets: DataFrame) -> DataFrame:
    """The members of all groups whose pairs are verified: columns of ``sets``, the group and its measures.

    A group is named by ``component`` and ``band``.  Band -1 stands for a whole
    candidate group.  A candidate group of several blocks is parted into the
    meetings of its members in each band, if these have fewer n-grams to send to
    their blocks in all; ``bands`` then tells which other bands a pair met in.
    """
    groups = cut_lineage(_candidate_groups(signed).join(sets, "gram_set"))
    sizes = cut_lineage(_measured(groups, "component"))
    whole = groups.join(sizes, "component").withColumns({"band": F.lit(-1), "bands": F.lit(None).cast("array<long>")})
    large = sizes.where("blocks > 1")
    if large.isEmpty():
        return whole
    bands = signed.groupBy("gram_set").agg(F.first("bands").alias("bands"))
    members = groups.join(large.select("component"), "component").join(bands, "gram_set")
    met = members.select("component", "gram_set", "grams", F.posexplode("bands").alias("band", "value"))
    meetings = cut_lineage(_measured(met, "component", "band", "value").where("members > 1"))
    parted = cut_lineage(
        meetings.groupBy("component").agg(F.sum(F.col("all_grams") * F.col("blocks")).alias("work")).join(large, "component")
        .where(F.col("work") < F.col("all_grams") * F.col("blocks")).select("component")
    )
    if parted.isEmpty():
        return whole
    by_band = (
        members.join(parted, "component").select("*", F.posexplode("bands").alias("band", "value"))
        .join(meetings, ["component", "band", "value"]).withColumn("component", F.col("value"))
    )
    return whole.join(parted, "component", "left_anti").unionByName(by_band.select(whole.columns))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", n: int = 5,
                    similarity: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """One row per document: ``doc_id, text_key, class_id, class_size, links, kept``.

    Two documents are linked when the Jaccard similarity of their sets of
    ``n``-word runs is at least ``similarity``; ``links`` counts the other
    documents a document is linked to, equal ones included.  A class holds
    documents linked directly or through others, is named by its smallest id,
    and ``kept`` marks that document.  Words are split at white space; a text
    of fewer than ``n`` words is one run.  Null and empty texts have no runs
    and are linked to nothing: each is a class of its own.  Repeated rows
    count as documents, and ``kept`` is then true for each row with that id
    and text (``text_key`` is its hash).  A null id names no class that has
    others.  An empty table gives no rows; other columns are ignored.
    """
    signed = cut_lineage(sign_documents(docs, id_column, text, n, *choose_bands(similarity, recall)))
    sets = signed.where("gram_set IS NOT NULL").groupBy("gram_set").agg(
        F.count(F.lit(1)).alias("copies"), F.first("grams").alias("grams"),
        F.min("doc_id").alias("first_id"), F.min(F.struct("doc_id", "text_key")).alias("sample"),
    )
    groups = groups_to_verify(signed.where("gram_set IS NOT NULL"), sets)
    bundles = 1 + int((groups.where("blocks = 1").agg(F.sum("grams")).first()[0] or 0) // BUNDLE_GRAMS)

    # Small groups share tasks; a large one is dealt to a task for each pair of its blocks.
    own = F.pmod(F.xxhash64("gram_set"), F.col("blocks")).cast("int")
    dealt = groups.withColumn("block", own).withColumn(
        "bundle", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(bundles))).otherwise(F.col("component"))
    )
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(whole_text(text)).alias("text_key"), whole_text(text).alias("text"))
    members = dealt.select("*", "sample.doc_id", "sample.text_key").join(
        texts, dealt["sample.doc_id"].eqNullSafe(texts["doc_id"]) & (dealt["sample.text_key"] == texts["text_key"])
    ).select(
        "bundle", "component", "band", "bands", "gram_set", "copies", "block", "blocks", "text",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    ).withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
    verified = cut_lineage(
        members.groupBy("bundle", F.when(F.col("blocks") > 1, F.col("i")).alias("_i"), F.when(F.col("blocks") > 1, F.col("j")).alias("_j"))
        .applyInPandas(lambda group: verify_group(group, n, similarity), "gram_set long, root long, links long")
    )
    linked = verified.where("links > 0")
    joined = connected_components(linked.select(F.col("gram_set").alias("src"), F.col("root").alias("dst")))
    found = linked.groupBy("gram_set").agg(F.sum("links").alias("links")).join(
        joined.select(F.col("node").alias("gram_set"), "component"), "gram_set"
    )
    named = sets.join(found, "gram_set", "left").select(
        "gram_set", "copies", "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "gram_set").alias("component"),
    )
    named = cut_lineage(named)
    classes = named.groupBy("component").agg(F.min("first_id").alias("class_id"), F.sum("copies").alias("class_size"))
    answered = named.join(classes, "component").select("gram_set", "class_id", "class_size", "links")
    return signed.join(answered, "gram_set", "left").select(
        "doc_id", "text_key", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce("links", F.lit(0)).alias("links"), F.col("doc_id").eqNullSafe(F.coalesce("class_id", "doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", n: int = 5,
                         similarity: float = 0.8) -> DataFrame:
    """The documents, with one of each class of near duplicates: the smallest id, and one row of repeated rows."""
    kept = near_duplicates(docs, id_column, text, n, similarity).where("kept").select("doc_id", "text_key").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).cast("long").alias("_id"), F.xxhash64(whole_text(text)).alias("_key"))
    same = rows["_id"].eqNullSafe(kept["doc_id"]) & (rows["_key"] == kept["text_key"])
    repeated = Window.partitionBy("_id", "_key").orderBy("_id")
    return rows.join(kept, same, "left_semi").withColumn("_nth", F.row_number().over(repeated)).where("_nth = 1").select("row.*")
