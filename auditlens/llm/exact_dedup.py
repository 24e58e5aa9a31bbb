"""Exact duplicates: frequent texts are removed on the map side, the rest by a shuffle.

A Misra-Gries style frequent-items sketch (Spark's ``approx_top_k``) proposes
digests that many documents carry.  Their copies are counted exactly, and the
confirmed ones, at most ``SKETCHES * PER_SKETCH`` rows, are broadcast: their
documents are settled where they are read.  All other digests have few copies
each and go through an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.llm.frames import whole_text
from auditlens.session import cut_lineage

SKETCHES = 64
PER_SKETCH = 16
TRACKED = 1024


def text_digest(text: str = "text") -> Column:
    """Lowercase hex SHA-256 of the text in UTF-8; null counts as empty."""
    return F.sha2(whole_text(text), 256)


def frequent_digests(digests: DataFrame, min_copies: int = 100) -> DataFrame:
    """``text_sha256, keep_id, group_size`` of digests with at least ``min_copies`` documents.

    The digest's own hash deals it to one of ``SKETCHES`` sketches, so no
    sketch sees all digests and the sketches merge in parallel.  A frequent
    digest that a sketch misses costs speed only: the shuffle settles it.
    """
    proposed = (
        digests.groupBy(F.pmod(F.xxhash64("text_sha256"), F.lit(SKETCHES)))
        .agg(F.expr(f"approx_top_k(text_sha256, {PER_SKETCH}, {TRACKED})").alias("top"))
        .select(F.inline("top"))
        .where(F.col("count") >= min_copies)
        .select(F.col("item").alias("text_sha256"))
    )
    return (
        digests.join(F.broadcast(proposed), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") >= min_copies)
    )


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                     min_copies: int = 100) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical; null counts as empty, so null
    and empty texts form one group.  Of equal texts the row with the largest
    id stays.  Rows that repeat that id and text are all marked as kept
    (``drop_exact_duplicates`` leaves one of them).  A null id stays only in
    a group without other ids.  An empty table gives no rows; other columns
    are ignored.
    """
    digests = cut_lineage(docs.select(F.col(id_column).alias("doc_id"), text_digest(text).alias("text_sha256")))
    frequent = cut_lineage(frequent_digests(digests, min_copies))
    settled = digests.join(F.broadcast(frequent), "text_sha256")
    group = Window.partitionBy("text_sha256")
    others = digests.join(F.broadcast(frequent.select("text_sha256")), "text_sha256", "left_anti").select(
        "text_sha256", "doc_id", F.max("doc_id").over(group).alias("keep_id"),
        F.count(F.lit(1)).over(group).alias("group_size"),
    )
    return settled.select(others.columns).unionByName(others).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                          min_copies: int = 100) -> DataFrame:
    """The documents, with one row of each group of equal texts: the largest id.

    All columns are returned as they are.  Copies of frequent texts are
    dropped where they are read; what is left of every group then meets in a
    shuffle by digest, which also leaves one of rows repeated as a whole.
    """
    digests = docs.select(F.col(id_column).alias("doc_id"), text_digest(text).alias("text_sha256"))
    frequent = cut_lineage(frequent_digests(digests, min_copies))
    rows = docs.select(
        F.struct("*").alias("row"), F.col(id_column).alias("doc_id"), text_digest(text).alias("text_sha256")
    )
    left = rows.join(F.broadcast(frequent), "text_sha256", "left").where(
        F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))
    )
    largest_first = Window.partitionBy("text_sha256").orderBy(F.col("doc_id").desc_nulls_last())
    return left.withColumn("place", F.row_number().over(largest_first)).where("place = 1").select("row.*")
