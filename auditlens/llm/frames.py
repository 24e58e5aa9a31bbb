"""Small DataFrame helpers the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.session import scratch_path


def whole_text(column: str = "text") -> Column:
    """The text, with null read as the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def written(rows: DataFrame, label: str) -> DataFrame:
    """The rows, written to the shared folder as Parquet and read again: smaller than a checkpoint where values repeat."""
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def rank_in_groups(rows: DataFrame, group: str, order: list[str], buckets: int = 1024) -> DataFrame:
    """Add ``rank``: 0, 1, 2, ... within each ``group``, without one task per group.

    Rows of a group are spread over ``buckets`` by the hash of their
    ``order`` columns.  Bucket counts give each bucket its first rank, and
    only the rows of one bucket are sorted together, so a group that holds a
    third of all rows is still ranked by many tasks.  Rows that are equal in
    ``order`` get neighbouring ranks in no fixed order.
    """
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    counts = dealt.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select(group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    inside = Window.partitionBy(group, "_bucket").orderBy(*order)
    return (
        dealt.withColumn("_row", F.row_number().over(inside))
        .join(first, [group, "_bucket"])
        .withColumn("rank", F.col("_first") + F.col("_row") - 1)
        .drop("_bucket", "_row", "_first")
    )
