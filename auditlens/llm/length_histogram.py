"""Token counts: one exact histogram of encoded lengths answers every context limit."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.llm.frames import whole_text
from auditlens.llm.tokens import encoder, read_tokenizer
from auditlens.session import cut_lineage


def document_lengths(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``n_tokens`` of each whole text; null and empty texts have 0."""
    definition = read_tokenizer(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition).encode
        for batch in batches:
            lengths = [len(encode(t.as_py())) // 4 for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], ["n_tokens"])

    return docs.select(whole_text(text).alias("text")).mapInArrow(count, "n_tokens long")


def length_histogram(lengths: DataFrame, block: int = 1024) -> DataFrame:
    """Per distinct length, what a context limit of that length gives.

    Columns: ``n_tokens`` (the length), ``documents`` with exactly this
    length, ``documents_up_to`` (at most this length), ``quantile`` (their
    share of all documents), ``documents_over`` (longer: the ones such a
    limit cuts), ``tokens_up_to`` (tokens of documents up to this length)
    and ``truncated_total`` (tokens left when every document is cut to this
    length).  A limit between two lengths keeps
    ``truncated_total + (limit - n_tokens) * documents_over`` tokens, read at
    the next smaller length, so the table answers every limit.

    Sums run over blocks of ``block`` lengths first and then inside each
    block, so no task holds the whole histogram.  An empty table gives no rows.
    """
    counts = cut_lineage(
        lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents"))
        .withColumn("block", F.floor(F.col("n_tokens") / block))
    )
    blocks = counts.groupBy("block").agg(
        F.sum("documents").alias("block_documents"), F.sum(F.col("n_tokens") * F.col("documents")).alias("block_tokens")
    )
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("block_documents").over(earlier), F.lit(0)).alias("documents_before"),
        F.coalesce(F.sum("block_tokens").over(earlier), F.lit(0)).alias("tokens_before"),
        F.sum("block_documents").over(every).alias("all_documents"),
    )
    inside = Window.partitionBy("block").orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    up_to = (
        counts.join(blocks, "block")
        .withColumn("documents_up_to", F.col("documents_before") + F.sum("documents").over(inside))
        .withColumn("tokens_up_to", F.col("tokens_before") + F.sum(F.col("n_tokens") * F.col("documents")).over(inside))
        .withColumn("documents_over", F.col("all_documents") - F.col("documents_up_to"))
    )
    return up_to.select(
        "n_tokens", "documents", "documents_up_to",
        (F.col("documents_up_to") / F.col("all_documents")).alias("quantile"),
        "documents_over", "tokens_up_to",
        (F.col("tokens_up_to") + F.col("n_tokens") * F.col("documents_over")).alias("truncated_total"),
    )


def token_length_histogram(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """The length histogram of whole texts under a word-level tokenizer file."""
    return length_histogram(document_lengths(docs, tokenizer, text))
