"""From raw documents to packed training sequences, one stage after another.

Each stage is a function of ``(spark, docs, tables_folder)``.  Its result is
written to the cluster's shared folder and read again as the next stage's
documents, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditlens.llm.exact_dedup import drop_exact_duplicates
from auditlens.llm.mixing import mix_sources
from auditlens.llm.ngram_join import drop_near_duplicates
from auditlens.llm.packing import pack_documents
from auditlens.llm.queries import source_tree
from auditlens.llm.tokens import tokenizer_file
from auditlens.llm.weak_quality import keep_good_documents
from auditlens.session import scratch_path


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_good_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of identical texts."""
    return drop_exact_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take nine tenths of the tokens, less from the largest sources, each document once at most."""
    return mix_sources(docs, source_tree(), share=0.9, max_epochs=1).select("row.*")


def packed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("n-gram Jaccard join", dissimilar_documents),
    ("mixing sources to target weights", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    base = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
