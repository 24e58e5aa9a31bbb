"""The corpus operators applied to a folder of tables: functions of ``(spark, tables_folder)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm import (
    divergence,
    exact_dedup,
    html_text,
    language_id,
    length_histogram,
    mixing,
    ngram_join,
    packing,
    pii,
    source_audit,
    weak_quality,
)
from auditlens.llm.tokens import tokenizer_file
from auditlens.session import cut_lineage


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def source_tree() -> list[Column]:
    """Domain, language, source; sources that differ only in a final number form one domain."""
    return [F.regexp_extract("source", "^(.*?)[0-9]*$", 1), F.col("lang"), F.col("source")]


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn from every source by smoothed weights, small sources up to twice."""
    sized = cut_lineage(_documents(spark, folder).select("doc_id", "lang", "source", mixing.word_count().alias("words")))
    mixed = mixing.mix_sources(sized, source_tree(), max_epochs=2, tokens=F.col("words"))
    return mixed.select("row.doc_id", F.col("leaf")[0].alias("domain"), "row.lang", "row.source", "tokens", "epoch")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical texts and the document of each that stays."""
    return exact_dedup.exact_duplicates(_documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text, learnt from two thirds of the labelled documents; the rest is held out."""
    docs = _documents(spark, folder)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    prototypes = language_id.learn_languages(docs.where(~held_out))
    found = language_id.identify_language(docs, prototypes)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, judged by a scorer that learns from heuristics."""
    return weak_quality.score_quality(_documents(spark, folder))


def quality_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of every document and its distance from its language's usual make-up."""
    return divergence.quality_by_divergence(_documents(spark, folder))


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """The histogram of encoded lengths, from which totals for every context limit follow."""
    return length_histogram.token_length_histogram(_documents(spark, folder), tokenizer_file())


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return packing.pack_documents(_documents(spark, folder), tokenizer_file())


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, with places and scores."""
    return pii.find_personal_data(_documents(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share at least 80% of their five-word runs."""
    return ngram_join.near_duplicates(_documents(spark, folder))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each language's sources differ in their words, and by which."""
    return source_audit.audit_sources(_documents(spark, folder))
