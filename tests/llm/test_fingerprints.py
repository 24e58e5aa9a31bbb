"""Fingerprints tell edited texts from others, on real documents and odd rows."""

from __future__ import annotations

from conftest import data_dir
from pyspark.sql import functions as F

from auditlens.llm import imatch


def test_likeness_follows_the_shared_terms():
    words = [f"word{n}" for n in range(400)]
    lexicon = {word: imatch.term_hash(word) for word in words}
    whole = imatch.fingerprint(" ".join(words[:200]), lexicon)
    assert whole == imatch.fingerprint(" ".join(reversed(words[:200])) + " unknown", lexicon)
    assert len(whole) == 2 + 2 * imatch.WIDTH


def test_edited_documents_stay_near(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").where("length(text) > 500")
    edited = docs.select("doc_id", "text", F.expr("concat(left(text, int(length(text) * 0.9)), ' ends in another way')").alias("edited"))
    found = imatch.add_fingerprints(edited, imatch.learn_lexicon(docs), {"text": "a", "edited": "b"})
    near = found.select(imatch.likeness("a", "b").alias("x")).agg(F.avg("x"), F.avg(F.when(F.col("x") > 0.3, 1).otherwise(0))).first()
    assert near[0] > 0.6 and near[1] > 0.95
    others = found.alias("l").join(found.alias("r"), F.expr("r.doc_id = l.doc_id + 7")).select(F.col("l.a").alias("a"), F.col("r.a").alias("b"))
    assert others.select(imatch.likeness("a", "b").alias("x")).agg(F.avg("x")).first()[0] < 0.05


def test_odd_rows(spark):
    rows = [(None, None, "x"), (1, "", "x"), (1, "", "x"), (2, "...", "x"), (3, "one two", None), (4, "two ONE one", "x"), (5, "word " * 100_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint_of string")
    lexicon = imatch.learn_lexicon(docs)
    found = imatch.add_fingerprints(docs, lexicon, {"text": "fingerprint"})
    prints = [(r["doc_id"], r["fingerprint"]) for r in found.collect()]
    assert sorted(p for i, p in prints if i in (None, 1, 2)) == ["", "", "", ""] and dict(prints)[3] == dict(prints)[4] != ""
    assert found.select(imatch.likeness("fingerprint", "fingerprint").alias("x")).distinct().collect()[0]["x"] == 1
    assert imatch.add_fingerprints(docs.limit(0), imatch.learn_lexicon(docs.limit(0)), {"text": "fingerprint"}).count() == 0
