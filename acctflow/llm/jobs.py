"""Runnable text jobs over a folder of tables: ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acctflow.llm import (decontaminate, licenses, ngram_join, ngram_lm, packing, phrases, pii, quality_classifier,
                          quality_rules, simhash, url_rules, warc)
from acctflow.llm.tables import read
from acctflow.session import new_work_dir

# Verdicts for hosts and path prefixes; the longest that fits a url decides.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _fold(doc_id: str = "doc_id") -> Column:
    """A document's number from 0 to 4, by which texts are held out of training."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(5))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates: four-word shingles, at most four bits apart."""
    return simhash.near_duplicates(read(spark, root, "documents"), shingle=4, max_bits=4)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, verbatim or with other numbers, names or units."""
    return decontaminate.find_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Places and counts of personal data in every document; ``base_sha256`` is the digest of the strictly checked spans."""
    found = pii.find_personal_data(read(spark, root, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("personal.sure", lambda s: s["kind"] == pii.KINDS.index(kind))).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in pii.KINDS],
                        F.sha2(pii.span_text(F.col("personal.sure")), 256).alias("base_sha256"),
                        pii.span_text(F.col("personal.spans")).alias("spans"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a model learnt from four fifths of them."""
    held_out = _fold() == 1
    scores = ngram_lm.score_texts(read(spark, root, "documents"), ~held_out)
    return scores.select("doc_id", (~F.col("trained_on")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to a web archive and list its records as read back."""
    path = new_work_dir(spark, "page_archive")
    warc.write_archive(read(spark, root, "pages"), path)
    return warc.read_archive(spark, path).select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    judged = quality_rules.judge(read(spark, root, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")])


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of good quality, learnt from labels outside the held-out fifth."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    labels = read(spark, root, "labels").select("doc_id", "quality").where(_fold() != 0)
    scored = quality_classifier.score(docs, quality_classifier.train(docs, labels))
    return scored.select("doc_id", (_fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Places of all documents' pieces in training sequences of 4096 tokens, with digests of the packed ids."""
    return packing.digests(packing.pack(read(spark, root, "documents")))


def license_statements(spark: SparkSession, root: str) -> DataFrame:
    """Licence statements in all documents, with their places."""
    return licenses.find_licences(read(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page url, by listed rules or by token rules mined from the urls that those decide."""
    judged = url_rules.judge_urls(read(spark, root, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", *[f"judged.{c}" for c in ("host", "path", "rule", "verdict")])


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of distinct four-word shingles and its group of documents that share 85 % of them."""
    return ngram_join.similar_texts(read(spark, root, "documents"), size=4, percent=85)


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest collocations of each language, of phrases that occur 100 times or more."""
    return phrases.collocations(read(spark, root, "documents"), least=100, top=2000)
