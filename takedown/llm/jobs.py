"""The operators of this package applied to a folder of stored tables.

Every function takes a session and the folder that holds ``documents``,
``embeddings``, ``pages`` and ``benchmark``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takedown.llm import ann, bpe, decontaminate, fill_in_middle, html_text, langid, license_scan, lm_score, secret_scan, simhash, warc
from takedown.session import new_work_path
from takedown.sources.tables import read_table


def _held_out(folds: int, fold: int):
    """Whether a document is kept for testing, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    index = ann.build_index(vectors, "vec_id", "embedding")
    return ann.search(index, vectors.where("vec_id % 100 = 0"), "vec_id", "embedding")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), "doc_id", "text")
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return found.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), F.col("component").alias("component_id"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark, also with other values."""
    docs, items = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    found = decontaminate.find_leaks(docs, items, "doc_id", "text", "item_id", "text")
    return found.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "similarity", "changed")


def web_archive_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all pages as web archives and list the records read back."""
    pages = read_table(spark, tables_dir, "pages")
    pages = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    records = warc.mark_revisits(pages, "page_id").withColumn("record_id", F.col("page_id"))
    path = new_work_path(spark, "archives")
    warc.write_archives(records, path)
    number = lambda c: F.col(c).cast("long")
    return warc.read_archives(spark, path, payloads=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))


def token_digests(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and checksums of every document's ids and decoded bytes."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ids = bpe.encode(docs, "text", path).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return bpe.decode(ids, "ids", path).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = langid.train(docs.where(~_held_out(5, 0)), "text", "lang")
    found = langid.identify(docs, "doc_id", "text", model).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", _held_out(5, 0).alias("held_out"), "lang_pred", "score", "languages", "shares")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, with blocks judged as the pages that mark
    their article suggest."""
    pages = read_table(spark, tables_dir, "pages")
    pages = html_text.extract_text(pages, "html", forms=html_text.learn_forms(pages, "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every secret found in the documents, with its place and probability."""
    model = secret_scan.train(secret_scan.example_findings(spark))
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents"), "doc_id", "text", model)
    return found.withColumnRenamed("id", "doc_id")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probabilities of every document, learnt from six sevenths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scores = lm_score.score_documents(docs, "doc_id", "text", docs.where(~_held_out(7, 2)))
    return scores.withColumnRenamed("id", "doc_id").withColumn("held_out", _held_out(7, 2))


def fill_in_middle_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-middle example, with checksums of the
    example and of the text restored from it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    examples = fill_in_middle.make_examples(docs, "doc_id", "text").drop("text")
    return fill_in_middle.restore(examples).drop("output", "restored")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that documents name or quote; ``score`` is 1 where one is
    named, else the largest share of a license notice found in a text block."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = license_scan.scan(docs, "text")
    named, quoted = F.col("named.label"), F.transform(F.filter("blocks", lambda b: b["best"]), lambda b: b["label"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
        F.array_min("named.at").alias("first_word"), F.array_max("named.at").alias("last_word"),
        joined(named).alias("base_labels"), joined(F.concat(named, quoted)).alias("labels"),
        F.when(F.size("named") > 0, 1.0).otherwise(F.coalesce(F.array_max("blocks.share"), F.lit(0.0))).alias("score"))
