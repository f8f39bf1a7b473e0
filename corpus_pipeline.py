"""Preparing a document table for language-model training, in five stages.

Every stage takes ``(spark, docs, tables_dir)``, works on all documents that
the stage before it kept, and returns a table; ``run`` writes each result to
the shared folder and reads it back for the next stage.

1. ``languages``: documents without any text in a language go.
2. ``near duplicates``: of each group of near-duplicates, the document with
   the smallest id stays.
3. ``benchmark``: documents that hold an item of the benchmark go.
4. ``secrets``: keys and tokens are masked; their documents stay.
5. ``tokens``: whole texts become token ids.

Rows without a document id are left out, and rows with one id count as one
document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takedown.llm import bpe, decontaminate, langid, secret_scan, simhash
from takedown.session import staged
from takedown.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents whose language can be told."""
    model = langid.train(docs, "text", "lang")
    return langid.tag(docs.select(COLUMNS), "text", model, "_lang").where(F.col("_lang") != langid.UNDETERMINED).drop("_lang")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group, by three-word shingles and two bits."""
    return simhash.keep_one(docs, "doc_id", "text", shingle=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    leaks = decontaminate.find_leaks(docs, read_table(spark, tables_dir, "benchmark"), "doc_id", "text", "item_id", "text")
    leaks = staged(leaks.select(F.col("id").alias("doc_id")).distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with their secrets masked."""
    found = secret_scan.find_secrets(docs, "doc_id", "text", secret_scan.train(secret_scan.example_findings(spark)))
    masked = secret_scan.mask(docs, "doc_id", "text", staged(found, "secrets"))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian 32-bit integers."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = bpe.encode(docs, "text", path).withColumn("n_tokens", (F.length("ids") / 4).cast("long"))
    return tokens.select("doc_id", "lang", "source", "n_tokens", "ids")


STAGES = [
    ("languages", keep_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
