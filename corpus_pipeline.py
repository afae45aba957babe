"""The corpus pipeline: from raw documents to token ids.

``STAGES`` lists the stages in order. Each takes (spark, docs, data_dir) and
works on all documents that the stage before kept; ``run`` writes every stage's
result as Parquet under the shared checkpoint folder and hands it on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.decontamination import contained_items
from churnlens.llm.language_id import UNKNOWN, fitted_model, predict_languages
from churnlens.llm.membership import remove_keys
from churnlens.llm.near_duplicates import duplicate_groups
from churnlens.llm.piece_encoding import encode_documents, read_model
from churnlens.llm.secret_ledger import mask_secrets, scan_unseen
from churnlens.llm.store import read_table, written

LEAST_SURE = 0.5  # share of the likelihood that the best language must have


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text in a recognisable language."""
    told = predict_languages(docs, fitted_model(docs), into="told_language")
    sure = (F.col("told_language.lang_pred") != UNKNOWN) & (F.col("told_language.score") >= LEAST_SURE)
    return told.where(sure).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    copies = duplicate_groups(docs).where("doc_id != component_id").select("doc_id")
    return remove_keys(docs, "doc_id", written(copies, "duplicate-documents"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = written(contained_items(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct(), "leaking-documents")
    return remove_keys(docs, "doc_id", leaks)


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep every document and mask the secrets in its text."""
    masked = mask_secrets(docs, written(scan_unseen(docs), "secret-ledger"))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    coded = encode_documents(docs, read_model())
    return coded.select(
        "doc_id", "lang", "source",
        (F.length("pieces.ids") / 4).cast("long").alias("n_tokens"),
        F.col("pieces.ids").alias("ids"),
        (F.col("pieces.decoded") == F.col("text")).alias("round_trip"),
    )


STAGES = [
    ("language ID", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", remove_secrets),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-').lower()}")
    return docs
