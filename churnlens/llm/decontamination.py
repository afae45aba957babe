"""Finding benchmark items inside documents by size-partitioned MinHash containment.

A short item inside a long document has next to no Jaccard similarity with it,
so items are compared by containment: the share of the item's shingles that the
document holds. Items are partitioned by size. Each keeps a bottom-k MinHash
sketch with k large enough for its partition that any document holding the
required share of the item must hold at least one sketched shingle. Documents
with such a hit are candidates, and exact containment over all shingles decides.
Items shorter than a shingle are found as whole runs of words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.membership import possible_rows
from churnlens.llm.store import read_table, written
from churnlens.llm.words import window_hashes, words

SHINGLE = 5  # words
CONTAINED = 0.8  # share of an item's shingles


def _shingles(text: str, size: int = SHINGLE) -> Column:
    return F.array_distinct(window_hashes(words(F.lower(F.col(text))), size))


def item_sketches(items: DataFrame, item: str = "item_id", text: str = "text", share: float = CONTAINED) -> DataFrame:
    """Each item's shingles, its size partition and its bottom-k sketch.

    Partition ``s`` holds items with 2^s to 2^(s+1)-1 shingles. Any set of
    n - ceil(share * n) + 1 shingles of an item meets every document that holds
    the share, so the sketch takes as many as the partition's largest item needs.
    Items with fewer words than a shingle have none and are left to ``short_items``.
    """
    rows = items.select(F.col(item).alias("item"), _shingles(text).alias("shingles")).where(F.size("shingles") > 0)
    size_class = F.floor(F.log2(F.size("shingles"))).cast("int")
    largest = F.pow(F.lit(2), F.col("size_class") + 1) - 1
    needed = F.floor(F.round(largest * (1 - share), 9)).cast("int") + 1
    return (
        rows.withColumn("size_class", size_class)
        .withColumn("sketch", F.slice(F.sort_array("shingles"), F.lit(1), needed))
        .select("item", "size_class", "shingles", "sketch")
    )


def short_items(docs: DataFrame, items: DataFrame, doc: str, text: str, item: str) -> DataFrame | None:
    """``doc_id`` and ``item_id`` where a document holds an item of fewer words than a shingle; None without such items."""
    runs = items.select(F.col(item).alias("item_id"), words(F.lower(F.col(text))).alias("words")).where(F.size("words").between(1, SHINGLE - 1))
    found = []
    for row in runs.select(F.size("words").alias("n")).distinct().collect():  # at most SHINGLE - 1 lengths
        wanted = runs.where(F.size("words") == row.n).select("item_id", window_hashes(F.col("words"), row.n)[0].alias("run"))
        held = docs.select(F.col(doc).alias("doc_id"), F.explode(_shingles(text, row.n)).alias("run"))
        found.append(possible_rows(held, "run", wanted).join(wanted, "run").select("doc_id", "item_id"))
    return reduce(DataFrame.unionByName, found).distinct() if found else None


def contained_items(
    docs: DataFrame, items: DataFrame, doc: str = "doc_id", text: str = "text", item: str = "item_id", share: float = CONTAINED
) -> DataFrame:
    """One row (``doc_id``, ``item_id``, ``containment``) per document and item it holds.

    Null and empty texts hold nothing. Repeated items with equal ids are merged,
    repeated documents with equal ids count as one.
    """
    sketched = written(item_sketches(items, item, text, share), "benchmark-sketches")
    index = written(sketched.select("item", F.explode("sketch").alias("shingle")).distinct(), "benchmark-index")
    held = docs.select(F.col(doc).alias("doc"), F.explode(_shingles(text)).alias("shingle"))
    candidates = written(possible_rows(held, "shingle", index).join(index, "shingle").select("doc", "item").distinct(), "benchmark-candidates")
    wanted = written(
        candidates.join(sketched.select("item", "shingles"), "item")
        .groupBy("doc")
        .agg(F.collect_list(F.struct("item", "shingles")).alias("items")),
        "benchmark-wanted",
    )
    texts = possible_rows(docs.select(F.col(doc).alias("at"), F.col(text).alias("body")), "at", wanted, "doc").join(wanted, F.col("at").eqNullSafe(F.col("doc")))
    contained = (
        texts.select("doc", "items", _shingles("body").alias("held"))
        .select("doc", "held", F.explode("items").alias("i"))
        .select(
            F.col("doc").alias("doc_id"),
            F.col("i.item").alias("item_id"),
            (F.size(F.array_intersect("i.shingles", "held")) / F.size("i.shingles")).alias("containment"),
        )
        .where(F.col("containment") >= share)
        .groupBy("doc_id", "item_id")
        .agg(F.max("containment").alias("containment"))
    )
    short = short_items(docs, items, doc, text, item)
    return contained if short is None else contained.unionByName(short.withColumn("containment", F.lit(1.0)))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it is there."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return contained_items(docs, read_table(spark, data_dir, "benchmark").select("item_id", "text"))
