"""Placing documents in shards by a tree of weighted hash draws.

A document descends from region to rack to shard. At each level every child
draws a number from a hash of the document id and the child's name, scaled by
the child's weight, and the best draw wins. A child's draw depends on nothing
but its own name and weight, so a changed weight moves documents only into or
out of that subtree. Capacity added as a subtree of its own takes documents
from everywhere and moves none between the others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.store import read_table, written

SLOT_ROWS = 50_000  # rows that are numbered together, about


@dataclass(frozen=True)
class Node:
    """A subtree with ``children``, or a shard when it has none."""

    name: str
    children: tuple["Node", ...] = ()
    shard: int = -1
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def shard_tree(shards: int, regions: int = 2, racks: int = 4, per_rack: int = 5) -> Node:
    """``regions`` x ``racks`` x ``per_rack`` shards, and each further shard as a region of its own.

    With fewer shards than the full tree holds, every shard is its own region.
    """
    full = regions * racks * per_rack
    leaf = [Node(f"shard-{s}", shard=s) for s in range(shards)]
    tree = []
    if shards >= full:
        rack = [Node(f"rack-{k}", tuple(leaf[k * per_rack : (k + 1) * per_rack])) for k in range(regions * racks)]
        tree = [Node(f"region-{r}", tuple(rack[r * racks : (r + 1) * racks])) for r in range(regions)]
    single = leaf[full:] if tree else leaf
    return Node("root", (*tree, *(Node(f"region-of-{s.name}", (s,)) for s in single)))


def _draw(key: Column, node: Node) -> Column:
    """An exponential draw with the node's weight as its rate; the smallest of several wins in proportion to weight."""
    unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(node.name)), 11).cast("double") + 0.5) / float(1 << 53)
    return -F.log(unit) / F.lit(float(node.weight))


def shard_of(key: Column, node: Node) -> Column:
    """The shard that ``key`` reaches from ``node``. A null key hashes like any other value."""
    if not node.children:
        return F.lit(node.shard)
    if len(node.children) == 1:
        return shard_of(key, node.children[0])
    below = [F.struct(_draw(key, c).alias("draw"), shard_of(key, c).alias("shard")) for c in node.children]
    return F.array_min(F.array(*below))["shard"]


def with_slots(placed: DataFrame, shard: str = "shard", order: str = "doc_id", into: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    A shard can be any size, so its rows are split into ranges of the order
    column's hash, counted, and numbered from where the range before ended.
    """
    ranges = max(1, placed.count() // SLOT_ROWS)
    split = placed.withColumn("range_", F.pmod(F.xxhash64(order), F.lit(ranges)))
    sizes = split.groupBy(shard, "range_").agg(F.count("*").alias("n_"))
    before = Window.partitionBy(shard).orderBy("range_").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(shard, "range_", F.coalesce(F.sum("n_").over(before), F.lit(0)).alias("start_"))
    rank = F.row_number().over(Window.partitionBy(shard, "range_").orderBy(order))
    numbered = split.withColumn("rank_", rank).join(starts, [shard, "range_"])
    return numbered.withColumn(into, F.col("start_") + F.col("rank_") - 1).drop("range_", "rank_", "start_")


def shard_placement(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Shard, slot and size of every document, and its shard once there is one more."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    key = F.col("doc_id")
    placed = written(
        docs.select(
            "doc_id",
            (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
            F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
            F.lit("key").alias("law"),
            shard_of(key, shard_tree(shards)).alias("shard"),
            shard_of(key, shard_tree(shards + 1)).alias("grown_shard"),
        ),
        "placement",
    )
    return with_slots(placed).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
