"""Near-duplicate documents by HyperMinHash.

A document is the set of its word shingles. HyperMinHash sorts the shingle
hashes into buckets and keeps each bucket's minimum in compressed form: its
count of leading zeros and a few mantissa bits.

1. Documents with equal sets are merged; one of them stands for all.
2. Runs of registers are hashed to bands. Documents that share a band are
   chained together into blocks, outside which no link is to be expected.
3. Within a block, registers estimate the Jaccard similarity, corrected for
   chance collisions, and exact set intersections confirm each link. Only links
   that join something new are looked for, never all pairs. A block too large
   for one task is dealt out in pairs of parts that together cover it.
4. Connected components of the confirmed links are the groups of duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.components import connected_components
from churnlens.llm.membership import possible_rows
from churnlens.llm.store import bound_batches, read_table, written
from churnlens.llm.word_hashes import mixed, small_batches, text_words

BUCKETS = 256
MANTISSA = 10  # bits kept of each minimum after its leading one
REST = 56  # bits of a hash that are not its bucket
MISSED = 1e-5  # chance that a pair at the threshold shares no band, at most
BATCH_CHARS = 3_000_000  # characters of text a task sketches at a time
PART_ROWS = 512  # documents of a part of a large block
PART_SHINGLES = 1_000_000
DEVIATIONS = 4.5  # how far below the threshold an estimate may lie before a pair is left unconfirmed
COLLISION = 0.169919487159739  # share of equal registers by chance, times 2^MANTISSA, for sets of equal size


def shingle_sets(texts: pd.Series, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle as a whole."""
    words, at = text_words(texts, len(texts))
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[k : k + len(total)]
    shingles, sets = mixed(total), []
    for a, b in zip(at[:-1], at[1:]):
        if b - a >= size:
            sets.append(np.unique(shingles[a : b - size + 1]))
        else:
            whole = int.from_bytes(blake2b(words[a:b].tobytes(), digest_size=8).digest(), "little")
            sets.append(np.array([whole] if b > a else [], np.uint64))
    return sets


def registers(shingles: np.ndarray) -> np.ndarray:
    """One 16-bit register per bucket: leading zeros and mantissa of its smallest hash, or 0 when empty."""
    out = np.zeros(BUCKETS, np.uint16)
    bucket = shingles >> np.uint64(REST)
    first = np.flatnonzero(np.diff(bucket.astype(np.int64), prepend=-1))
    least = (shingles[first] & np.uint64((1 << REST) - 1)) | np.uint64(1)
    length = np.frexp(least.astype(np.float64))[1].clip(1, REST)  # of the number in bits
    tail = (least << (np.uint64(REST + 8) - length.astype(np.uint64))) << np.uint64(1)
    out[bucket[first].astype(int)] = ((REST - length + 1) << MANTISSA) | (tail >> np.uint64(64 - MANTISSA)).astype(int)
    return out


def band_rows(percent: int) -> int:
    """The longest band that still finds a pair at the threshold with all but ``MISSED`` certainty."""
    share = percent / 100
    return max(r for r in range(1, 33) if r == 1 or (1 - share**r) ** (BUCKETS // r) <= MISSED)


_PROBES = np.argsort(np.random.default_rng(7).random((BUCKETS, BUCKETS)), axis=1)
_WEIGHTS = np.random.default_rng(8).integers(0, 2**63, BUCKETS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def bands(regs: np.ndarray, rows: int) -> np.ndarray:
    """Band keys of each row of registers. An empty bucket borrows from the first filled one in an order of its own."""
    full, todo = regs.copy(), np.arange(len(regs))
    for step in range(BUCKETS):
        todo = todo[(full[todo] == 0).any(axis=1)]
        if not len(todo):
            break
        part = full[todo]
        full[todo] = np.where(part == 0, regs[todo][:, _PROBES[:, step]], part)
    n = BUCKETS // rows
    weighted = (full[:, : n * rows].astype(np.uint64) + np.uint64(1)) * _WEIGHTS[: n * rows]
    return mixed(weighted.reshape(len(regs), n, rows).sum(axis=2, dtype=np.uint64) + np.arange(n, dtype=np.uint64)).view(np.int64)


def _estimates(one: np.ndarray, many: np.ndarray, size: int, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Jaccard estimates corrected for chance collisions, and the number of registers behind each."""
    used = ((many != 0) | (one != 0)).sum(axis=1).clip(1)
    equal = ((many == one) & (many != 0)).sum(axis=1)
    ratio = size / sizes
    chance = COLLISION / (1 << MANTISSA) * 4 * ratio / (1 + ratio) ** 2
    return (equal / used - chance) / (1 - chance), used


def spanning_links(regs: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Confirmed links that connect whatever all links of these sets connect."""
    sizes, share = np.array([len(s) for s in sets]), percent / 100
    unseen, links = np.arange(len(sets)), []
    while len(unseen):
        queue, unseen = [unseen[0]], unseen[1:]
        while queue and len(unseen):
            one = queue.pop()
            rest = unseen[np.minimum(sizes[unseen], sizes[one]) >= share * np.maximum(sizes[unseen], sizes[one]) - 1e-9]
            guess, used = _estimates(regs[one], regs[rest], sizes[one], sizes[rest])
            near = rest[guess >= share - DEVIATIONS * np.sqrt(share * (1 - share) / used) - 1 / used]
            if not len(near):
                continue
            values = np.concatenate([sets[i] for i in near])
            place = np.searchsorted(sets[one], values).clip(max=sizes[one] - 1)
            common = np.add.reduceat((sets[one][place] == values).astype(int), np.cumsum([0, *sizes[near][:-1]]))
            hits = near[100 * common >= percent * (sizes[one] + sizes[near] - common)]
            links += [(one, i) for i in hits]
            queue += list(hits)
            unseen = unseen[~np.isin(unseen, hits)]
    return links


def duplicate_groups(docs: DataFrame, doc: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    Documents are linked when their shingle sets have a Jaccard similarity of at
    least ``percent``; ``component_id`` is the smallest id that links lead to.
    Null and empty texts have no shingles and no links. Rows with equal ids must
    be equal.
    """
    bound_batches(docs)
    rows = docs.select(F.col(doc).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    length = band_rows(percent)

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in small_batches(batches, BATCH_CHARS):
            sets = shingle_sets(b.text, shingle)
            keys = bands(np.array([registers(s) for s in sets]).reshape(-1, BUCKETS), length)
            yield pd.DataFrame(
                {
                    "doc_id": b.doc_id,
                    "n_shingles": [len(s) for s in sets],
                    "content": [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                    "bands": [k if len(s) else k[:0] for k, s in zip(keys, sets)],
                }
            )

    sketches = written(
        rows.mapInPandas(sketch, "doc_id long, n_shingles long, content binary, bands array<long>"), "duplicate-sketches"
    )
    standing = sketches.where("content is not null").groupBy("content").agg(F.min("doc_id").alias("first"))
    members = written(
        sketches.select("doc_id", "n_shingles", "content").join(standing, "content", "left").drop("content"), "duplicate-members"
    )
    firsts = members.where("doc_id = first").select("doc_id", "n_shingles").distinct()
    links = connected_components(_confirmed_links(rows, _blocks(sketches, firsts), shingle, percent))
    return (
        members.join(links.withColumnRenamed("node", "first"), "first", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
    )


def _blocks(sketches: DataFrame, firsts: DataFrame) -> DataFrame:
    """Documents chained by shared bands: ``doc_id``, ``n_shingles``, ``block``."""
    keys = sketches.join(firsts.select("doc_id"), "doc_id").select("doc_id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least != most")
    chained = keys.join(shared, "key").select("doc_id", "least")
    blocks = connected_components(chained, "doc_id", "least")
    return written(blocks.select(F.col("node").alias("doc_id"), F.col("component").alias("block")).join(firsts, "doc_id"), "duplicate-blocks")


def _confirmed_links(rows: DataFrame, blocks: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Enough confirmed links (``a``, ``b``) to connect all linked documents."""
    sizes = blocks.groupBy("block").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total"))
    parts = F.greatest(F.ceil(F.col("n") / PART_ROWS), F.ceil(F.col("total") / PART_SHINGLES)).cast("int")
    placed = blocks.join(sizes.select("block", parts.alias("parts")), "block").withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    )

    def load(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in small_batches(batches, BATCH_CHARS):
            sets = shingle_sets(b.text, shingle)
            yield b.drop(columns="text").assign(regs=[registers(s).tobytes() for s in sets], shingles=[s.tobytes() for s in sets])

    def confirm(group: pd.DataFrame) -> pd.DataFrame:
        regs = np.frombuffer(b"".join(group.regs), np.uint16).reshape(-1, BUCKETS)
        links = spanning_links(regs, [np.frombuffer(s, np.uint64) for s in group.shingles], percent)
        ids = group.doc_id.to_numpy()
        return pd.DataFrame({"a": [ids[i] for i, _ in links], "b": [ids[j] for _, j in links]}, dtype="int64")

    texts = possible_rows(rows, "doc_id", blocks).join(placed.select("doc_id", "block", "part", "parts"), "doc_id")
    loaded = texts.select("doc_id", "text", "block", "part", "parts").mapInPandas(
        load, "doc_id long, block long, part int, parts int, regs binary, shingles binary"
    )
    others = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("part"))
    )
    met = loaded.withColumn("other", F.explode(others))
    pair = F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")
    return met.select("doc_id", "regs", "shingles", "block", *pair).groupBy("block", "i", "j").applyInPandas(confirm, "a long, b long")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate group of every document: three-word shingles, similarity 0.85; the smallest id of a group is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return duplicate_groups(docs, shingle=3, percent=85).withColumn("kept", F.col("doc_id") == F.col("component_id"))
