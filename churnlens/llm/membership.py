"""Telling rows with a wanted key from the rest before anything is shuffled.

Long texts are costly to shuffle, and most joins on documents concern few of
them. The wanted keys are hashed into a bitmap of fixed size, which is small
enough to broadcast whatever the number of keys. A row whose bit is not set
surely has no wanted key; only the others go on to the exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 23  # bits; the bitmap has at most SLOTS / 64 rows


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SLOTS))


def _marked(rows: DataFrame, key: str, keys: DataFrame, wanted: str) -> DataFrame:
    bit = F.expr("shiftleft(1L, cast(slot_ % 64 as int))")
    bitmap = (
        keys.select(_slot(F.col(wanted)).alias("slot_"))
        .groupBy(F.floor(F.col("slot_") / 64).alias("word_"))
        .agg(F.bit_or(bit).alias("bits_"))
    )
    slotted = rows.withColumn("slot_", _slot(F.col(key))).withColumn("word_", F.floor(F.col("slot_") / 64))
    return slotted.join(F.broadcast(bitmap), "word_", "left").withColumn(
        "possible_", F.coalesce(F.col("bits_").bitwiseAND(bit) != 0, F.lit(False))
    )


def possible_rows(rows: DataFrame, key: str, keys: DataFrame, wanted: str | None = None) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not among ``keys``."""
    return _marked(rows, key, keys, wanted or key).where("possible_").select(*rows.columns)


def remove_keys(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """``rows`` whose ``key`` is not among ``keys``, exactly. A null key is never removed."""
    marked = _marked(rows, key, keys, key)
    checked = marked.where("possible_").select(*rows.columns).join(keys.select(key), key, "left_anti").select(*rows.columns)
    return marked.where("not possible_").select(*rows.columns).unionByName(checked)
