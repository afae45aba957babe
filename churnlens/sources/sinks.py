"""Writing reports and tables.

``write_table`` replaces a folder's content and leaves nothing behind if it is
stopped half-way, so a rerun is needed then. Tables that must stay readable
throughout are published in versions instead: ``publish`` writes a new version
beside the old ones and only then names it in a list that ``published`` reads.
Output is written in parallel by the tasks, never funnelled through one
partition.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as a Parquet folder, replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` partitioned, replacing only the partitions it holds.

    Other partitions of an existing table stay as they are (dynamic partition
    overwrite), so loading one month again does not erase the others.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_if_written(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The table at ``path``, or None if the folder is missing or empty. Any other error is raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in NOTHING_WRITTEN:
            raise
        return None


def published_version(spark: SparkSession, path: str) -> int:
    """The newest complete version of a published table; -1 before the first."""
    listed = read_if_written(spark, os.path.join(path, "versions"), "version int")
    newest = listed.agg(F.max("version")).first()[0] if listed is not None else None
    return -1 if newest is None else newest


def version_folder(path: str, version: int) -> str:
    return os.path.join(path, f"version-{version}")


def announce(spark: SparkSession, path: str, version: int) -> None:
    """Let readers see ``version``, whose folder must be complete."""
    spark.range(1).select(F.lit(version).alias("version")).write.mode("append").parquet(os.path.join(path, "versions"))


def publish(df: DataFrame, path: str, version: int) -> None:
    """Write ``df`` as ``version``; readers see it once it is complete."""
    write_table(df, version_folder(path, version))
    announce(df.sparkSession, path, version)


def published(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version, or None before the first."""
    version = published_version(spark, path)
    return None if version < 0 else spark.read.parquet(version_folder(path, version))


def publish_next(df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` after the newest version and return it as stored."""
    publish(df, path, published_version(df.sparkSession, path) + 1)
    return published(df.sparkSession, path)
