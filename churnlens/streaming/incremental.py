"""Refresh the monthly flow report from newly landed contract files.

Flow events are additive, so a refresh only has to turn the rows of files not
seen before into per-month event sums and add them to the stored ones:

1. ``events/run=R`` under the state folder gets the event sums of the new files;
2. ``files`` gets the new files' names with R, and with that the run counts;
3. the report over all counted runs is published as version R.

A run stopped before step 2 is redone from the same files. A run stopped before
step 3 left the published report behind the recorded files, which the next
refresh notices, and it publishes the report even if no new file has landed. The
report itself is built from a few rows per run, so it is always built whole.
"""

from __future__ import annotations

import os
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.contracts import parse_contract_dates
from churnlens.operators.flow import aggregate_flow_events, flow_report_from_events
from churnlens.sources.sinks import overwrite_partitions, publish, published, published_version, read_if_written
from churnlens.sources.tables import RAW_SCHEMAS


def _record_files(spark: SparkSession, files: list[str], run: int, files_dir: str) -> None:
    rows = spark.createDataFrame([(f, run) for f in files], "arquivo string, run int")
    rows.write.mode("append").parquet(files_dir)


def refresh_monthly_flow(spark: SparkSession, landing_dir: str, state_dir: str, report_dir: str) -> DataFrame | None:
    """Process landed files not yet recorded and return the refreshed report; None before any file has landed."""
    files_dir, events_dir = os.path.join(state_dir, "files"), os.path.join(state_dir, "events")
    done = read_if_written(spark, files_dir, "arquivo string, run int")
    recorded = {r.arquivo: r.run for r in done.collect()} if done is not None else {}
    run = max(recorded.values(), default=-1)

    schema = RAW_SCHEMAS["fato_contratos"]
    landed = read_if_written(spark, landing_dir, schema)
    new = sorted(set(landed.inputFiles() if landed is not None else ()) - set(recorded))
    if new:
        run += 1
        rows = spark.read.schema(schema).parquet(*map(unquote, new))
        events = aggregate_flow_events(parse_contract_dates(rows.select("data_inicio", "data_cancelamento")))
        overwrite_partitions(events.withColumn("run", F.lit(run)), events_dir, ["run"])
        _record_files(spark, new, run, files_dir)

    if published_version(spark, report_dir) < run:
        counted = spark.read.parquet(events_dir).where(F.col("run") <= run)
        totals = counted.groupBy("mes").agg(*[F.sum(c).alias(c) for c in ("d_base", "d_canc", "d_ativ")])
        publish(flow_report_from_events(totals), report_dir, run)
    return published(spark, report_dir)
