"""Structured Streaming jobs that keep reports and tables current as rows arrive.

Sources are folders where raw table files land; each job reads them with the
table's explicit schema. Progress lives in a checkpoint folder, so a stopped
job restarts where it left off.

* The contract flow stream turns rows into flow events and keeps per-month
  event sums in Spark's state store (a streaming aggregation). Events are
  additive, so late rows simply add to their month, and after each batch the
  report is rebuilt from the small month table and replaces the previous one.
* Fact streams (invoices, usage, tickets) remove repeated ids across batches.
  Each micro-batch writes only its own partitions ``batch_id=N`` of the
  accepted rows and of its partial sums, with dynamic partition overwrite: if
  a batch is replayed after a failure it overwrites its own output, and rows
  are compared only with batches before it, so nothing is lost or counted
  twice. Copies of a row share its month, so accepted rows are kept by month and
  only the months of the batch are read. Reports are sums over the per-batch
  partial sums, which are tiny.
* The watch list reads invoices, usage and tickets as one stream with one
  checkpoint, so it doesn't matter which of them delivers first.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens.functions.dates import month_label, parse_billing_month
from churnlens.operators.conform import category_or_unknown, conform_payments, conform_tickets, conform_usage
from churnlens.operators.contracts import parse_contract_dates
from churnlens.operators.flow import aggregate_flow_events, flow_report_from_events
from churnlens.operators.warning_signals import count_warnings, warning_rows, watch_list
from churnlens.sources.sinks import overwrite_partitions, read_if_written, write_table
from churnlens.sources.tables import RAW_SCHEMAS

WATCH_LIST = "customer_id bigint, mes string, faturas_em_atraso bigint, usos_congestao_alta bigint, tickets bigint, sinais int"


def raw_stream(spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _start(df: DataFrame, checkpoint_dir: str, handler, mode: str = "append", available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint_dir).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _months(rows: DataFrame) -> list[str]:
    """The months of a batch. There are no more than the calendar has, so the driver can hold them."""
    return [r.mes for r in rows.select("mes").distinct().collect()]


def _readable_months(facts: DataFrame) -> DataFrame:
    """The readable months of raw facts."""
    return facts.select(parse_billing_month("ano_mes").alias("mes")).where("mes is not null")


def _unseen(rows: DataFrame, path: str, key: list[str], batch_id: int, arrived: DataFrame) -> DataFrame:
    """Rows whose ``key`` no batch before ``batch_id`` has stored at ``path``.

    Reads only the months in ``arrived``: those of ``rows``, where repeats need not be removed yet.
    """
    stored = read_if_written(rows.sparkSession, path)
    if stored is None:
        return rows
    earlier = stored.where((F.col("batch_id") < batch_id) & F.col("mes").isin(_months(arrived)))
    return rows.join(earlier.select(*key), key, "left_anti")


def _store(rows: DataFrame, path: str, batch_id: int) -> None:
    """Keep what a batch accepted, by month; a replayed batch replaces its own rows.

    Rows are dealt by month first. Otherwise every task would write a file for every month.
    """
    overwrite_partitions(rows.hint("rebalance", "mes").withColumn("batch_id", F.lit(batch_id)), path, ["mes", "batch_id"])


def start_contract_flow(spark: SparkSession, source_dir: str, report_dir: str, checkpoint_dir: str,
                        files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the monthly flow report at ``report_dir`` equal to the report over all arrived rows."""
    rows = raw_stream(spark, source_dir, "fato_contratos", files_per_batch)
    events = aggregate_flow_events(parse_contract_dates(rows.select("data_inicio", "data_cancelamento")))

    def publish(month_events: DataFrame, batch_id: int) -> None:
        month_events.persist()
        write_table(flow_report_from_events(month_events), report_dir)
        month_events.unpersist()

    return _start(events, checkpoint_dir, publish, mode="complete", available_now=available_now)


def start_payments_billing(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                           files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Monthly billing totals over invoices that arrive late and repeated.

    Writes ``invoices`` (accepted, one per id), ``quarantine``, ``pairs``
    (first sighting of each month and customer), ``sums`` and ``report``
    under ``out_dir``.
    """
    invoices_dir, pairs_dir = os.path.join(out_dir, "invoices"), os.path.join(out_dir, "pairs")
    sums_dir, quarantine_dir = os.path.join(out_dir, "sums"), os.path.join(out_dir, "quarantine")
    report_dir = os.path.join(out_dir, "report")

    def process(batch: DataFrame, batch_id: int) -> None:
        good, bad = conform_payments(batch)
        overwrite_partitions(bad.withColumn("batch_id", F.lit(batch_id)), quarantine_dir, ["batch_id"])
        new = _unseen(good, invoices_dir, ["pagamento_id"], batch_id, _readable_months(batch)).persist()
        _store(new, invoices_dir, batch_id)
        pairs = new.select("mes", "customer_id").distinct()
        new_pairs = _unseen(pairs, pairs_dir, ["mes", "customer_id"], batch_id, new).persist()
        _store(new_pairs, pairs_dir, batch_id)
        per_month = new.groupBy("mes").agg(
            F.count(F.lit(1)).alias("faturas"),
            F.sum(F.col("valor_fatura").cast("decimal(38,6)")).alias("valor_faturado"),
            F.sum(F.col("valor_pago").cast("decimal(38,6)")).alias("valor_pago"),
            F.count_if(F.col("foi_pago") == F.lit(False)).alias("faturas_nao_pagas"),
        )
        customers = new_pairs.groupBy("mes").agg(F.count(F.lit(1)).alias("clientes"))
        sums = per_month.join(customers, "mes", "full").withColumn("batch_id", F.lit(batch_id))
        overwrite_partitions(sums, sums_dir, ["batch_id"])
        new.unpersist()
        new_pairs.unpersist()
        totals = spark.read.schema(sums.schema).parquet(sums_dir).groupBy("mes").agg(
            F.sum("faturas").cast("bigint").alias("faturas"),
            F.sum("valor_faturado").cast("double").alias("valor_faturado"),
            F.coalesce(F.sum("valor_pago").cast("double"), F.lit(0.0)).alias("valor_pago"),
            F.sum("faturas_nao_pagas").cast("bigint").alias("faturas_nao_pagas"),
            F.sum("clientes").cast("bigint").alias("clientes"),
        )
        write_table(totals.where(F.col("faturas") > 0), report_dir)

    return _start(raw_stream(spark, source_dir, "fato_pagamentos", files_per_batch), checkpoint_dir, process,
                  available_now=available_now)


def start_usage_append(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                       files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append conformed usage rows whose id is not yet in ``out_dir/usage``; quarantine bad months."""
    usage_dir, quarantine_dir = os.path.join(out_dir, "usage"), os.path.join(out_dir, "quarantine")

    def process(batch: DataFrame, batch_id: int) -> None:
        good, bad = conform_usage(batch)
        overwrite_partitions(bad.withColumn("batch_id", F.lit(batch_id)), quarantine_dir, ["batch_id"])
        _store(_unseen(good, usage_dir, ["uso_mensal_id"], batch_id, _readable_months(batch)), usage_dir, batch_id)

    return _start(raw_stream(spark, source_dir, "fato_uso_mensal", files_per_batch), checkpoint_dir, process,
                  available_now=available_now)


def start_tickets_daily(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                        files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Daily tickets opened per category, each ticket id once across batches."""
    tickets_dir, sums_dir = os.path.join(out_dir, "tickets"), os.path.join(out_dir, "sums")
    report_dir = os.path.join(out_dir, "report")

    def process(batch: DataFrame, batch_id: int) -> None:
        good = conform_tickets(batch).withColumn("mes", month_label("data_abertura"))
        new = _unseen(good, tickets_dir, ["ticket_id"], batch_id, batch.select(month_label("data_abertura").alias("mes"))).persist()
        _store(new, tickets_dir, batch_id)
        sums = new.groupBy("data_abertura", category_or_unknown("categoria").alias("categoria")).agg(
            F.count(F.lit(1)).alias("abertos"),
            F.count_if(F.col("data_fechamento").isNotNull()).alias("fechados"),
            F.count_if(F.col("sla_atingido")).alias("sla_atingido"),
        )
        sums = sums.withColumn("batch_id", F.lit(batch_id))
        overwrite_partitions(sums, sums_dir, ["batch_id"])
        new.unpersist()
        report = spark.read.schema(sums.schema).parquet(sums_dir).groupBy("data_abertura", "categoria").agg(
            *[F.sum(c).cast("bigint").alias(c) for c in ("abertos", "fechados", "sla_atingido")]
        )
        write_table(report, report_dir)

    return _start(raw_stream(spark, source_dir, "fato_tickets", files_per_batch), checkpoint_dir, process,
                  available_now=available_now)


def start_watch_list(spark: SparkSession, sources: Mapping[str, str], out_dir: str, checkpoint_dir: str, least: int = 2,
                     files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the list of customers with several warning signals in a month.

    ``sources`` names the folder where each of the three fact tables lands. Under
    ``out_dir``, ``warnings`` holds the facts that warn, one per id, ``sums`` their
    number per customer and month, ``quarantine`` the rows with an unreadable month
    and ``report`` the list, of which each batch rewrites the months it touches.
    """
    seen_dir, sums_dir = os.path.join(out_dir, "warnings"), os.path.join(out_dir, "sums")
    quarantine_dir, report_dir = os.path.join(out_dir, "quarantine"), os.path.join(out_dir, "report")

    def process(batch: DataFrame, batch_id: int) -> None:
        unreadable = batch.where("mes is null").drop("mes").withColumn("batch_id", F.lit(batch_id))
        overwrite_partitions(unreadable, quarantine_dir, ["batch_id"])
        arrived = batch.where("mes is not null").drop("linha")
        new = _unseen(arrived.dropDuplicates(["sinal", "id"]), seen_dir, ["sinal", "id"], batch_id, arrived).persist()
        _store(new, seen_dir, batch_id)
        counts = count_warnings(new)
        _store(counts, sums_dir, batch_id)
        touched = _months(new)
        new.unpersist()
        if touched:
            so_far = spark.read.parquet(sums_dir).where((F.col("batch_id") <= batch_id) & F.col("mes").isin(touched))
            overwrite_partitions(watch_list(so_far, least).hint("rebalance", "mes"), report_dir, ["mes"])

    facts = [raw_stream(spark, sources[t], t, files_per_batch) for t in ("fato_pagamentos", "fato_uso_mensal", "fato_tickets")]
    return _start(warning_rows(*facts), checkpoint_dir, process, available_now=available_now)


def read_watch_list(spark: SparkSession, out_dir: str) -> DataFrame:
    """The watch list as last written; empty while no customer is on it."""
    listed = read_if_written(spark, os.path.join(out_dir, "report"))
    nobody = spark.createDataFrame([], WATCH_LIST)
    return nobody if listed is None else listed.select(*nobody.columns)


def read_usage_table(spark: SparkSession, out_dir: str) -> DataFrame:
    columns = conform_usage(spark.createDataFrame([], RAW_SCHEMAS["fato_uso_mensal"]))[0].columns
    return spark.read.parquet(os.path.join(out_dir, "usage")).select(*columns)


def read_report(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "report"))
