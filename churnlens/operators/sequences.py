"""Ordered patterns of events in the three months before a contract's reference month.

A pattern names one to three events, each in a later month than the one before.
Facts become distinct events per customer and month first, and contracts of a
customer with the same reference month are one window, so the patterns of a
window depend on the kinds of events in it and not on how many contracts or
facts the customer has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.dates import month_from_label, month_label, next_month
from churnlens.functions.metrics import ratio
from churnlens.operators.conform import category_or_unknown
from churnlens.operators.contracts import ACTIVE, CHURNED
from churnlens.operators.drivers import MONTHS_BEFORE, usage_month_stats

THEN = " > "


def monthly_events(payments: DataFrame, usage: DataFrame, tickets: DataFrame) -> DataFrame:
    """``customer_id``, ``mes`` and ``evento`` of conformed facts; an event may be listed several times.

    ``queda_uso`` compares a month with usage rows to the calendar month before,
    which need not lie in any contract's window.
    """
    by_month = Window.partitionBy("customer_id").orderBy("mes")
    used = usage_month_stats(usage).select(
        "customer_id", "mes", "meses_congestao_alta", "dados",
        F.lag("mes").over(by_month).alias("mes_anterior"), F.lag("dados").over(by_month).alias("dados_antes"),
    )
    follows = month_label(next_month(month_from_label("mes_anterior"))) == F.col("mes")
    shown = (
        (payments, {"atraso": F.col("dias_atraso") > 0, "nao_pago": ~F.col("foi_pago")}),
        (used, {"congestao": F.col("meses_congestao_alta") > 0, "queda_uso": follows & (F.col("dados") * 2 < F.col("dados_antes"))}),
    )
    opened = F.concat(F.lit("ticket "), category_or_unknown("categoria"))
    found = [tickets.select("customer_id", month_label("data_abertura").alias("mes"), opened.alias("evento"))]
    for facts, events in shown:
        names = F.array_compact(F.array(*[F.when(happened, F.lit(name)) for name, happened in events.items()]))
        found.append(facts.select("customer_id", "mes", F.explode(names).alias("evento")))
    return reduce(DataFrame.unionByName, found)


def _followed(first: Column, later: Column) -> Column:
    """Every pattern of ``first`` followed by every one of ``later``."""
    return F.flatten(F.transform(first, lambda a: F.transform(later, lambda b: F.concat(a, F.lit(THEN), b))))


def pre_churn_sequences(base: DataFrame, events: DataFrame, least: float = 0.01) -> DataFrame:
    """Patterns that customers with churned contracts show more often than those with active ones.

    ``base`` has labelled contracts with their reference month. A customer counts
    once per label, and under both if it holds contracts of both. ``least`` is the
    smallest share of customers with churned contracts that a pattern may have.
    """
    labels = {"cancelados": CHURNED, "ativos": ACTIVE}
    windows = base.where("customer_id is not null").groupBy("customer_id", "mes_referencia").agg(
        *[F.max(F.col("status_churn") == label).alias(name) for name, label in labels.items()]
    )
    keyed = windows.select("*", F.explode(F.sequence(F.lit(1), F.lit(MONTHS_BEFORE))).alias("antes"))
    seen = keyed.withColumn("mes", month_label(F.add_months("mes_referencia", -F.col("antes")))).join(events, ["customer_id", "mes"])
    by_window = seen.groupBy("customer_id", "mes_referencia", *labels).agg(
        *[F.collect_set(F.when(F.col("antes") == k, F.col("evento"))).alias(f"mes_{k}") for k in range(1, MONTHS_BEFORE + 1)]
    )
    third, second, last = F.col("mes_3"), F.col("mes_2"), F.col("mes_1")
    patterns = F.concat(
        third, second, last,
        _followed(third, F.array_union(second, last)), _followed(second, last),
        _followed(_followed(third, second), last),
    )
    per_customer = by_window.select("customer_id", *labels, F.explode(F.array_distinct(patterns)).alias("padrao")).groupBy(
        "customer_id", "padrao"
    ).agg(*[F.max(name).alias(name) for name in labels])
    counts = per_customer.groupBy("padrao").agg(*[F.count_if(name).alias(name) for name in labels])
    customers = windows.groupBy("customer_id").agg(*[F.max(name).alias(name) for name in labels])
    totals = customers.agg(F.struct(*[F.count_if(name).alias(name) for name in labels])).scalar()
    rates = [F.coalesce(ratio(name, totals[name]), F.lit(0.0)).alias(f"taxa_{name}") for name in labels]
    told = counts.select("padrao", *labels, *rates)
    return told.where((F.col("taxa_cancelados") >= least) & (F.col("taxa_cancelados") > F.col("taxa_ativos"))).orderBy(
        F.desc("taxa_cancelados"), "padrao"
    )
