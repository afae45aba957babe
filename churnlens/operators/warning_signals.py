"""Warning signals: customers billed late, served by a bad network, or in touch with support.

A customer shows ``cobranca`` in a month with an invoice that is late or unpaid,
``rede`` with a usage row at high congestion, and ``atendimento`` with a ticket
opened.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.dates import month_from_label, month_label, month_start, month_start_on_or_after, next_month, parse_billing_month
from churnlens.functions.metrics import rounded_ratio
from churnlens.operators.conform import congestion_level

BILLING, NETWORK, SUPPORT = SIGNALS = ("cobranca", "rede", "atendimento")
COUNTS = {BILLING: "faturas_em_atraso", NETWORK: "usos_congestao_alta", SUPPORT: "tickets"}
MONTHS_BEFORE = 3


def _billed_late() -> Column:
    """Late or unpaid; an unknown delay or flag is no warning."""
    return F.coalesce(F.col("dias_atraso") > 0, F.lit(False)) | F.coalesce(~F.col("foi_pago"), F.lit(False))


def warning_rows(invoices: DataFrame, usage: DataFrame, tickets: DataFrame) -> DataFrame:
    """The raw facts that warn: ``sinal``, ``id``, ``customer_id``, ``mes``.

    Rows with an unreadable month come too, whether they warn or not, with a null
    ``mes`` and the whole row as JSON in ``linha``. Copies are not removed, so the
    facts may be streams.
    """
    month = parse_billing_month("ano_mes")
    shown = (
        (BILLING, invoices, "pagamento_id", month, _billed_late()),
        (NETWORK, usage, "uso_mensal_id", month, F.coalesce(congestion_level("congestao_rede") == "alta", F.lit(False))),
        (SUPPORT, tickets, "ticket_id", month_label("data_abertura"), F.lit(True)),
    )
    found = []
    for signal, rows, key, mes, warns in shown:
        kept = rows.where(warns | mes.isNull())
        line = F.when(mes.isNull(), F.to_json(F.struct(*rows.columns)))
        found.append(kept.select(F.lit(signal).alias("sinal"), F.col(key).alias("id"), "customer_id", mes.alias("mes"), line.alias("linha")))
    return reduce(DataFrame.unionByName, found)


def count_warnings(rows: DataFrame) -> DataFrame:
    """Warnings of each kind per customer and month."""
    return rows.groupBy("customer_id", "mes").agg(*[F.count_if(F.col("sinal") == s).alias(c) for s, c in COUNTS.items()])


def watch_list(counts: DataFrame, least: int = 2) -> DataFrame:
    """Customer-months that show at least ``least`` of the three signals; ``counts`` may hold several rows of each."""
    total = counts.groupBy("customer_id", "mes").agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTS.values()])
    shown = sum((F.col(c) > 0).cast("int") for c in COUNTS.values())
    return total.withColumn("sinais", shown).where(F.col("sinais") >= least)


def contract_spells(contracts: DataFrame, *also: str) -> DataFrame:
    """Each contract's first month in the opening base, and its last, in which it was cancelled (null if live)."""
    first, last = month_start_on_or_after("data_inicio"), month_start("data_cancelamento")
    spells = contracts.select("customer_id", *also, first.alias("de"), last.alias("ate"))
    return spells.where("de is not null and (ate is null or de <= ate)")


def _base_by_customer(spells: DataFrame) -> DataFrame:
    """Changes of a customer's opening base, and cancellations from it, per month."""

    def event(month: Column, base: int, lost: int) -> Column:
        return F.struct(month.alias("mes"), F.lit(base).alias("entram"), F.lit(lost).alias("perdidos"))

    events = F.array(event(F.col("de"), 1, 0), event(F.col("ate"), 0, 1), event(next_month("ate"), -1, 0))
    return spells.select("customer_id", F.inline(events)).where("mes is not null").groupBy("customer_id", "mes").agg(
        F.sum("entram").alias("entram"), F.sum("perdidos").alias("perdidos")
    )


def recent_signals(warnings: DataFrame) -> DataFrame:
    """In how many of the three months before ``mes`` a customer showed each signal, where any was shown."""
    shown = warnings.select("customer_id", "sinal", month_from_label("mes").alias("visto")).distinct()
    after = shown.select("customer_id", "sinal", F.explode(F.array(*[F.add_months("visto", i + 1) for i in range(MONTHS_BEFORE)])).alias("mes"))
    return after.groupBy("customer_id", "mes").agg(*[F.count_if(F.col("sinal") == s).alias(s) for s in SIGNALS])


def churn_by_warning_months(contracts: DataFrame, warnings: DataFrame, first_month: Column, last_month: Column) -> DataFrame:
    """Churn by how many of the three months before showed a signal, from ``first_month`` to ``last_month``.

    ``contracts`` have dates and one row each. Contract-months are not built: a
    customer's opening base is a running sum over its months with a change or a
    warning, at most one row a month however many contracts it holds. Months
    without any recent warning are what remains of the totals.
    """
    spells = contract_spells(contracts)
    inside = F.floor(F.months_between(F.least(F.coalesce("ate", last_month), last_month), F.greatest("de", first_month))) + 1
    totals = spells.agg(
        F.coalesce(F.sum(F.greatest(inside, F.lit(0))), F.lit(0)).alias("todos"),
        F.count_if(F.col("ate").between(first_month, last_month)).alias("todos_perdidos"),
    )

    timeline = _base_by_customer(spells).join(recent_signals(warnings), ["customer_id", "mes"], "full")
    so_far = Window.partitionBy("customer_id").orderBy("mes").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    based = timeline.withColumn("base", F.sum(F.coalesce("entram", F.lit(0))).over(so_far))
    at_risk = based.where((F.col("base") > 0) & F.col("mes").between(first_month, last_month))
    per_signal = F.array(*[F.struct(F.lit(s).alias("sinal"), F.col(s).cast("int").alias("meses_com_sinal")) for s in SIGNALS])
    warned = at_risk.select("base", F.coalesce("perdidos", F.lit(0)).alias("perdidos"), F.inline(per_signal)).where("meses_com_sinal > 0")
    counted = warned.groupBy("sinal", "meses_com_sinal").agg(F.sum("base").alias("base"), F.sum("perdidos").alias("perdidos"))

    levels = F.explode(F.sequence(F.lit(0), F.lit(MONTHS_BEFORE))).alias("meses_com_sinal")
    grid = totals.select("*", F.explode(F.array(*map(F.lit, SIGNALS))).alias("sinal")).select("*", levels)
    filled = grid.join(counted, ["sinal", "meses_com_sinal"], "left").fillna(0, ["base", "perdidos"])
    of_signal = Window.partitionBy("sinal")

    def or_rest(count: str, total: str) -> Column:
        return F.when(F.col("meses_com_sinal") == 0, F.col(total) - F.sum(count).over(of_signal)).otherwise(F.col(count)).cast("bigint")

    told = filled.select(
        "sinal", "meses_com_sinal", or_rest("base", "todos").alias("contratos_mes"), or_rest("perdidos", "todos_perdidos").alias("cancelamentos")
    )
    return told.withColumn("taxa_churn", rounded_ratio("cancelamentos", "contratos_mes")).orderBy("sinal", "meses_com_sinal")
