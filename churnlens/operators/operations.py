"""Billing, collection, support, network and customer-level reports.

All of them work on conformed facts. Facts are reduced per customer (and
month or day) with partial aggregation before any join, so the hot corporate
accounts cost one row per key, and joins to contracts or customers move
reduced rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.dates import month_label, month_start
from churnlens.functions.metrics import exact_sum, ratio, rounded_ratio
from churnlens.functions.text import strip_ws
from churnlens.operators.conform import NOT_REPORTED, category_or_unknown
from churnlens.operators.contracts import ACTIVE, CHURNED
from churnlens.operators.coverage import coverage_at
from churnlens.operators.labels import labelled_contracts

# Sketch size for distinct counts: 2^16 registers give about 0.4% relative
# error, and counts in the low thousands are still held exactly as coupons.
HLL_LG_K = 16
# Quantile sketch accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def open_amount() -> Column:
    return F.col("valor_fatura") - F.coalesce(F.col("valor_pago"), F.lit(0.0))


def billing_by_month(payments: DataFrame) -> DataFrame:
    """Invoices, distinct customers, billed and paid amounts, collection rate, ARPU, lateness."""
    agg = payments.groupBy("mes").agg(
        F.count(F.lit(1)).alias("faturas"),
        F.count_distinct("customer_id").alias("clientes"),
        exact_sum("valor_fatura").alias("valor_faturado"),
        F.coalesce(exact_sum("valor_pago"), F.lit(0.0)).alias("valor_pago"),
        F.count_if(F.col("dias_atraso") > 0).alias("faturas_atrasadas"),
        F.avg("dias_atraso").alias("atraso_medio"),
    )
    return agg.select(
        "mes",
        F.col("faturas").cast("bigint").alias("faturas"),
        F.col("clientes").cast("bigint").alias("clientes"),
        "valor_faturado",
        "valor_pago",
        rounded_ratio("valor_pago", "valor_faturado").alias("taxa_recebimento"),
        ratio("valor_faturado", "clientes").alias("arpu"),
        F.col("faturas_atrasadas").cast("bigint").alias("faturas_atrasadas"),
        "atraso_medio",
    ).orderBy("mes")


def aging_band(days: Column) -> Column:
    return (
        F.when(days.isNull(), F.lit("desconhecido"))
        .when(days <= 30, F.lit("0-30"))
        .when(days <= 60, F.lit("31-60"))
        .when(days <= 90, F.lit("61-90"))
        .otherwise(F.lit("90+"))
    )


def unpaid_aging(payments: DataFrame) -> DataFrame:
    """Open receivables per billing month and band of days late."""
    open_inv = payments.where(open_amount() > 0)
    return (
        open_inv.groupBy("mes", aging_band(F.col("dias_atraso")).alias("faixa_atraso"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("faturas"), exact_sum(open_amount()).alias("valor_em_aberto"))
        .orderBy("mes", "faixa_atraso")
    )


def top_debtors(payments: DataFrame, k: int = 100) -> DataFrame:
    """The k customers with the largest summed open amount (ties by id)."""
    per = payments.where(open_amount() > 0).groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("faturas_em_aberto"), exact_sum(open_amount()).alias("valor_em_aberto")
    )
    order = [F.col("valor_em_aberto").desc(), F.col("customer_id").asc()]
    top = per.orderBy(*order).limit(k)
    # The window runs over the k rows kept by the top-k, not over all customers.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("posicao"),
        "customer_id",
        "faturas_em_aberto",
        "valor_em_aberto",
    )


def delay_quantiles(payments: DataFrame) -> DataFrame:
    """Approximate median, p90 and p99 of days late per month (mergeable quantile summaries)."""
    known = payments.where(F.col("dias_atraso").isNotNull())
    q = F.percentile_approx("dias_atraso", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = known.groupBy("mes").agg(F.count(F.lit(1)).cast("bigint").alias("faturas"), q.alias("q"))
    return agg.select(
        "mes",
        "faturas",
        F.col("q")[0].cast("int").alias("atraso_p50"),
        F.col("q")[1].cast("int").alias("atraso_p90"),
        F.col("q")[2].cast("int").alias("atraso_p99"),
    ).orderBy("mes")


def billed_customers(payments: DataFrame) -> DataFrame:
    """Approximate distinct billed customers per month and overall from HLL sketches.

    Monthly sketches are built once and merged for the overall row, so the
    invoice history is scanned a single time.
    """
    monthly = payments.groupBy("mes").agg(
        F.count(F.lit(1)).alias("faturas"), F.hll_sketch_agg("customer_id", HLL_LG_K).alias("sk")
    )
    total = monthly.agg(
        F.lit("total").alias("mes"),
        F.sum("faturas").alias("faturas"),
        F.hll_union_agg("sk").alias("sk"),
    )
    both = monthly.unionByName(total)
    return both.select(
        "mes",
        F.col("faturas").cast("bigint").alias("faturas"),
        F.hll_sketch_estimate("sk").cast("bigint").alias("clientes_aprox"),
    )


def ticket_sla(tickets: DataFrame) -> DataFrame:
    """Volume, backlog, SLA share and mean days to close per opening month and category."""
    t = tickets.withColumn("categoria", category_or_unknown("categoria"))
    agg = t.groupBy(month_label("data_abertura").alias("mes"), "categoria").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("data_fechamento").isNull()).alias("abertos"),
        F.count_if(F.col("sla_atingido")).alias("sla_sim"),
        F.count("sla_atingido").alias("sla_conhecido"),
        F.avg("dias_para_fechar").alias("dias_medios_fechamento"),
        F.count_if(F.col("fechado_antes_de_abrir")).alias("fechado_antes_de_abrir"),
    )
    return agg.select(
        "mes",
        "categoria",
        F.col("tickets").cast("bigint").alias("tickets"),
        F.col("abertos").cast("bigint").alias("abertos"),
        rounded_ratio("sla_sim", "sla_conhecido").alias("taxa_sla"),
        "dias_medios_fechamento",
        F.col("fechado_antes_de_abrir").cast("bigint").alias("fechado_antes_de_abrir"),
    ).orderBy("mes", "categoria")


def congestion_by_month(usage: DataFrame) -> DataFrame:
    """Share of usage rows at each congestion level per month, with distinct customers."""
    u = usage.withColumn("congestao_rede", category_or_unknown("congestao_rede"))
    agg = u.groupBy("mes", "congestao_rede").agg(
        F.count(F.lit(1)).alias("linhas"), F.count_distinct("customer_id").alias("clientes")
    )
    month_total = F.sum("linhas").over(Window.partitionBy("mes"))
    return agg.select(
        "mes",
        "congestao_rede",
        F.col("linhas").cast("bigint").alias("linhas"),
        rounded_ratio(F.col("linhas"), month_total).alias("participacao"),
        F.col("clientes").cast("bigint").alias("clientes"),
    ).orderBy("mes", "congestao_rede")


def congestion_by_state(usage: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of usage rows at high congestion per customer state (conformed uf)."""
    per_customer = usage.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("linhas"), F.count_if(F.col("congestao_rede") == "alta").alias("alta")
    )
    states = customers.select("customer_id", "uf")
    joined = per_customer.join(states, on="customer_id", how="left").withColumn(
        "uf", F.coalesce(F.col("uf"), F.lit(NOT_REPORTED))
    )
    agg = joined.groupBy("uf").agg(F.sum("linhas").alias("linhas"), F.sum("alta").alias("alta"))
    # One row per state.
    rank = F.dense_rank().over(Window.orderBy(ratio("alta", "linhas").desc_nulls_last()))
    return agg.select(
        "uf",
        F.col("linhas").cast("bigint").alias("linhas"),
        F.col("alta").cast("bigint").alias("alta"),
        rounded_ratio("alta", "linhas").alias("participacao_alta"),
        rank.cast("int").alias("posicao"),
    ).orderBy("posicao", "uf")


def billing_usage_reconciliation(payments: DataFrame, usage: DataFrame) -> DataFrame:
    """Per month: invoice and usage counts and customer-months present in only one of them."""
    inv = payments.groupBy("customer_id", "mes").agg(F.count(F.lit(1)).alias("nf"))
    use = usage.groupBy("customer_id", "mes").agg(F.count(F.lit(1)).alias("nu"))
    both = inv.join(use, on=["customer_id", "mes"], how="full")
    agg = both.groupBy("mes").agg(
        F.coalesce(F.sum("nf"), F.lit(0)).alias("faturas"),
        F.coalesce(F.sum("nu"), F.lit(0)).alias("usos"),
        F.count_if(F.col("nu").isNull()).alias("clientes_so_fatura"),
        F.count_if(F.col("nf").isNull()).alias("clientes_so_uso"),
        F.count_if(F.col("nf").isNotNull() & F.col("nu").isNotNull() & (F.col("nf") != F.col("nu"))).alias(
            "clientes_divergentes"
        ),
    )
    return agg.select(
        "mes", *[F.col(c).cast("bigint").alias(c) for c in agg.columns if c != "mes"]
    ).orderBy("mes")


def _live_month_events(current: DataFrame) -> DataFrame:
    """+1 at a contract's first live month and -1 after its last (live: start <= month end, no
    cancellation or one on or after the month start)."""
    s, e = F.col("data_inicio"), F.col("data_cancelamento")
    first, last = month_start(s), month_start(e)
    valid = s.isNotNull() & (e.isNull() | (first <= last))
    ev = F.array(
        F.struct(F.when(valid, first).alias("m"), F.lit(1).alias("vivos")),
        F.struct(F.when(valid & e.isNotNull(), F.add_months(last, 1)).alias("m"), F.lit(-1).alias("vivos")),
    )
    return (
        current.select("customer_id", F.explode(ev).alias("ev"))
        .select("customer_id", month_label("ev.m").alias("mes"), F.col("ev.vivos").alias("vivos"))
        .where(F.col("mes").isNotNull())
    )


def _live_day_events(current: DataFrame) -> DataFrame:
    s, e = F.col("data_inicio"), F.col("data_cancelamento")
    valid = s.isNotNull() & (e.isNull() | (s <= e))
    ev = F.array(
        F.struct(F.when(valid, s).alias("d"), F.lit(1).alias("vivos")),
        F.struct(F.when(valid & e.isNotNull(), F.date_add(e, 1)).alias("d"), F.lit(-1).alias("vivos")),
    )
    return (
        current.select("customer_id", F.explode(ev).alias("ev"))
        .select("customer_id", F.col("ev.d").alias("data_abertura"), F.col("ev.vivos").alias("vivos"))
        .where(F.col("data_abertura").isNotNull())
    )


def facts_outside_life(current: DataFrame, payments: DataFrame, usage: DataFrame, tickets: DataFrame) -> tuple[
    DataFrame, DataFrame
]:
    """(summary per fact table, flagged fact rows with their table name)."""
    month_events = _live_month_events(current)
    day_events = _live_day_events(current)
    flagged = []
    for name, facts, id_col, pos, events in (
        ("fato_pagamentos", payments, "pagamento_id", "mes", month_events),
        ("fato_uso_mensal", usage, "uso_mensal_id", "mes", month_events),
        ("fato_tickets", tickets, "ticket_id", "data_abertura", day_events),
    ):
        keyed = facts.select(F.col(id_col).alias("id"), "customer_id", pos)
        covered = coverage_at(events, keyed, "customer_id", pos, ["vivos"])
        flagged.append(
            covered.select(
                F.lit(name).alias("tabela"),
                "id",
                "customer_id",
                F.col(pos).cast("string").alias("periodo"),
                (F.coalesce(F.col("vivos"), F.lit(0)) <= 0).alias("fora"),
            )
        )
    rows = flagged[0].unionByName(flagged[1]).unionByName(flagged[2])
    summary = rows.groupBy("tabela").agg(
        F.count(F.lit(1)).cast("bigint").alias("linhas"),
        F.count_if("fora").cast("bigint").alias("fora_do_contrato"),
        F.count_distinct(F.when(F.col("fora"), F.col("customer_id"))).cast("bigint").alias("clientes"),
    )
    return summary.orderBy("tabela"), rows.where("fora").drop("fora")


def allowance_overrun(current: DataFrame, plans: DataFrame, usage: DataFrame) -> DataFrame:
    """Customer-months whose data use exceeds the allowance of the plans active that month."""
    allowance = current.join(
        plans.select("plano_id", F.col("franquia_dados_gb").alias("franquia")), on="plano_id", how="left"
    )
    s, e = F.col("data_inicio"), F.col("data_cancelamento")
    first, last = month_start(s), month_start(e)
    valid = s.isNotNull() & (e.isNull() | (first <= last))
    bad_plan = F.col("franquia").isNull().cast("int")
    fr = F.coalesce(F.col("franquia").cast("bigint"), F.lit(0).cast("bigint"))
    ev = F.array(
        F.struct(F.when(valid, first).alias("m"), F.lit(1).alias("n"), bad_plan.alias("b"), fr.alias("f")),
        F.struct(
            F.when(valid & e.isNotNull(), F.add_months(last, 1)).alias("m"), F.lit(-1).alias("n"),
            (-bad_plan).alias("b"), (-fr).alias("f"),
        ),
    )
    events = (
        allowance.select("customer_id", F.explode(ev).alias("ev"))
        .select("customer_id", month_label("ev.m").alias("mes"), "ev.n", "ev.b", "ev.f")
        .where(F.col("mes").isNotNull())
    )
    used = usage.groupBy("customer_id", "mes").agg(
        F.sum(F.coalesce(F.col("dados_consumidos_gb"), F.lit(0))).cast("decimal(18,2)").alias("dados_gb")
    )
    covered = coverage_at(events, used, "customer_id", "mes", ["n", "b", "f"])
    kept = covered.where((F.col("n") > 0) & (F.col("b") == 0))
    return kept.where(F.col("dados_gb") > F.col("f")).select(
        "customer_id",
        "mes",
        "dados_gb",
        F.col("f").cast("bigint").alias("franquia_gb"),
        (F.col("dados_gb") - F.col("f")).cast("decimal(18,2)").alias("excedente_gb"),
    )


def customer_summary(customers: DataFrame, current: DataFrame, payments: DataFrame, tickets: DataFrame,
                     usage: DataFrame) -> DataFrame:
    """One row per distinct customer id with contracts, billing, support and usage totals."""
    ids = customers.select("customer_id").distinct()
    labelled = labelled_contracts(current)
    con = labelled.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("contratos"), F.count_if(F.col("status_churn") == ACTIVE).alias("contratos_ativos")
    )
    inv = payments.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("faturas"),
        exact_sum("valor_fatura").alias("valor_faturado"),
        exact_sum("valor_pago").alias("valor_pago"),
        F.count_if(F.col("foi_pago") == F.lit(False)).alias("faturas_nao_pagas"),
    )
    tk = tickets.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("tickets"), F.count_if(F.col("data_fechamento").isNull()).alias("tickets_abertos")
    )
    use = usage.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("meses_uso"),
        F.sum(F.coalesce(F.col("dados_consumidos_gb"), F.lit(0))).alias("dados_total"),
    )
    joined = (
        ids.join(con, on="customer_id", how="left")
        .join(inv, on="customer_id", how="left")
        .join(tk, on="customer_id", how="left")
        .join(use, on="customer_id", how="left")
    )
    z = F.lit(0).cast("bigint")
    return joined.select(
        "customer_id",
        F.coalesce(F.col("contratos").cast("bigint"), z).alias("contratos"),
        F.coalesce(F.col("contratos_ativos").cast("bigint"), z).alias("contratos_ativos"),
        F.coalesce(F.col("faturas").cast("bigint"), z).alias("faturas"),
        F.coalesce(F.col("valor_faturado"), F.lit(0.0)).alias("valor_faturado"),
        F.coalesce(F.col("valor_pago"), F.lit(0.0)).alias("valor_pago"),
        F.coalesce(F.col("faturas_nao_pagas").cast("bigint"), z).alias("faturas_nao_pagas"),
        F.coalesce(F.col("tickets").cast("bigint"), z).alias("tickets"),
        F.coalesce(F.col("tickets_abertos").cast("bigint"), z).alias("tickets_abertos"),
        F.coalesce(F.col("meses_uso").cast("bigint"), z).alias("meses_uso"),
        F.coalesce(F.col("dados_total"), F.lit(0)).cast("decimal(18,2)").alias("dados_total"),
    )


def age_band(age: Column) -> Column:
    return (
        F.when(age.isNull(), F.lit(NOT_REPORTED))
        .when(age < 25, F.lit("<25"))
        .when(age <= 34, F.lit("25-34"))
        .when(age <= 44, F.lit("35-44"))
        .when(age <= 59, F.lit("45-59"))
        .otherwise(F.lit("60+"))
    )


def churn_by_profile(base: DataFrame, customers: DataFrame) -> DataFrame:
    """Pooled churn by the holder's age band and residence type."""
    per_customer = base.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status_churn") == CHURNED).alias("c")
    )
    res = F.lower(strip_ws("tipo_residencia"))
    prof = customers.select(
        "customer_id",
        age_band(F.col("idade")).alias("faixa_etaria"),
        F.when(res.isNull() | (res == ""), F.lit(NOT_REPORTED)).otherwise(res).alias("tipo_residencia"),
    )
    joined = per_customer.join(prof, on="customer_id", how="left").select(
        F.coalesce("faixa_etaria", F.lit(NOT_REPORTED)).alias("faixa_etaria"),
        F.coalesce("tipo_residencia", F.lit(NOT_REPORTED)).alias("tipo_residencia"),
        "n",
        "c",
    )
    agg = joined.groupBy("faixa_etaria", "tipo_residencia").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))
    return agg.select(
        "faixa_etaria",
        "tipo_residencia",
        F.col("n").cast("bigint").alias("contratos"),
        F.col("c").cast("bigint").alias("cancelados"),
        rounded_ratio("c", "n").alias("taxa_churn"),
    ).orderBy("faixa_etaria", "tipo_residencia")


def customer_churn(base: DataFrame) -> DataFrame:
    """Per customer: contracts lost and kept, first start, last cancellation, customer gone."""
    agg = base.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("contratos"),
        F.count_if(F.col("status_churn") == CHURNED).alias("cancelados"),
        F.count_if(F.col("status_churn") == ACTIVE).alias("ativos"),
        F.min("data_inicio").alias("primeiro_inicio"),
        F.max("data_cancelamento").alias("ultimo_cancelamento"),
    )
    return agg.select(
        "customer_id",
        F.col("contratos").cast("bigint").alias("contratos"),
        F.col("cancelados").cast("bigint").alias("cancelados"),
        F.col("ativos").cast("bigint").alias("ativos"),
        "primeiro_inicio",
        "ultimo_cancelamento",
        ((F.col("ativos") == 0) & (F.col("cancelados") > 0)).alias("cliente_perdido"),
    )


def winbacks(current: DataFrame) -> DataFrame:
    """Customers who started a new contract strictly after one of their contracts was cancelled.

    Per customer, the smallest cancellation among *other* contracts is the
    overall smallest unless the contract itself holds it alone, in which case
    it is the second smallest; the same holds for the largest start. So no
    contracts are paired. Contracts with the same dates are one row with their
    number ``n``: a customer has no more rows than the calendar has pairs of days.
    """
    alike = current.where("customer_id is not null").groupBy("customer_id", "data_inicio", "data_cancelamento").agg(
        F.count(F.lit(1)).alias("n")
    )
    mine = Window.partitionBy("customer_id")
    e, s = F.col("data_cancelamento"), F.col("data_inicio")

    def contracts_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0)).over(mine)

    first = alike.withColumns({"c1": F.min(e).over(mine), "s1": F.max(s).over(mine)})
    second = first.withColumns({
        "n_c1": contracts_if(e == F.col("c1")),
        "c2": F.min(F.when(e > F.col("c1"), e)).over(mine),
        "n_s1": contracts_if(s == F.col("s1")),
        "s2": F.max(F.when(s < F.col("s1"), s)).over(mine),
    })
    other_min_cancel = F.when((e == F.col("c1")) & (F.col("n_c1") == 1), F.col("c2")).otherwise(F.col("c1"))
    other_max_start = F.when((s == F.col("s1")) & (F.col("n_s1") == 1), F.col("s2")).otherwise(F.col("s1"))
    flagged = second.withColumns({
        "retornos": contracts_if(s > other_min_cancel),
        "corte": F.min(F.when(other_max_start > e, e)).over(mine),
    })
    # The earliest start strictly after that cancellation, from a contract other than the one cancelled.
    starts = flagged.withColumn("n_corte", contracts_if(e == F.col("corte")))
    eligible = starts.where((s > F.col("corte")) & (e.isNull() | (e != F.col("corte")) | (F.col("n_corte") > 1)))
    found = eligible.groupBy("customer_id", "corte", "retornos").agg(F.min(s).alias("data_retorno"))
    return found.select(
        "customer_id",
        F.col("corte").alias("data_cancelamento"),
        "data_retorno",
        F.datediff("data_retorno", "corte").alias("dias_fora"),
        "retornos",
    )
