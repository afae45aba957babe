"""The labelled contract base and the reports built on it or on the monthly flow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.functions.bands import TENURE_BANDS, band_label_of, band_ordinal
from churnlens.functions.dates import month_label, month_sequence, month_start
from churnlens.functions.metrics import as_percent, exact_sum, ratio, rounded_ratio
from churnlens.functions.text import normalize_status, squeeze_ws, state_label
from churnlens.operators.contracts import CHURNED, churn_label, parse_contract_dates
from churnlens.operators.conform import clean_plan_catalog
from churnlens.operators.labels import (
    check_label_gates,
    contract_churn_base as build_base,
    label_gate_counts,
    labelled_contracts,
)
from churnlens.plans import flow_reports
from churnlens.plans import sql_text as q
from churnlens.sources.sinks import write_table
from churnlens.sources.tables import Tables

CHURN_TARGET = 0.013


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_contract_dates(Tables(spark, data_dir).contracts)


def contract_churn_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelled row per contract row and matching customer row (gates not applied)."""
    return build_base(_parsed(spark, data_dir), Tables(spark, data_dir).customers)


def write_contract_churn_base(spark: SparkSession, data_dir: str, table_dir: str) -> DataFrame:
    """Check both gates (failing with the count before writing anything), then write the base."""
    base = contract_churn_base(spark, data_dir)
    check_label_gates(base)
    write_table(base, table_dir)
    return base


def churn_label_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two gate counts over every contract row, and whether they would block the base."""
    labelled = _parsed(spark, data_dir).withColumn(
        "status_churn", churn_label("data_inicio", "data_cancelamento", "status")
    )
    counts = label_gate_counts(labelled)
    return counts.select(
        F.col("sem_rotulo").cast("bigint").alias("sem_rotulo"),
        F.col("churn_sem_data").cast("bigint").alias("churn_sem_data"),
        ((F.col("sem_rotulo") > 0) | (F.col("churn_sem_data") > 0)).alias("bloqueia"),
    )


def observation_window(spark: SparkSession, data_dir: str, today=None) -> DataFrame:
    """First start, last cancellation, last observed date and the number of calendar months."""
    parsed = _parsed(spark, data_dir)
    fallback = F.lit(today).cast("date") if today is not None else F.lit(None).cast("date")
    one = parsed.agg(
        F.min("data_inicio").alias("primeiro_inicio"),
        F.coalesce(F.max("data_cancelamento"), fallback).alias("ultimo_cancelamento"),
        F.coalesce(F.max(F.greatest("data_inicio", "data_cancelamento")), fallback).alias("ultima_data_observada"),
    )
    months = F.months_between(month_start("ultimo_cancelamento"), month_start("primeiro_inicio")).cast("bigint") + 1
    return one.select(
        "primeiro_inicio",
        "ultimo_cancelamento",
        "ultima_data_observada",
        F.coalesce(F.when(months > 0, months), F.lit(0).cast("bigint")).alias("meses_calendario"),
    )


def contract_month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per contract row and calendar month with the three flow flags and age.

    This is the contracts x months panel itself, for analysts who filter it;
    it is generated per contract from the calendar bounds (a scalar subquery),
    not by joining two tables. The flow reports never build it.
    """
    parsed = _parsed(spark, data_dir).select("contrato_id", "data_inicio", "data_cancelamento")
    bounds = parsed.agg(
        month_start(F.min("data_inicio")).alias("lo"), month_start(F.max("data_cancelamento")).alias("hi")
    )
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    panel = parsed.select("*", F.explode(month_sequence(lo, hi)).alias("m"))
    s, e, m = F.col("data_inicio"), F.col("data_cancelamento"), F.col("m")
    last = F.last_day(m)
    return panel.select(
        "contrato_id",
        month_label(m).alias("mes"),
        F.coalesce(s <= m, F.lit(False)) & F.coalesce(e >= m, e.isNull()) & s.isNotNull(),
        F.coalesce(e.between(m, last), F.lit(False)),
        F.coalesce(s.between(m, last), F.lit(False)),
        F.datediff(m, s).alias("idade_dias"),
    ).toDF("contrato_id", "mes", "ativo_inicio", "cancelado_no_mes", "ativado_no_mes", "idade_dias")


def write_contract_month_panel(spark: SparkSession, data_dir: str, table_dir: str) -> None:
    write_table(contract_month_panel(spark, data_dir), table_dir, partition_by=["mes"])


def status_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw status text, its cleaned value and its row count."""
    raw = Tables(spark, data_dir).contracts
    return raw.groupBy(F.col("status").alias("status_bruto")).agg(F.count(F.lit(1)).alias("linhas")).select(
        "status_bruto", normalize_status("status_bruto").alias("status_limpo"), "linhas"
    )


def state_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw customer state, the state label the flow reports give it, and its row count."""
    raw = Tables(spark, data_dir).customers
    return raw.groupBy(F.col("estado").alias("estado_bruto")).agg(F.count(F.lit(1)).alias("linhas")).select(
        "estado_bruto", state_label("estado_bruto").alias("uf"), "linhas"
    )


# ---- reports derived from the monthly flow ------------------------------------------------


def churn_rates_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both monthly rates as percentages with two decimals."""
    return flow_reports.churn_monthly(spark, data_dir).select(
        "mes",
        as_percent("taxa_churn").alias("taxa_churn_pct"),
        as_percent("taxa_crescimento_liquido").alias("taxa_crescimento_pct"),
    )


def churn_vs_target(spark: SparkSession, data_dir: str, target: float = CHURN_TARGET) -> DataFrame:
    """Gap of each month's unrounded churn rate to the target, and a breach flag."""
    report = flow_reports.churn_monthly(spark, data_dir)
    raw_rate = F.coalesce(ratio("cancelamentos", "base_ativos_inicio"), F.lit(0.0))
    return report.select(
        "mes",
        "taxa_churn",
        (raw_rate - F.lit(target)).alias("diferenca_meta"),
        (raw_rate > F.lit(target)).alias("acima_da_meta"),
    )


def month_kpis(spark: SparkSession, data_dir: str, mes: str | None = None) -> DataFrame:
    """Headline numbers of one month (default: the last calendar month)."""
    report = flow_reports.churn_monthly(spark, data_dir)
    chosen = F.lit(mes) if mes is not None else report.agg(F.max("mes")).scalar()
    return report.where(F.col("mes") == chosen).select(
        "mes", "taxa_churn", "novas_ativacoes", "cancelamentos", "net_adds"
    )


def churn_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-on-month change of the churn rate, a rising flag and a pooled three-month rate."""
    report = flow_reports.churn_monthly(spark, data_dir)
    # One row per calendar month: a window over the whole report is small.
    w = Window.orderBy("mes")
    last3 = w.rowsBetween(-2, 0)
    variacao = F.col("taxa_churn") - F.lag("taxa_churn").over(w)
    return report.select(
        "mes",
        "taxa_churn",
        variacao.alias("variacao"),
        rounded_ratio(F.sum("cancelamentos").over(last3), F.sum("base_ativos_inicio").over(last3), empty=0.0).alias(
            "taxa_churn_3m"
        ),
    ).select(
        "mes", "taxa_churn", "variacao", (F.col("variacao") > 0).alias("em_alta"), "taxa_churn_3m"
    )


def _pooled_ranking(report: DataFrame, key: str) -> DataFrame:
    pooled = report.groupBy(key).agg(
        F.sum("cancelamentos").alias("cancelamentos"), F.sum("base_ativos_inicio").alias("base_ativos_inicio")
    )
    # One row per segment value; the share needs the total over all of them.
    total = F.sum("cancelamentos").over(Window.partitionBy())
    rank = F.dense_rank().over(Window.orderBy(F.coalesce(ratio("cancelamentos", "base_ativos_inicio"), F.lit(0.0)).desc()))
    return pooled.select(
        key,
        F.col("cancelamentos").cast("bigint").alias("cancelamentos"),
        F.col("base_ativos_inicio").cast("bigint").alias("base_ativos_inicio"),
        rounded_ratio("cancelamentos", "base_ativos_inicio", empty=0.0).alias("taxa_churn"),
        rounded_ratio(F.col("cancelamentos"), total, empty=0.0).alias("participacao_cancelamentos"),
        rank.cast("int").alias("posicao"),
    )


def plan_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plans ranked by pooled churn over the whole calendar, with names and share of cancellations."""
    ranked = _pooled_ranking(flow_reports.churn_by_plan(spark, data_dir), "plano_id")
    names = clean_plan_catalog(Tables(spark, data_dir).plans).select("plano_id", "nome_plano")
    return ranked.join(names, on="plano_id", how="left").select(
        "plano_id", "nome_plano", "cancelamentos", "base_ativos_inicio", "taxa_churn",
        "participacao_cancelamentos", "posicao",
    ).orderBy("posicao", "plano_id")


def state_ranking(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """States ranked by pooled churn; with ``k``, only ranks up to k (ties may give more rows)."""
    ranked = _pooled_ranking(flow_reports.churn_by_state(spark, data_dir), "uf")
    if k is not None:
        ranked = ranked.where(F.col("posicao") <= k)
    return ranked.orderBy("posicao", "uf")


def revenue_lost_to_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly recurring revenue lost to cancellations at each contract's catalogue price."""
    tables = Tables(spark, data_dir)
    parsed = parse_contract_dates(tables.contracts.select("plano_id", "data_inicio", "data_cancelamento"))
    prices = clean_plan_catalog(tables.plans).select("plano_id", "preco_mensal")
    bounds = parsed.agg(
        month_start(F.min("data_inicio")).alias("lo"), month_start(F.max("data_cancelamento")).alias("hi")
    )
    calendar = bounds.select(F.explode(month_sequence(F.col("lo"), F.col("hi"))).alias("m"))
    cancels = parsed.where(F.col("data_cancelamento").isNotNull()).join(prices, on="plano_id", how="left")
    per_month = cancels.groupBy(month_start("data_cancelamento").alias("m")).agg(
        F.count(F.lit(1)).alias("cancelamentos"),
        F.coalesce(exact_sum("preco_mensal"), F.lit(0.0)).alias("receita_perdida"),
        F.count_if(F.col("preco_mensal").isNull()).alias("sem_preco"),
    )
    return (
        calendar.join(per_month, on="m", how="left")
        .select(
            month_label("m").alias("mes"),
            F.coalesce("cancelamentos", F.lit(0)).cast("bigint").alias("cancelamentos"),
            F.coalesce("receita_perdida", F.lit(0.0)).alias("receita_perdida"),
            F.coalesce("sem_preco", F.lit(0)).cast("bigint").alias("sem_preco"),
        )
        .orderBy("mes")
    )


# ---- reports on the labelled base ----------------------------------------------------------


def base_rows_by(spark: SparkSession, data_dir: str, tenure: str) -> DataFrame:
    """``status_churn``, ``valor`` and ``linhas``: rows of the contract base by the column ``tenure``, partly summed.

    Contracts are counted per customer before they meet the customer rows that
    repeat them, so a large account joins as one row per label and tenure.
    """
    labelled = labelled_contracts(_parsed(spark, data_dir)).withColumn("valor", F.col(tenure)).where("status_churn is not null and valor is not null")
    alike = labelled.groupBy("customer_id", "status_churn", "valor").agg(F.count(F.lit(1)).alias("contratos"))
    repeats = Tables(spark, data_dir).customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("vezes"))
    rows = F.col("contratos") * F.coalesce("vezes", F.lit(1))
    return alike.join(repeats, "customer_id", "left").select("status_churn", "valor", rows.alias("linhas"))


def early_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churned rows per band of tenure at cancellation, with share and an early flag."""
    # Only a negative tenure has no band.
    churned = base_rows_by(spark, data_dir, "tempo_de_casa_dias").where((F.col("status_churn") == CHURNED) & (F.col("valor") >= 0))
    counts = churned.groupBy(band_ordinal("valor").alias("faixa")).agg(F.sum("linhas").alias("contratos"))
    # At most four bands.
    total = F.sum("contratos").over(Window.partitionBy())
    return counts.select(
        band_label_of("faixa").alias("faixa_tempo_de_casa"),
        F.col("contratos").cast("bigint").alias("contratos"),
        rounded_ratio(F.col("contratos"), total, empty=0.0).alias("participacao"),
        (F.col("faixa") <= 1).alias("precoce"),
    ).orderBy("faixa_tempo_de_casa")


def churn_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellations by stated reason, with share and rank."""
    parsed = _parsed(spark, data_dir)
    churned = parsed.where(churn_label("data_inicio", "data_cancelamento", "status") == CHURNED)
    reason = F.lower(squeeze_ws("motivo_cancelamento"))
    motivo = F.when(reason.isNull() | (reason == ""), F.lit("nao informado")).otherwise(reason)
    counts = churned.groupBy(motivo.alias("motivo")).agg(F.count(F.lit(1)).alias("cancelamentos"))
    # Free texts make many reasons, but few distinct counts: those are ranked.
    sizes = counts.groupBy("cancelamentos").agg((F.count(F.lit(1)) * F.col("cancelamentos")).alias("linhas"))
    total, rank = F.col("total"), F.col("posicao")
    ranked = sizes.select(
        "cancelamentos",
        F.sum("linhas").over(Window.partitionBy()).alias("total"),
        F.dense_rank().over(Window.orderBy(F.col("cancelamentos").desc())).alias("posicao"),
    )
    return counts.join(ranked, "cancelamentos").select(
        "motivo",
        F.col("cancelamentos").cast("bigint").alias("cancelamentos"),
        rounded_ratio(F.col("cancelamentos"), total, empty=0.0).alias("participacao"),
        rank.cast("int").alias("posicao"),
    ).orderBy("posicao", "motivo")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each start-month cohort still active at the end of each later month.

    Each row contributes to its cohort's size once and, as a cancellation, to
    the months from its cancellation month on; a running sum over offsets turns
    cancellations into the active count, so no cohort x contract panel is built.
    """
    parsed = _parsed(spark, data_dir).select("data_inicio", "data_cancelamento")
    end = parsed.agg(month_start(F.max(F.greatest("data_inicio", "data_cancelamento"))).alias("fim")).select("fim").scalar()
    started = parsed.where(F.col("data_inicio").isNotNull()).select(
        month_start("data_inicio").alias("coorte"), month_start("data_cancelamento").alias("mes_canc")
    )
    sizes = started.groupBy("coorte").agg(F.count(F.lit(1)).alias("tamanho_coorte"))
    losses = started.where(F.col("mes_canc").isNotNull()).groupBy("coorte", "mes_canc").agg(
        F.count(F.lit(1)).alias("perdas")
    )
    grid = sizes.select("coorte", "tamanho_coorte", F.explode(month_sequence(F.col("coorte"), end)).alias("m"))
    joined = grid.join(losses.withColumnRenamed("mes_canc", "m"), on=["coorte", "m"], how="left")
    # Cancellations dated before the cohort month are still losses at every offset.
    early = losses.where(F.col("mes_canc") < F.col("coorte")).groupBy("coorte").agg(F.sum("perdas").alias("antes"))
    w = Window.partitionBy("coorte").orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = joined.join(early, on="coorte", how="left").select(
        "coorte",
        "m",
        "tamanho_coorte",
        (
            F.col("tamanho_coorte")
            - F.coalesce(F.col("antes"), F.lit(0))
            - F.sum(F.coalesce(F.col("perdas"), F.lit(0))).over(w)
        ).alias("ativos"),
    )
    return counted.select(
        month_label("coorte").alias("coorte"),
        month_label("m").alias("mes"),
        F.months_between("m", "coorte").cast("int").alias("meses_desde_inicio"),
        F.col("tamanho_coorte").cast("bigint").alias("tamanho_coorte"),
        F.col("ativos").cast("bigint").alias("ativos"),
        rounded_ratio("ativos", "tamanho_coorte", empty=0.0).alias("taxa_retencao"),
    ).orderBy("coorte", "meses_desde_inicio")


def tenure_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier survival by tenure month, active contracts censored."""
    base = base_rows_by(spark, data_dir, "tempo_de_casa_meses").where("valor >= 0")
    lost = F.when(F.col("status_churn") == CHURNED, F.col("linhas")).otherwise(0)
    per_month = base.groupBy(F.col("valor").alias("meses")).agg(F.sum("linhas").alias("saem"), F.sum(lost).alias("cancelamentos"))
    grid = per_month.agg(F.max("meses").alias("mx")).select(
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("mx"))).alias("meses")
    )
    joined = grid.join(per_month, on="meses", how="left").fillna(0, subset=["saem", "cancelamentos"])
    # One row per tenure month: windows over the whole curve are small.
    after = Window.orderBy(F.col("meses").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = joined.withColumn("em_risco", F.sum("saem").over(after))
    step = F.when(F.col("em_risco") > 0, F.lit(1.0) - F.col("cancelamentos") / F.col("em_risco")).otherwise(1.0)
    upto = Window.orderBy("meses").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Product of steps as exp(sum(log)); a zero step makes every later value 0.
    zero_seen = F.max(F.when(step <= 0, 1).otherwise(0)).over(upto)
    logsum = F.sum(F.when(step > 0, F.log(step)).otherwise(0.0)).over(upto)
    return at_risk.select(
        F.col("meses").cast("bigint").alias("meses"),
        F.col("em_risco").cast("bigint").alias("em_risco"),
        F.col("cancelamentos").cast("bigint").alias("cancelamentos"),
        F.when(zero_seen == 1, F.lit(0.0)).otherwise(F.exp(logsum)).alias("sobrevivencia"),
    ).orderBy("meses")


CONTRACT_BASE_SQL = f"""
WITH {q.PARSED_CONTRACTS}, {q.LABELLED}
SELECT d.contrato_id, d.customer_id, d.plano_id, COALESCE(c.uf, 'Não informado') AS uf,
       d.s AS data_inicio, d.e AS data_cancelamento, d.status_churn, d.ref AS data_referencia,
       CAST(date_diff('day', d.s, d.ref) AS BIGINT) AS tempo_de_casa_dias,
       CAST(floor(date_diff('day', d.s, d.ref) / 30) AS BIGINT) AS tempo_de_casa_meses,
       CAST(d.ref - INTERVAL 90 DAY AS DATE) AS inicio_janela_90d, d.ref AS fim_janela_90d
FROM dated d LEFT JOIN (SELECT customer_id, {q.CUSTOMER_STATE} AS uf FROM dim_clientes) c
  ON d.customer_id = c.customer_id
"""

LABEL_GATES_SQL = f"""
WITH {q.PARSED_CONTRACTS}, {q.LABELLED}
SELECT CAST(count(*) FILTER (WHERE status_churn IS NULL) AS BIGINT) AS sem_rotulo,
       CAST(count(*) FILTER (WHERE status_churn = 'cancelou' AND e IS NULL) AS BIGINT) AS churn_sem_data,
       (count(*) FILTER (WHERE status_churn IS NULL) > 0
        OR count(*) FILTER (WHERE status_churn = 'cancelou' AND e IS NULL) > 0) AS bloqueia
FROM labelled
"""

OBSERVATION_WINDOW_SQL = f"""
WITH {q.PARSED_CONTRACTS}
SELECT min(s) AS primeiro_inicio, max(e) AS ultimo_cancelamento, max(greatest(s, e)) AS ultima_data_observada,
  CAST(COALESCE(CASE WHEN date_diff('month', date_trunc('month', min(s)), date_trunc('month', max(e))) >= 0
    THEN date_diff('month', date_trunc('month', min(s)), date_trunc('month', max(e))) + 1 END, 0) AS BIGINT)
    AS meses_calendario
FROM parsed
"""

CONTRACT_MONTH_PANEL_SQL = f"""
WITH {q.PARSED_CONTRACTS}, {q.CALENDAR}
SELECT p.contrato_id, {q.month('cal.m')} AS mes,
  COALESCE(p.s IS NOT NULL AND p.s <= cal.m AND (p.e IS NULL OR p.e >= cal.m), false) AS ativo_inicio,
  COALESCE(p.e BETWEEN cal.m AND cal.l, false) AS cancelado_no_mes,
  COALESCE(p.s BETWEEN cal.m AND cal.l, false) AS ativado_no_mes,
  CAST(date_diff('day', p.s, cal.m) AS INT) AS idade_dias
FROM cal CROSS JOIN parsed p
"""

STATUS_PROFILE_SQL = f"""
SELECT status AS status_bruto, lower({q.strip('status')}) AS status_limpo, CAST(count(*) AS BIGINT) AS linhas
FROM fato_contratos GROUP BY status
"""

STATE_PROFILE_SQL = f"""
SELECT estado AS estado_bruto, {q.CUSTOMER_STATE} AS uf, CAST(count(*) AS BIGINT) AS linhas
FROM dim_clientes GROUP BY estado
"""

_MONTHLY = flow_reports.MONTHLY_FLOW_SQL

RATES_PERCENT_SQL = f"""
SELECT mes, round_even(taxa_churn * 10000, 0) / 100 + 0.0 AS taxa_churn_pct,
       round_even(taxa_crescimento_liquido * 10000, 0) / 100 + 0.0 AS taxa_crescimento_pct
FROM ({_MONTHLY})
"""

VS_TARGET_SQL = f"""
SELECT mes, taxa_churn,
  (CASE WHEN base_ativos_inicio > 0 THEN cancelamentos / base_ativos_inicio ELSE 0.0 END) - 0.013 AS diferenca_meta,
  (CASE WHEN base_ativos_inicio > 0 THEN cancelamentos / base_ativos_inicio ELSE 0.0 END) > 0.013 AS acima_da_meta
FROM ({_MONTHLY})
"""

MONTH_KPIS_SQL = f"""
WITH r AS ({_MONTHLY})
SELECT mes, taxa_churn, novas_ativacoes, cancelamentos, net_adds FROM r WHERE mes = (SELECT max(mes) FROM r)
"""

TREND_SQL = f"""
WITH r AS ({_MONTHLY}),
w AS (
  SELECT mes, taxa_churn, taxa_churn - lag(taxa_churn) OVER (ORDER BY mes) AS variacao,
    sum(cancelamentos) OVER (ORDER BY mes ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS c3,
    sum(base_ativos_inicio) OVER (ORDER BY mes ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS b3
  FROM r
)
SELECT mes, taxa_churn, variacao, variacao > 0 AS em_alta, {q.rate('c3', 'b3')} AS taxa_churn_3m FROM w
"""


def _ranking_sql(report_sql: str, key: str, extra_select: str = "", extra_join: str = "") -> str:
    return f"""
WITH r AS ({report_sql}),
p AS (SELECT {key}, sum(cancelamentos) AS c, sum(base_ativos_inicio) AS b FROM r GROUP BY {key})
SELECT p.{key}{extra_select}, CAST(c AS BIGINT) AS cancelamentos, CAST(b AS BIGINT) AS base_ativos_inicio,
  {q.rate('c', 'b')} AS taxa_churn, {q.rate('c', '(SELECT sum(c) FROM p)')} AS participacao_cancelamentos,
  CAST(dense_rank() OVER (ORDER BY CASE WHEN b > 0 THEN c / b ELSE 0.0 END DESC) AS INT) AS posicao
FROM p {extra_join}
"""


PLAN_RANKING_SQL = _ranking_sql(
    flow_reports.PLAN_FLOW_SQL,
    "plano_id",
    ", n.nome_plano",
    f"LEFT JOIN (SELECT plano_id, {q.strip('nome_plano')} AS nome_plano FROM dim_planos) n ON p.plano_id = n.plano_id",
)
STATE_RANKING_SQL = _ranking_sql(flow_reports.STATE_FLOW_SQL, "uf")

REVENUE_LOST_SQL = f"""
WITH {q.PARSED_CONTRACTS}, {q.CALENDAR},
prices AS (SELECT plano_id,
  TRY_CAST(replace(replace({q.strip('preco_mensal')}, '.', ''), ',', '.') AS DOUBLE) AS preco FROM dim_planos)
SELECT {q.month('cal.m')} AS mes, CAST(count(p.e) AS BIGINT) AS cancelamentos,
  COALESCE(sum(pr.preco), 0.0) AS receita_perdida,
  CAST(count(p.e) FILTER (WHERE pr.preco IS NULL) AS BIGINT) AS sem_preco
FROM cal LEFT JOIN parsed p ON p.e BETWEEN cal.m AND cal.l
LEFT JOIN prices pr ON p.plano_id = pr.plano_id
GROUP BY cal.m
"""

EARLY_CHURN_SQL = f"""
WITH b AS ({CONTRACT_BASE_SQL}),
x AS (
  SELECT CASE WHEN tempo_de_casa_dias BETWEEN 0 AND 30 THEN 0 WHEN tempo_de_casa_dias BETWEEN 31 AND 90 THEN 1
              WHEN tempo_de_casa_dias BETWEEN 91 AND 180 THEN 2 WHEN tempo_de_casa_dias >= 181 THEN 3 END AS f
  FROM b WHERE status_churn = 'cancelou'
),
c AS (SELECT f, count(*) AS n FROM x WHERE f IS NOT NULL GROUP BY f)
SELECT ['0-30 dias', '31-90 dias', '91-180 dias', '180+ dias'][f + 1] AS faixa_tempo_de_casa,
  CAST(n AS BIGINT) AS contratos, {q.rate('n', '(SELECT sum(n) FROM c)')} AS participacao, f <= 1 AS precoce
FROM c
"""

CHURN_BY_REASON_SQL = f"""
WITH {q.PARSED_CONTRACTS}, {q.LABELLED},
m AS (
  SELECT lower(regexp_replace({q.strip('motivo_cancelamento')}, '{q.WS_CLASS}+', ' ', 'g')) AS r
  FROM labelled WHERE status_churn = 'cancelou'
),
c AS (SELECT CASE WHEN r IS NULL OR r = '' THEN 'nao informado' ELSE r END AS motivo, count(*) AS n FROM m GROUP BY 1)
SELECT motivo, CAST(n AS BIGINT) AS cancelamentos, {q.rate('n', '(SELECT sum(n) FROM c)')} AS participacao,
  CAST(dense_rank() OVER (ORDER BY n DESC) AS INT) AS posicao
FROM c
"""

COHORT_RETENTION_SQL = f"""
WITH {q.PARSED_CONTRACTS},
fim AS (SELECT date_trunc('month', max(greatest(s, e))) AS f FROM parsed),
c AS (SELECT date_trunc('month', s) AS coorte, e FROM parsed WHERE s IS NOT NULL),
g AS (
  SELECT DISTINCT c.coorte, CAST(g.m AS DATE) AS m
  FROM c, fim, generate_series(c.coorte, fim.f, INTERVAL 1 MONTH) AS g(m)
)
SELECT {q.month('g.coorte')} AS coorte, {q.month('g.m')} AS mes,
  CAST(date_diff('month', g.coorte, g.m) AS INT) AS meses_desde_inicio,
  CAST(count(*) AS BIGINT) AS tamanho_coorte,
  CAST(count(*) FILTER (WHERE c.e IS NULL OR c.e > last_day(g.m)) AS BIGINT) AS ativos,
  {q.rate("count(*) FILTER (WHERE c.e IS NULL OR c.e > last_day(g.m))", 'count(*)')} AS taxa_retencao
FROM g JOIN c ON c.coorte = g.coorte
GROUP BY g.coorte, g.m
"""
