"""Churn driver reports: billing, support, network and usage before the reference date.

All of them start from the current-state contracts (one row per contract id),
labelled and dated as in the contract base, and from the conformed facts.
"""

from __future__ import annotations

import datetime as dt
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import drivers as d
from churnlens.operators import model as model_ops
from churnlens.operators import sequences
from churnlens.operators.contracts import last_observed_date, parse_contract_dates
from churnlens.operators.forecast import FORECAST_FEATURES, HORIZON_DAYS, customers_at_cuts, cut_dates, forecast, forecast_inputs
from churnlens.operators.matched import exposed_contracts, matched_odds
from churnlens.plans import sql_text as q
from churnlens.plans.conformed import (
    contracts_current,
    customers_conform_load,
    payments_conform_load,
    plan_catalog_clean,
    tickets_conform_load,
    usage_conform_load,
)
from churnlens.session import shared_path
from churnlens.sources.sinks import publish_next, write_table
from churnlens.sources.tables import Tables


def base(spark: SparkSession, data_dir: str) -> DataFrame:
    return d.driver_base(contracts_current(spark, data_dir))


def driver_payment_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean days late, late invoices and recurrent lateness, churned against active."""
    return d.payment_delay_by_label(base(spark, data_dir), payments_conform_load(spark, data_dir))


def driver_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate by count of unpaid and of late invoices in the three months before."""
    return d.delinquency_bands(base(spark, data_dir), payments_conform_load(spark, data_dir))


def driver_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per contract and mean days to close in the 90-day window, per category and overall."""
    return d.tickets_by_label(base(spark, data_dir), tickets_conform_load(spark, data_dir))


def driver_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of pre-reference usage months at each congestion level, churned against active."""
    return d.network_by_label(base(spark, data_dir), usage_conform_load(spark, data_dir))


def driver_usage_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last full month's usage against the mean of the two months before, churned against active."""
    return d.usage_change_by_label(base(spark, data_dir), usage_conform_load(spark, data_dir))


def pre_churn_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets, late invoices and data use per contract in each of the three months before."""
    return d.pre_churn_by_label(
        base(spark, data_dir),
        payments_conform_load(spark, data_dir),
        tickets_conform_load(spark, data_dir),
        usage_conform_load(spark, data_dir),
    )


def pre_churn_sequences(spark: SparkSession, data_dir: str, least: float = 0.01) -> DataFrame:
    """Which events, in which order, come before a cancellation more often than they come to active customers."""
    facts = [load(spark, data_dir) for load in (payments_conform_load, usage_conform_load, tickets_conform_load)]
    return sequences.pre_churn_sequences(base(spark, data_dir), sequences.monthly_events(*facts), least)


def _features_with_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return d.contract_features(
        base(spark, data_dir),
        payments_conform_load(spark, data_dir),
        tickets_conform_load(spark, data_dir),
        usage_conform_load(spark, data_dir),
        plan_catalog_clean(spark, data_dir),
    )


def contract_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per labelled contract with its pre-reference features."""
    features = _features_with_flags(spark, data_dir)
    return features.select(*[c for c in features.columns if not c.startswith("_")])


def write_contract_feature_table(spark: SparkSession, data_dir: str, table_dir: str) -> None:
    write_table(contract_feature_table(spark, data_dir), table_dir)


def driver_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network, support, billing and price ranked by churn of exposed over churn of the rest."""
    return d.rank_drivers(_features_with_flags(spark, data_dir), plan_catalog_clean(spark, data_dir))


def retention_priority_list(spark: SparkSession, data_dir: str, list_dir: str | None = None) -> DataFrame:
    """Every active contract in order of monthly revenue at risk.

    The features are written once, since profiles and contracts both read them. The
    list is published in versions under ``list_dir``, by default under the
    shared folder of the session.
    """
    features_dir = shared_path(spark, "retention_features", uuid4().hex)
    write_table(_features_with_flags(spark, data_dir), features_dir)
    ranked = d.revenue_at_risk(spark.read.parquet(features_dir), plan_catalog_clean(spark, data_dir))
    return publish_next(ranked, list_dir or shared_path(spark, "retention_priority"))


def driver_odds_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratio of churn for each driver among contracts alike in plan, tenure and state."""
    loads = (customers_conform_load, payments_conform_load, tickets_conform_load, usage_conform_load)
    return matched_odds(exposed_contracts(base(spark, data_dir), *[load(spark, data_dir) for load in loads]))


def contract_ticket_window_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every contract and ticket opened in its 90-day look-back window, with the label."""
    return d.ticket_window_pairs(base(spark, data_dir), tickets_conform_load(spark, data_dir))


# Reference statements: facts joined to contracts row by row.
_BASE = f"""
WITH {q.CURRENT_CONTRACTS}, {q.LABELLED},
base AS (SELECT contrato_id, customer_id, plano_id, status_churn, ref, s FROM dated
         WHERE status_churn IS NOT NULL AND ref IS NOT NULL),
bm AS (SELECT b.*, k, strftime(date_trunc('month', ref) - to_months(k), '%Y-%m') AS mes
       FROM base b, (VALUES (1), (2), (3)) t(k))"""


def _with(*ctes: str) -> str:
    return _BASE + "".join(f",\n{c}" for c in ctes)


def _pay():
    from churnlens.plans.conformed import PAYMENTS_CONFORM_SQL

    return f"pay AS ({PAYMENTS_CONFORM_SQL})"


def _use():
    from churnlens.plans.conformed import USAGE_CONFORM_SQL

    return f"use AS ({USAGE_CONFORM_SQL})"


def _tk():
    from churnlens.plans.conformed import TICKETS_CONFORM_SQL

    return f"tk AS ({TICKETS_CONFORM_SQL})"


PAYMENT_DELAY_SQL = _with(
    _pay(),
    """per AS (
  SELECT b.contrato_id, b.status_churn, count(p.pagamento_id) AS n, sum(p.dias_atraso) AS sd,
         count(p.dias_atraso) AS nd, count(*) FILTER (WHERE p.dias_atraso > 0) AS late
  FROM base b LEFT JOIN bm ON bm.contrato_id = b.contrato_id
  LEFT JOIN pay p ON p.customer_id = bm.customer_id AND p.mes = bm.mes
  GROUP BY b.contrato_id, b.status_churn)""",
) + f"""
SELECT status_churn, CAST(count(*) AS BIGINT) AS contratos, CAST(sum(n) AS BIGINT) AS faturas,
  sum(sd) / NULLIF(sum(nd), 0) AS atraso_medio, CAST(sum(late) AS BIGINT) AS faturas_atrasadas,
  {q.rate('count(*) FILTER (WHERE late >= 2)', 'count(*)', 'NULL')} AS participacao_recorrentes
FROM per GROUP BY status_churn
"""

DELINQUENCY_SQL = _with(
    _pay(),
    """per AS (
  SELECT b.contrato_id, b.status_churn,
         count(*) FILTER (WHERE p.foi_pago = false) AS unpaid, count(*) FILTER (WHERE p.dias_atraso > 0) AS late
  FROM base b LEFT JOIN bm ON bm.contrato_id = b.contrato_id
  LEFT JOIN pay p ON p.customer_id = bm.customer_id AND p.mes = bm.mes
  GROUP BY b.contrato_id, b.status_churn)""",
    """x AS (
  SELECT 'nao_pagas' AS dimensao, CASE WHEN unpaid = 0 THEN '0' WHEN unpaid = 1 THEN '1' ELSE '2+' END AS faixa,
         status_churn FROM per
  UNION ALL
  SELECT 'atrasadas', CASE WHEN late = 0 THEN '0' WHEN late = 1 THEN '1' ELSE '2+' END, status_churn FROM per)""",
    """grid AS (SELECT * FROM (VALUES ('nao_pagas'), ('atrasadas')) a(dimensao),
                          (VALUES ('0'), ('1'), ('2+')) b(faixa))""",
) + f"""
SELECT g.dimensao, g.faixa, CAST(count(x.status_churn) AS BIGINT) AS contratos,
  CAST(count(*) FILTER (WHERE x.status_churn = 'cancelou') AS BIGINT) AS cancelados,
  {q.rate("count(*) FILTER (WHERE x.status_churn = 'cancelou')", 'count(x.status_churn)', 'NULL')} AS taxa_churn
FROM grid g LEFT JOIN x ON x.dimensao = g.dimensao AND x.faixa = g.faixa
GROUP BY g.dimensao, g.faixa
"""

TICKETS_SQL = _with(
    _tk(),
    """pairs AS (
  SELECT b.contrato_id, b.status_churn, COALESCE(t.categoria, 'nao informado') AS categoria, t.dias_para_fechar
  FROM base b JOIN tk t ON t.customer_id = b.customer_id
   AND t.data_abertura BETWEEN CAST(b.ref - INTERVAL 90 DAY AS DATE) AND b.ref)""",
    "labels AS (SELECT status_churn, count(*) AS contratos FROM base GROUP BY status_churn)",
    """rows_ AS (
  SELECT status_churn, categoria, count(*) AS n, avg(dias_para_fechar) AS dm FROM pairs GROUP BY 1, 2
  UNION ALL
  SELECT l.status_churn, 'total', count(p.contrato_id), avg(p.dias_para_fechar)
  FROM labels l LEFT JOIN pairs p ON p.status_churn = l.status_churn GROUP BY 1)""",
) + f"""
SELECT r.status_churn, r.categoria, CAST(l.contratos AS BIGINT) AS contratos, CAST(r.n AS BIGINT) AS tickets,
  {q.rate('r.n', 'l.contratos', 'NULL')} AS tickets_por_contrato, r.dm AS dias_medios_fechamento
FROM rows_ r JOIN labels l ON l.status_churn = r.status_churn
"""

NETWORK_SQL = _with(
    _use(),
    """pairs AS (
  SELECT bm.status_churn, COALESCE(u.congestao_rede, 'nao informado') AS lvl
  FROM bm JOIN use u ON u.customer_id = bm.customer_id AND u.mes = bm.mes)""",
    "c AS (SELECT status_churn, lvl, count(*) AS n FROM pairs GROUP BY 1, 2)",
) + f"""
SELECT status_churn, lvl AS congestao_rede, CAST(n AS BIGINT) AS meses,
  {q.rate('n', 'sum(n) OVER (PARTITION BY status_churn)', 'NULL')} AS participacao
FROM c
"""

USAGE_CHANGE_SQL = _with(
    _use(),
    """m AS (
  SELECT bm.contrato_id, bm.status_churn, bm.k,
         sum(COALESCE(u.dados_consumidos_gb, 0)) AS dados, sum(COALESCE(u.minutos_utilizados, 0)) AS minutos,
         sum(COALESCE(u.sms_enviados, 0)) AS sms
  FROM bm JOIN use u ON u.customer_id = bm.customer_id AND u.mes = bm.mes
  GROUP BY 1, 2, 3)""",
    """c AS (
  SELECT contrato_id, status_churn,
    sum(dados) FILTER (WHERE k = 1) AS ud, avg(dados) FILTER (WHERE k > 1) AS ad,
    sum(minutos) FILTER (WHERE k = 1) AS um, avg(minutos) FILTER (WHERE k > 1) AS am,
    sum(sms) FILTER (WHERE k = 1) AS us, avg(sms) FILTER (WHERE k > 1) AS as_
  FROM m GROUP BY 1, 2 HAVING count(*) = 3)""",
) + """
SELECT status_churn, CAST(count(*) AS BIGINT) AS contratos,
  avg(CAST(ud AS DOUBLE)) AS media_ultimo_dados, avg(CAST(ad AS DOUBLE)) AS media_anterior_dados,
  avg(CAST(ud AS DOUBLE)) / NULLIF(avg(CAST(ad AS DOUBLE)), 0) - 1 AS variacao_dados,
  avg(CAST(um AS DOUBLE)) AS media_ultimo_minutos, avg(CAST(am AS DOUBLE)) AS media_anterior_minutos,
  avg(CAST(um AS DOUBLE)) / NULLIF(avg(CAST(am AS DOUBLE)), 0) - 1 AS variacao_minutos,
  avg(CAST(us AS DOUBLE)) AS media_ultimo_sms, avg(CAST(as_ AS DOUBLE)) AS media_anterior_sms,
  avg(CAST(us AS DOUBLE)) / NULLIF(avg(CAST(as_ AS DOUBLE)), 0) - 1 AS variacao_sms
FROM c GROUP BY status_churn
"""

PRE_CHURN_SQL = _with(
    _pay(),
    _use(),
    _tk(),
    """x AS (
  SELECT bm.status_churn, bm.k,
    (SELECT count(*) FROM tk WHERE tk.customer_id = bm.customer_id AND strftime(tk.data_abertura, '%Y-%m') = bm.mes) AS t,
    (SELECT count(*) FROM pay WHERE pay.customer_id = bm.customer_id AND pay.mes = bm.mes AND pay.dias_atraso > 0) AS a,
    (SELECT COALESCE(sum(dados_consumidos_gb), 0) FROM use WHERE use.customer_id = bm.customer_id AND use.mes = bm.mes) AS g
  FROM bm)""",
) + f"""
SELECT status_churn, CAST(k AS INT) AS meses_antes, CAST(count(*) AS BIGINT) AS contratos,
  {q.rate('sum(t)', 'count(*)', 'NULL')} AS tickets_por_contrato,
  {q.rate('sum(a)', 'count(*)', 'NULL')} AS atrasadas_por_contrato,
  {q.rate('sum(g)', 'count(*)', 'NULL')} AS dados_por_contrato
FROM x GROUP BY 1, 2
"""

SEQUENCES_SQL = _with(
    _pay(),
    _use(),
    _tk(),
    "month_use AS (SELECT customer_id, mes, sum(COALESCE(dados_consumidos_gb, 0)) AS gb FROM use GROUP BY 1, 2)",
    """ev AS (
  SELECT customer_id, mes, 'atraso' AS e FROM pay WHERE dias_atraso > 0
  UNION SELECT customer_id, mes, 'nao_pago' FROM pay WHERE NOT foi_pago
  UNION SELECT customer_id, mes, 'congestao' FROM use WHERE congestao_rede = 'alta'
  UNION SELECT customer_id, strftime(data_abertura, '%Y-%m'), 'ticket ' || COALESCE(categoria, 'nao informado') FROM tk
  UNION SELECT a.customer_id, a.mes, 'queda_uso' FROM month_use a JOIN month_use b ON a.customer_id = b.customer_id
    AND CAST(a.mes || '-01' AS DATE) = CAST(b.mes || '-01' AS DATE) + INTERVAL 1 MONTH WHERE a.gb < b.gb / 2)""",
    """seen AS (
  SELECT bm.contrato_id, bm.customer_id, bm.status_churn, bm.k, ev.e
  FROM bm JOIN ev ON ev.customer_id = bm.customer_id AND ev.mes = bm.mes)""",
    """pat AS (
  SELECT customer_id, status_churn, e AS padrao FROM seen
  UNION SELECT a.customer_id, a.status_churn, a.e || ' > ' || b.e FROM seen a JOIN seen b ON a.contrato_id = b.contrato_id AND a.k > b.k
  UNION SELECT a.customer_id, a.status_churn, a.e || ' > ' || b.e || ' > ' || c.e
    FROM seen a JOIN seen b ON a.contrato_id = b.contrato_id AND a.k > b.k JOIN seen c ON b.contrato_id = c.contrato_id AND b.k > c.k)""",
    """total AS (
  SELECT count(DISTINCT customer_id) FILTER (WHERE status_churn = 'cancelou') AS c,
         count(DISTINCT customer_id) FILTER (WHERE status_churn = 'ativo') AS a FROM base)""",
    """found AS (
  SELECT padrao, count(*) FILTER (WHERE status_churn = 'cancelou') AS cancelados, count(*) FILTER (WHERE status_churn = 'ativo') AS ativos
  FROM pat GROUP BY 1)""",
) + """
SELECT padrao, cancelados, ativos, COALESCE(cancelados / NULLIF(c, 0), 0.0) AS taxa_cancelados, COALESCE(ativos / NULLIF(a, 0), 0.0) AS taxa_ativos
FROM found, total WHERE taxa_cancelados >= 0.01 AND taxa_cancelados > taxa_ativos
"""

TICKET_PAIRS_SQL = _with(_tk()) + """
SELECT b.contrato_id, t.ticket_id, b.status_churn, t.data_abertura, t.categoria
FROM base b JOIN tk t ON t.customer_id = b.customer_id
 AND t.data_abertura BETWEEN CAST(b.ref - INTERVAL 90 DAY AS DATE) AND b.ref
"""

FEATURES_SQL = _with(
    _pay(),
    _use(),
    _tk(),
    """inv AS (
  SELECT bm.contrato_id, count(*) AS n, count(*) FILTER (WHERE p.dias_atraso > 0) AS late,
    count(*) FILTER (WHERE p.foi_pago = false) AS unpaid, avg(p.dias_atraso) AS am
  FROM bm JOIN pay p ON p.customer_id = bm.customer_id AND p.mes = bm.mes GROUP BY 1)""",
    """tks AS (
  SELECT b.contrato_id, count(*) AS n, count(*) FILTER (WHERE t.categoria = 'rede') AS rede
  FROM base b JOIN tk t ON t.customer_id = b.customer_id
   AND t.data_abertura BETWEEN CAST(b.ref - INTERVAL 90 DAY AS DATE) AND b.ref GROUP BY 1)""",
    """us AS (
  SELECT bm.contrato_id, count(*) FILTER (WHERE u.congestao_rede = 'alta') AS alta,
    sum(COALESCE(u.dados_consumidos_gb, 0)) AS dados
  FROM bm JOIN use u ON u.customer_id = bm.customer_id AND u.mes = bm.mes GROUP BY 1)""",
    f"""pr AS (SELECT plano_id,
  TRY_CAST(replace(replace({q.strip('preco_mensal')}, '.', ''), ',', '.') AS DOUBLE) AS preco FROM dim_planos)""",
) + """
SELECT b.contrato_id, b.customer_id, b.status_churn, CAST(date_diff('day', b.s, b.ref) AS BIGINT) AS tempo_de_casa_dias,
  pr.preco AS preco_plano, CAST(COALESCE(inv.n, 0) AS BIGINT) AS faturas,
  CAST(COALESCE(inv.late, 0) AS BIGINT) AS faturas_atrasadas, CAST(COALESCE(inv.unpaid, 0) AS BIGINT) AS faturas_nao_pagas,
  inv.am AS atraso_medio, CAST(COALESCE(tks.n, 0) AS BIGINT) AS tickets, CAST(COALESCE(tks.rede, 0) AS BIGINT) AS tickets_rede,
  CAST(COALESCE(us.alta, 0) AS BIGINT) AS meses_congestao_alta, CAST(COALESCE(us.dados, 0) AS DOUBLE) AS dados_3m
FROM base b LEFT JOIN inv ON inv.contrato_id = b.contrato_id LEFT JOIN tks ON tks.contrato_id = b.contrato_id
LEFT JOIN us ON us.contrato_id = b.contrato_id LEFT JOIN pr ON pr.plano_id = b.plano_id
"""


def _cust():
    from churnlens.plans.conformed import CUSTOMERS_CONFORM_SQL

    return f"cust AS ({CUSTOMERS_CONFORM_SQL})"


_EXPOSED = """
  SELECT 'rede' AS driver, contrato_id FROM bm JOIN use u ON u.customer_id = bm.customer_id AND u.mes = bm.mes AND u.congestao_rede = 'alta'
  UNION SELECT 'cobranca', contrato_id FROM bm JOIN pay p ON p.customer_id = bm.customer_id AND p.mes = bm.mes
    AND (p.dias_atraso > 0 OR p.foi_pago = false)
  UNION SELECT 'atendimento', contrato_id FROM base b JOIN tk t ON t.customer_id = b.customer_id
    AND t.data_abertura BETWEEN CAST(b.ref - INTERVAL 90 DAY AS DATE) AND b.ref"""

MATCHED_ODDS_SQL = _with(
    _pay(),
    _use(),
    _tk(),
    _cust(),
    f"exposed AS ({_EXPOSED})",
    """likeness AS (
  SELECT b.contrato_id, b.plano_id, b.status_churn = 'cancelou' AS churned,
    CASE WHEN b.ref - b.s BETWEEN 0 AND 30 THEN 0 WHEN b.ref - b.s BETWEEN 31 AND 90 THEN 1
         WHEN b.ref - b.s BETWEEN 91 AND 180 THEN 2 WHEN b.ref - b.s > 180 THEN 3 END AS band,
    (SELECT CASE WHEN count(DISTINCT uf) = 1 AND count(uf) = count(*) THEN min(uf) END FROM cust WHERE cust.customer_id = b.customer_id) AS uf
  FROM base b)""",
    """x AS (
  SELECT g.driver, l.*, e.contrato_id IS NOT NULL AS exposed
  FROM (VALUES ('rede'), ('atendimento'), ('cobranca')) g(driver) LEFT JOIN likeness l ON true
  LEFT JOIN exposed e ON e.driver = g.driver AND e.contrato_id IS NOT DISTINCT FROM l.contrato_id)""",
    """t AS (
  SELECT driver, count(contrato_id) AS n, CAST(count(*) FILTER (WHERE exposed AND churned) AS DOUBLE) AS a,
    CAST(count(*) FILTER (WHERE exposed AND NOT churned) AS DOUBLE) AS b,
    CAST(count(*) FILTER (WHERE NOT exposed AND churned) AS DOUBLE) AS c,
    CAST(count(*) FILTER (WHERE NOT exposed AND NOT churned) AS DOUBLE) AS d
  FROM x GROUP BY driver, plano_id, band, uf)""",
    """m AS (
  SELECT driver, COALESCE(sum(n) FILTER (WHERE a * d + b * c > 0), 0) AS comparable,
    sum(a) * sum(d) / NULLIF(sum(b) * sum(c), 0) AS crude, sum(a * d / n) AS r, sum(b * c / n) AS s,
    sum((a + d) / n * a * d / n) AS pr, sum((a + d) / n * b * c / n + (b + c) / n * a * d / n) AS psqr, sum((b + c) / n * b * c / n) AS qs
  FROM t GROUP BY driver)""",
    """v AS (SELECT *, CASE WHEN r > 0 AND s > 0 THEN 1.96 * sqrt(pr / (2 * r * r) + psqr / (2 * r * s) + qs / (2 * s * s)) END AS width FROM m)""",
) + """
SELECT driver, CAST(comparable AS BIGINT) AS comparaveis, crude AS razao_bruta, r / NULLIF(s, 0) AS razao_ajustada,
  CASE WHEN r > 0 AND s > 0 THEN r / s * exp(-width) END AS ic_inferior, CASE WHEN r > 0 AND s > 0 THEN r / s * exp(width) END AS ic_superior
FROM v
"""


RETENTION_SQL = _with(
    _pay(),
    _use(),
    _tk(),
    f"exposed AS ({_EXPOSED})",
    f"""catalogue AS (SELECT plano_id,
  TRY_CAST(replace(replace({q.strip('preco_mensal')}, '.', ''), ',', '.') AS DOUBLE) AS price FROM dim_planos)""",
    """x AS (
  SELECT b.contrato_id, b.customer_id, b.status_churn, price AS preco_plano,
    EXISTS (FROM exposed e WHERE e.driver = 'rede' AND e.contrato_id = b.contrato_id) AS rede,
    EXISTS (FROM exposed e WHERE e.driver = 'atendimento' AND e.contrato_id = b.contrato_id) AS atendimento,
    EXISTS (FROM exposed e WHERE e.driver = 'cobranca' AND e.contrato_id = b.contrato_id) AS cobranca,
    COALESCE(price > (SELECT median(price) FROM catalogue), false) AS preco
  FROM base b LEFT JOIN catalogue USING (plano_id))""",
    """rated AS (
  SELECT *, CAST(count(*) FILTER (WHERE status_churn = 'cancelou') OVER alike AS DOUBLE) / count(*) OVER alike AS taxa_perfil
  FROM x WINDOW alike AS (PARTITION BY rede, atendimento, cobranca, preco))""",
    """priced AS (
  SELECT contrato_id, customer_id, rede, atendimento, cobranca, preco, preco_plano, taxa_perfil,
    round_even(preco_plano * taxa_perfil * 10000, 0) / 10000 + 0.0 AS receita_em_risco
  FROM rated WHERE status_churn = 'ativo')""",
) + """
SELECT *, CAST(dense_rank() OVER (ORDER BY receita_em_risco DESC NULLS LAST) AS INT) AS posicao FROM priced
"""


def churn_risk_model(spark: SparkSession, data_dir: str, seed: int = 42, model_dir: str | None = None, scores_dir: str | None = None) -> DataFrame:
    """Train a churn classifier on 80% of labelled contracts and score every contract.

    The fitted pipeline and its feature list are saved under ``model_dir``, and
    the scores as a table under ``scores_dir``. Without ``scores_dir`` they are
    published in versions under the shared folder of the session, so the result of
    an earlier run stays readable. The features are written once, since fitting
    reads them many times.
    """
    features_dir = shared_path(spark, "churn_risk_features", uuid4().hex)
    write_table(contract_feature_table(spark, data_dir), features_dir)
    model, scored = model_ops.train_and_score(spark.read.parquet(features_dir), seed)
    model_ops.save_model(model, model_dir or shared_path(spark, "models", "churn_risk"))
    if scores_dir:
        write_table(scored, scores_dir)
        return spark.read.parquet(scores_dir)
    return publish_next(scored, shared_path(spark, "churn_risk_scores"))


def churn_forecast_90d(
    spark: SparkSession, data_dir: str, cut: dt.date | None = None, model_dir: str | None = None, forecasts_dir: str | None = None
) -> DataFrame:
    """The probability that each contract live at ``cut`` is cancelled within 90 days, from what was known before.

    The default cut lies 90 days before the last start or cancellation, so the
    outcome is known. The model is saved under ``model_dir`` with its features and
    cut date. Forecasts are published in versions under ``forecasts_dir``; both
    have defaults under the shared folder of the session. The inputs are written
    once, since fitting reads them many times.
    """
    contracts = contracts_current(spark, data_dir)
    if cut is None:
        last = last_observed_date(parse_contract_dates(Tables(spark, data_dir).contracts), today=dt.date.today()).first()["as_of"]
        cut = last - dt.timedelta(days=HORIZON_DAYS)
    cuts = cut_dates(cut)
    facts = [load(spark, data_dir) for load in (payments_conform_load, usage_conform_load, tickets_conform_load)]
    inputs = forecast_inputs(contracts, plan_catalog_clean(spark, data_dir), customers_at_cuts(contracts, *facts, cuts), cuts)
    inputs_dir = shared_path(spark, "churn_forecast_inputs", uuid4().hex)
    write_table(inputs, inputs_dir)
    model, forecasts = forecast(spark.read.schema(inputs.schema).parquet(inputs_dir), cut)
    if model is not None:
        model_ops.save_model(model, model_dir or shared_path(spark, "models", "churn_forecast"), FORECAST_FEATURES, corte=str(cut))
    return publish_next(forecasts, forecasts_dir or shared_path(spark, "churn_forecasts"))


def usage_segments(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Customers clustered by usage, with the churn of each segment's contracts."""
    return model_ops.usage_segments(usage_conform_load(spark, data_dir), base(spark, data_dir), k)
