"""Billing, support, network and customer reports from the conformed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.metrics import rounded_ratio
from churnlens.operators import operations as ops
from churnlens.operators.labels import labelled_contracts
from churnlens.operators.revenue import revenue_bridge, unbilled_months
from churnlens.plans import flow_reports
from churnlens.plans import sql_text as q
from churnlens.plans.conformed import (
    CUSTOMERS_CONFORM_SQL,
    PAYMENTS_CONFORM_SQL,
    TICKETS_CONFORM_SQL,
    USAGE_CONFORM_SQL,
    contracts_current,
    customers_conform_load,
    payments_conform_load,
    plan_catalog_clean,
    tickets_conform_load,
    usage_conform_load,
)
from churnlens.plans.driver_reports import base as driver_base
from churnlens.sources.sinks import write_table
from churnlens.sources.tables import Tables


def billing_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly billing, collection and average revenue per billed customer."""
    return ops.billing_by_month(payments_conform_load(spark, data_dir))


def revenue_bridge_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's change in billed revenue by new, returning, growing, shrinking and lost customers."""
    return revenue_bridge(payments_conform_load(spark, data_dir))


def unbilled_contract_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue leakage: customer-months with fewer invoices than live contracts."""
    return unbilled_months(contracts_current(spark, data_dir), payments_conform_load(spark, data_dir))


def unpaid_invoice_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open receivables per billing month and band of days late."""
    return ops.unpaid_aging(payments_conform_load(spark, data_dir))


def top_debtors(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The customers with the largest open invoice amounts."""
    return ops.top_debtors(payments_conform_load(spark, data_dir), k)


def payment_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days late per month."""
    return ops.delay_quantiles(payments_conform_load(spark, data_dir))


def billed_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct billed customers per month and overall."""
    return ops.billed_customers(payments_conform_load(spark, data_dir))


def ticket_sla_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support volume, backlog, SLA share and days to close per opening month and category."""
    return ops.ticket_sla(tickets_conform_load(spark, data_dir))


def network_congestion_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of usage rows at each congestion level per month."""
    return ops.congestion_by_month(usage_conform_load(spark, data_dir))


def network_congestion_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of usage rows at high congestion per customer state."""
    return ops.congestion_by_state(usage_conform_load(spark, data_dir), customers_conform_load(spark, data_dir))


def billing_usage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices against usage per month, and customer-months in only one of them."""
    return ops.billing_usage_reconciliation(payments_conform_load(spark, data_dir), usage_conform_load(spark, data_dir))


def _outside(spark: SparkSession, data_dir: str):
    return ops.facts_outside_life(
        contracts_current(spark, data_dir),
        payments_conform_load(spark, data_dir),
        usage_conform_load(spark, data_dir),
        tickets_conform_load(spark, data_dir),
    )


def facts_outside_contract_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices, usage rows and tickets of customers with no live contract at that time."""
    return _outside(spark, data_dir)[0]


def write_facts_outside_contract_life(spark: SparkSession, data_dir: str, review_dir: str) -> DataFrame:
    """Write the flagged fact rows with their table name for review; return the summary."""
    summary, flagged = _outside(spark, data_dir)
    write_table(flagged, review_dir)
    return summary


def usage_over_allowance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-months whose data use exceeds the allowance of their active plans."""
    return ops.allowance_overrun(
        contracts_current(spark, data_dir), Tables(spark, data_dir).plans, usage_conform_load(spark, data_dir)
    )


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer with contracts, billing, support and usage over the whole history."""
    return ops.customer_summary(
        Tables(spark, data_dir).customers,
        contracts_current(spark, data_dir),
        payments_conform_load(spark, data_dir),
        tickets_conform_load(spark, data_dir),
        usage_conform_load(spark, data_dir),
    )


def executive_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per calendar month: subscriber flow, billing and support service level."""
    flow = flow_reports.churn_monthly(spark, data_dir).select(
        "mes", "base_ativos_inicio", "cancelamentos", "net_adds", "taxa_churn"
    )
    billing = ops.billing_by_month(payments_conform_load(spark, data_dir)).select(
        "mes", "valor_faturado", "taxa_recebimento"
    )
    t = tickets_conform_load(spark, data_dir)
    support = t.groupBy(F.date_format("data_abertura", "yyyy-MM").alias("mes")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("sla_atingido")).alias("sim"),
        F.count("sla_atingido").alias("conhecido"),
    )
    return (
        flow.join(billing, on="mes", how="left")
        .join(support, on="mes", how="left")
        .select(
            "mes",
            "base_ativos_inicio",
            "cancelamentos",
            "net_adds",
            "taxa_churn",
            "valor_faturado",
            "taxa_recebimento",
            F.coalesce(F.col("tickets"), F.lit(0)).cast("bigint").alias("tickets"),
            rounded_ratio("sim", "conhecido").alias("taxa_sla"),
        )
        .orderBy("mes")
    )


def churn_by_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled churn of labelled contracts by the holder's age band and residence type."""
    return ops.churn_by_profile(driver_base(spark, data_dir), customers_conform_load(spark, data_dir))


def customer_level_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: contracts lost and kept, and whether the customer is gone."""
    labelled = labelled_contracts(contracts_current(spark, data_dir))
    base = labelled.where(F.col("status_churn").isNotNull() & F.col("data_referencia").isNotNull())
    return ops.customer_churn(base)


def winback_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who came back after a cancellation, with the time away."""
    return ops.winbacks(contracts_current(spark, data_dir))


_PAY = f"pay AS ({PAYMENTS_CONFORM_SQL})"
_USE = f"use AS ({USAGE_CONFORM_SQL})"
_TK = f"tk AS ({TICKETS_CONFORM_SQL})"

REVENUE_BRIDGE_SQL = f"""
WITH pay AS ({PAYMENTS_CONFORM_SQL}),
b AS (SELECT customer_id, CAST(mes || '-01' AS DATE) AS m,
        CAST(round_even(COALESCE(sum(CAST(valor_fatura AS DECIMAL(30, 6))), 0), 2) AS DECIMAL(30, 2)) AS v
      FROM pay GROUP BY ALL),
cal AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM b),
pairs AS (
  SELECT cal.m, c.customer_id, n.v AS now, p.v AS before,
    EXISTS (SELECT 1 FROM b o WHERE o.customer_id IS NOT DISTINCT FROM c.customer_id AND o.m < cal.m) AS known
  FROM cal CROSS JOIN (SELECT DISTINCT customer_id FROM b) c
  LEFT JOIN b n ON n.m = cal.m AND n.customer_id IS NOT DISTINCT FROM c.customer_id
  LEFT JOIN b p ON p.m = cal.m - INTERVAL 1 MONTH AND p.customer_id IS NOT DISTINCT FROM c.customer_id
)
SELECT strftime(m, '%Y-%m') AS mes,
  CAST(COALESCE(sum(before), 0) AS DOUBLE) AS receita_anterior,
  CAST(COALESCE(sum(now) FILTER (WHERE before IS NULL AND NOT known), 0) AS DOUBLE) AS receita_nova,
  CAST(COALESCE(sum(now) FILTER (WHERE before IS NULL AND known), 0) AS DOUBLE) AS receita_retorno,
  CAST(COALESCE(sum(now - before) FILTER (WHERE now > before), 0) AS DOUBLE) AS expansao,
  CAST(COALESCE(sum(before - now) FILTER (WHERE now < before), 0) AS DOUBLE) AS contracao,
  CAST(COALESCE(sum(before) FILTER (WHERE now IS NULL), 0) AS DOUBLE) AS receita_perdida,
  CAST(COALESCE(sum(now), 0) AS DOUBLE) AS receita,
  count(*) FILTER (WHERE now IS NOT NULL AND before IS NULL AND NOT known) AS clientes_novos,
  count(*) FILTER (WHERE now IS NOT NULL AND before IS NULL AND known) AS clientes_retorno,
  count(*) FILTER (WHERE now IS NULL AND before IS NOT NULL) AS clientes_perdidos
FROM pairs GROUP BY m ORDER BY m
"""

UNBILLED_MONTHS_SQL = f"""
WITH {q.CURRENT_CONTRACTS}, pay AS ({PAYMENTS_CONFORM_SQL}),
cal AS (SELECT CAST(unnest(generate_series(min(CAST(mes || '-01' AS DATE)), max(CAST(mes || '-01' AS DATE)), INTERVAL 1 MONTH)) AS DATE) AS m
        FROM pay),
live AS (
  SELECT customer_id, strftime(m, '%Y-%m') AS mes, count(*) AS contratos_vivos
  FROM parsed JOIN cal ON s <= last_day(m) AND (e IS NULL OR e >= m) AND (e IS NULL OR e >= s) GROUP BY ALL
),
inv AS (SELECT customer_id, mes, count(*) AS n FROM pay GROUP BY ALL)
SELECT live.*, COALESCE(n, 0) AS faturas, contratos_vivos - COALESCE(n, 0) AS faltantes
FROM live LEFT JOIN inv ON inv.mes = live.mes AND inv.customer_id IS NOT DISTINCT FROM live.customer_id
WHERE contratos_vivos > COALESCE(n, 0)
"""

BILLING_MONTHLY_SQL = f"""
WITH {_PAY}
SELECT mes, CAST(count(*) AS BIGINT) AS faturas, CAST(count(DISTINCT customer_id) AS BIGINT) AS clientes,
  CAST(sum(CAST(valor_fatura AS DECIMAL(38, 6))) AS DOUBLE) AS valor_faturado,
  COALESCE(CAST(sum(CAST(valor_pago AS DECIMAL(38, 6))) AS DOUBLE), 0.0) AS valor_pago,
  {q.rate('COALESCE(CAST(sum(CAST(valor_pago AS DECIMAL(38, 6))) AS DOUBLE), 0.0)',
          'CAST(sum(CAST(valor_fatura AS DECIMAL(38, 6))) AS DOUBLE)', 'NULL')} AS taxa_recebimento,
  CAST(sum(CAST(valor_fatura AS DECIMAL(38, 6))) AS DOUBLE) / NULLIF(count(DISTINCT customer_id), 0) AS arpu,
  CAST(count(*) FILTER (WHERE dias_atraso > 0) AS BIGINT) AS faturas_atrasadas, avg(dias_atraso) AS atraso_medio
FROM pay GROUP BY mes
"""

AGING_SQL = f"""
WITH {_PAY}
SELECT mes, CASE WHEN dias_atraso IS NULL THEN 'desconhecido' WHEN dias_atraso <= 30 THEN '0-30'
  WHEN dias_atraso <= 60 THEN '31-60' WHEN dias_atraso <= 90 THEN '61-90' ELSE '90+' END AS faixa_atraso,
  CAST(count(*) AS BIGINT) AS faturas, sum(valor_fatura - COALESCE(valor_pago, 0)) AS valor_em_aberto
FROM pay WHERE valor_fatura - COALESCE(valor_pago, 0) > 0 GROUP BY 1, 2
"""

TOP_DEBTORS_SQL = f"""
WITH {_PAY},
c AS (SELECT customer_id, CAST(count(*) AS BIGINT) AS faturas_em_aberto,
             sum(valor_fatura - COALESCE(valor_pago, 0)) AS valor_em_aberto
      FROM pay WHERE valor_fatura - COALESCE(valor_pago, 0) > 0 GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY valor_em_aberto DESC, customer_id) AS INT) AS posicao,
  customer_id, faturas_em_aberto, valor_em_aberto
FROM c ORDER BY valor_em_aberto DESC, customer_id LIMIT 100
"""

SLA_SQL = f"""
WITH {_TK}
SELECT strftime(data_abertura, '%Y-%m') AS mes, COALESCE(categoria, 'nao informado') AS categoria,
  CAST(count(*) AS BIGINT) AS tickets, CAST(count(*) FILTER (WHERE data_fechamento IS NULL) AS BIGINT) AS abertos,
  {q.rate('count(*) FILTER (WHERE sla_atingido)', 'count(sla_atingido)', 'NULL')} AS taxa_sla,
  avg(dias_para_fechar) AS dias_medios_fechamento,
  CAST(count(*) FILTER (WHERE fechado_antes_de_abrir) AS BIGINT) AS fechado_antes_de_abrir
FROM tk GROUP BY 1, 2
"""

CONGESTION_MONTHLY_SQL = f"""
WITH {_USE},
c AS (SELECT mes, COALESCE(congestao_rede, 'nao informado') AS lvl, count(*) AS n,
             count(DISTINCT customer_id) AS cl FROM use GROUP BY 1, 2)
SELECT mes, lvl AS congestao_rede, CAST(n AS BIGINT) AS linhas,
  {q.rate('n', 'sum(n) OVER (PARTITION BY mes)', 'NULL')} AS participacao, CAST(cl AS BIGINT) AS clientes
FROM c
"""

CONGESTION_BY_STATE_SQL = f"""
WITH {_USE}, cust AS ({CUSTOMERS_CONFORM_SQL}),
x AS (SELECT COALESCE(c.uf, 'nao informado') AS uf, u.congestao_rede
      FROM use u LEFT JOIN cust c ON c.customer_id = u.customer_id),
a AS (SELECT uf, count(*) AS n, count(*) FILTER (WHERE congestao_rede = 'alta') AS h FROM x GROUP BY uf)
SELECT uf, CAST(n AS BIGINT) AS linhas, CAST(h AS BIGINT) AS alta, {q.rate('h', 'n', 'NULL')} AS participacao_alta,
  CAST(dense_rank() OVER (ORDER BY CAST(h AS DOUBLE) / n DESC) AS INT) AS posicao
FROM a
"""

RECONCILIATION_SQL = f"""
WITH {_PAY}, {_USE},
i AS (SELECT customer_id, mes, count(*) AS nf FROM pay GROUP BY 1, 2),
u AS (SELECT customer_id, mes, count(*) AS nu FROM use GROUP BY 1, 2),
b AS (SELECT COALESCE(i.mes, u.mes) AS mes, nf, nu FROM i FULL JOIN u ON i.customer_id = u.customer_id AND i.mes = u.mes)
SELECT mes, CAST(COALESCE(sum(nf), 0) AS BIGINT) AS faturas, CAST(COALESCE(sum(nu), 0) AS BIGINT) AS usos,
  CAST(count(*) FILTER (WHERE nu IS NULL) AS BIGINT) AS clientes_so_fatura,
  CAST(count(*) FILTER (WHERE nf IS NULL) AS BIGINT) AS clientes_so_uso,
  CAST(count(*) FILTER (WHERE nf IS NOT NULL AND nu IS NOT NULL AND nf <> nu) AS BIGINT) AS clientes_divergentes
FROM b GROUP BY mes
"""

_CURRENT = f"""{q.CURRENT_CONTRACTS}"""

FACTS_OUTSIDE_SQL = f"""
WITH {_CURRENT}, {_PAY}, {_USE}, {_TK},
f AS (
  SELECT 'fato_pagamentos' AS tabela, x.customer_id,
    NOT EXISTS (SELECT 1 FROM parsed p WHERE p.customer_id = x.customer_id AND p.s IS NOT NULL
      AND p.s <= last_day(CAST(x.mes || '-01' AS DATE)) AND (p.e IS NULL OR p.e >= CAST(x.mes || '-01' AS DATE))) AS fora
  FROM pay x
  UNION ALL
  SELECT 'fato_uso_mensal', x.customer_id,
    NOT EXISTS (SELECT 1 FROM parsed p WHERE p.customer_id = x.customer_id AND p.s IS NOT NULL
      AND p.s <= last_day(CAST(x.mes || '-01' AS DATE)) AND (p.e IS NULL OR p.e >= CAST(x.mes || '-01' AS DATE)))
  FROM use x
  UNION ALL
  SELECT 'fato_tickets', x.customer_id,
    NOT EXISTS (SELECT 1 FROM parsed p WHERE p.customer_id = x.customer_id AND p.s IS NOT NULL
      AND p.s <= x.data_abertura AND (p.e IS NULL OR p.e >= x.data_abertura))
  FROM tk x
)
SELECT tabela, CAST(count(*) AS BIGINT) AS linhas, CAST(count(*) FILTER (WHERE fora) AS BIGINT) AS fora_do_contrato,
  CAST(count(DISTINCT customer_id) FILTER (WHERE fora) AS BIGINT) AS clientes
FROM f GROUP BY tabela
"""

OVER_ALLOWANCE_SQL = f"""
WITH {_CURRENT}, {_USE},
m AS (SELECT customer_id, mes, CAST(sum(COALESCE(dados_consumidos_gb, 0)) AS DECIMAL(18, 2)) AS dados_gb
      FROM use GROUP BY 1, 2),
a AS (
  SELECT m.customer_id, m.mes, m.dados_gb, count(p.contrato_id) AS n,
    count(p.contrato_id) FILTER (WHERE pl.plano_id IS NULL) AS bad, sum(pl.franquia_dados_gb) AS f
  FROM m LEFT JOIN parsed p ON p.customer_id = m.customer_id AND p.s IS NOT NULL
    AND p.s <= last_day(CAST(m.mes || '-01' AS DATE)) AND (p.e IS NULL OR p.e >= CAST(m.mes || '-01' AS DATE))
  LEFT JOIN dim_planos pl ON pl.plano_id = p.plano_id
  GROUP BY 1, 2, 3
)
SELECT customer_id, mes, dados_gb, CAST(f AS BIGINT) AS franquia_gb, CAST(dados_gb - f AS DECIMAL(18, 2)) AS excedente_gb
FROM a WHERE n > 0 AND bad = 0 AND dados_gb > f
"""

CUSTOMER_360_SQL = f"""
WITH {_CURRENT}, {q.LABELLED}, {_PAY}, {_USE}, {_TK},
ids AS (SELECT DISTINCT customer_id FROM dim_clientes),
c AS (SELECT customer_id, count(*) AS n, count(*) FILTER (WHERE status_churn = 'ativo') AS a FROM labelled GROUP BY 1),
i AS (SELECT customer_id, count(*) AS n, sum(valor_fatura) AS vf, sum(valor_pago) AS vp,
             count(*) FILTER (WHERE foi_pago = false) AS np FROM pay GROUP BY 1),
t AS (SELECT customer_id, count(*) AS n, count(*) FILTER (WHERE data_fechamento IS NULL) AS o FROM tk GROUP BY 1),
u AS (SELECT customer_id, count(*) AS n, sum(COALESCE(dados_consumidos_gb, 0)) AS d FROM use GROUP BY 1)
SELECT ids.customer_id, CAST(COALESCE(c.n, 0) AS BIGINT) AS contratos, CAST(COALESCE(c.a, 0) AS BIGINT) AS contratos_ativos,
  CAST(COALESCE(i.n, 0) AS BIGINT) AS faturas, COALESCE(i.vf, 0.0) AS valor_faturado, COALESCE(i.vp, 0.0) AS valor_pago,
  CAST(COALESCE(i.np, 0) AS BIGINT) AS faturas_nao_pagas, CAST(COALESCE(t.n, 0) AS BIGINT) AS tickets,
  CAST(COALESCE(t.o, 0) AS BIGINT) AS tickets_abertos, CAST(COALESCE(u.n, 0) AS BIGINT) AS meses_uso,
  CAST(COALESCE(u.d, 0) AS DECIMAL(18, 2)) AS dados_total
FROM ids LEFT JOIN c ON c.customer_id = ids.customer_id LEFT JOIN i ON i.customer_id = ids.customer_id
LEFT JOIN t ON t.customer_id = ids.customer_id LEFT JOIN u ON u.customer_id = ids.customer_id
"""

EXECUTIVE_SQL = f"""
WITH r AS ({flow_reports.MONTHLY_FLOW_SQL}), b AS ({BILLING_MONTHLY_SQL}), {_TK},
s AS (SELECT strftime(data_abertura, '%Y-%m') AS mes, count(*) AS n,
             count(*) FILTER (WHERE sla_atingido) AS y, count(sla_atingido) AS k FROM tk GROUP BY 1)
SELECT r.mes, r.base_ativos_inicio, r.cancelamentos, r.net_adds, r.taxa_churn, b.valor_faturado, b.taxa_recebimento,
  CAST(COALESCE(s.n, 0) AS BIGINT) AS tickets, {q.rate('s.y', 's.k', 'NULL')} AS taxa_sla
FROM r LEFT JOIN b ON b.mes = r.mes LEFT JOIN s ON s.mes = r.mes
"""

PROFILE_SQL = f"""
WITH {_CURRENT}, {q.LABELLED},
base AS (SELECT * FROM dated WHERE status_churn IS NOT NULL AND ref IS NOT NULL),
cust AS ({CUSTOMERS_CONFORM_SQL}),
x AS (
  SELECT CASE WHEN c.idade IS NULL THEN 'nao informado' WHEN c.idade < 25 THEN '<25' WHEN c.idade <= 34 THEN '25-34'
              WHEN c.idade <= 44 THEN '35-44' WHEN c.idade <= 59 THEN '45-59' ELSE '60+' END AS faixa_etaria,
    CASE WHEN lower({q.strip('c.tipo_residencia')}) IS NULL OR lower({q.strip('c.tipo_residencia')}) = ''
         THEN 'nao informado' ELSE lower({q.strip('c.tipo_residencia')}) END AS tipo_residencia,
    b.status_churn
  FROM base b LEFT JOIN cust c ON c.customer_id = b.customer_id
)
SELECT faixa_etaria, tipo_residencia, CAST(count(*) AS BIGINT) AS contratos,
  CAST(count(*) FILTER (WHERE status_churn = 'cancelou') AS BIGINT) AS cancelados,
  {q.rate("count(*) FILTER (WHERE status_churn = 'cancelou')", 'count(*)', 'NULL')} AS taxa_churn
FROM x GROUP BY 1, 2
"""

CUSTOMER_CHURN_SQL = f"""
WITH {_CURRENT}, {q.LABELLED},
base AS (SELECT * FROM dated WHERE status_churn IS NOT NULL AND ref IS NOT NULL)
SELECT customer_id, CAST(count(*) AS BIGINT) AS contratos,
  CAST(count(*) FILTER (WHERE status_churn = 'cancelou') AS BIGINT) AS cancelados,
  CAST(count(*) FILTER (WHERE status_churn = 'ativo') AS BIGINT) AS ativos,
  min(s) AS primeiro_inicio, max(e) AS ultimo_cancelamento,
  count(*) FILTER (WHERE status_churn = 'ativo') = 0 AND count(*) FILTER (WHERE status_churn = 'cancelou') > 0
    AS cliente_perdido
FROM base GROUP BY customer_id
"""

WINBACK_SQL = f"""
WITH {_CURRENT},
pairs AS (
  SELECT a.customer_id, a.contrato_id AS ca, a.e AS cancel, b.contrato_id AS cb, b.s AS start
  FROM parsed a JOIN parsed b ON a.customer_id = b.customer_id AND a.contrato_id <> b.contrato_id
  WHERE b.s > a.e
),
firstc AS (SELECT customer_id, min(cancel) AS dc FROM pairs GROUP BY 1),
ret AS (SELECT p.customer_id, min(p.start) AS dr FROM pairs p JOIN firstc f ON f.customer_id = p.customer_id
        AND p.cancel = f.dc GROUP BY 1),
n AS (SELECT customer_id, count(DISTINCT cb) AS r FROM pairs GROUP BY 1)
SELECT f.customer_id, f.dc AS data_cancelamento, ret.dr AS data_retorno,
  CAST(date_diff('day', f.dc, ret.dr) AS INT) AS dias_fora, CAST(n.r AS BIGINT) AS retornos
FROM firstc f JOIN ret ON ret.customer_id = f.customer_id JOIN n ON n.customer_id = f.customer_id
"""
