"""Reports on warning signals: late billing, bad network and support contact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.dates import month_start
from churnlens.operators import warning_signals
from churnlens.operators.contracts import parse_contract_dates
from churnlens.operators.hazard import hazard_drivers, risk_cells
from churnlens.plans import sql_text as q
from churnlens.plans.conformed import PAYMENTS_CONFORM_SQL, TICKETS_CONFORM_SQL, USAGE_CONFORM_SQL, contracts_current
from churnlens.sources.tables import Tables


def _contracts_and_warnings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, Column, Column]:
    """Current contracts, rows that warn, and the first and last month of the calendar."""
    t = Tables(spark, data_dir)
    dates = parse_contract_dates(t.contracts.select("data_inicio", "data_cancelamento"))
    first_month = dates.agg(month_start(F.min("data_inicio"))).scalar()
    last_month = dates.agg(month_start(F.max("data_cancelamento"))).scalar()
    shown = warning_signals.warning_rows(t.payments, t.usage, t.tickets).where("mes is not null")
    return contracts_current(spark, data_dir), shown, first_month, last_month


def churn_by_warning_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly churn rate by how many of the three months before showed late billing, bad network or support contact."""
    return warning_signals.churn_by_warning_months(*_contracts_and_warnings(spark, data_dir))


def contract_months_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract-months at risk and lost per recent warning signals, tenure band and plan."""
    return risk_cells(*_contracts_and_warnings(spark, data_dir))


def churn_hazard_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each signal, tenure band and plan multiplies the monthly odds of cancelling when the others stay equal."""
    return hazard_drivers(contract_months_at_risk(spark, data_dir))


MONTHLY_WARNINGS = f"""
avisos AS (
  SELECT 'cobranca' AS sinal, customer_id, mes FROM ({PAYMENTS_CONFORM_SQL}) WHERE dias_atraso > 0 OR NOT foi_pago
  UNION ALL SELECT 'rede', customer_id, mes FROM ({USAGE_CONFORM_SQL}) WHERE congestao_rede = 'alta'
  UNION ALL SELECT 'atendimento', customer_id, {q.month('data_abertura')} FROM ({TICKETS_CONFORM_SQL})
)"""

_RISK = f"""
WITH {q.CURRENT_CONTRACTS},
todas AS (SELECT {q.parse_date('data_inicio')} AS s, {q.parse_date('data_cancelamento')} AS e FROM fato_contratos),
meses AS (
  SELECT CAST(m AS DATE) AS m
  FROM (SELECT unnest(generate_series(date_trunc('month', min(s)), date_trunc('month', max(e)), INTERVAL 1 MONTH)) AS m FROM todas)
),
{MONTHLY_WARNINGS},
vistos AS (SELECT DISTINCT sinal, customer_id, CAST(mes || '-01' AS DATE) AS m FROM avisos),
sinais AS (SELECT unnest(['cobranca', 'rede', 'atendimento']) AS sinal),
risco AS (
  SELECT contrato_id, customer_id, plano_id, s, m, COALESCE(e < m + INTERVAL 1 MONTH, false) AS perdido
  FROM parsed JOIN meses ON s <= m AND (e IS NULL OR e >= m)
)"""

CHURN_BY_WARNING_SQL = f"""{_RISK},
contado AS (
  SELECT sinais.sinal, r.contrato_id, r.m, r.perdido, count(v.m) AS k
  FROM risco r CROSS JOIN sinais
  LEFT JOIN vistos v ON v.sinal = sinais.sinal AND v.customer_id = r.customer_id AND v.m < r.m AND v.m >= r.m - INTERVAL 3 MONTH
  GROUP BY ALL
),
linhas AS (
  SELECT sinais.sinal, k.k AS meses_com_sinal, count(c.m) AS n, count(*) FILTER (WHERE c.perdido) AS canc
  FROM sinais CROSS JOIN (SELECT unnest([0, 1, 2, 3]) AS k) k LEFT JOIN contado c ON c.sinal = sinais.sinal AND c.k = k.k
  GROUP BY ALL
)
SELECT sinal, meses_com_sinal, n AS contratos_mes, canc AS cancelamentos, {q.rate('canc', 'n', 'NULL')} AS taxa_churn FROM linhas
"""

MONTHS_AT_RISK_SQL = f"""{_RISK},
visto AS (
  SELECT r.plano_id, date_diff('day', r.s, r.m) AS idade, r.perdido,
    {', '.join(f"EXISTS (FROM vistos v WHERE v.sinal = '{s}' AND v.customer_id = r.customer_id AND v.m < r.m AND v.m >= r.m - INTERVAL 3 MONTH)::INT AS {s}" for s in warning_signals.SIGNALS)}
  FROM risco r
)
SELECT cobranca, rede, atendimento,
  CASE WHEN idade <= 30 THEN '0-30 dias' WHEN idade <= 90 THEN '31-90 dias' WHEN idade <= 180 THEN '91-180 dias' ELSE '180+ dias' END AS faixa,
  plano_id, count(*) AS contratos_mes, count(*) FILTER (WHERE perdido) AS cancelamentos
FROM visto GROUP BY ALL
"""
