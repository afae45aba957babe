"""The monthly subscriber flow reports, end to end from the raw tables.

Each function takes the session and the folder holding the raw tables and
returns the report as a DataFrame; ``write_*`` variants also write it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.bands import bands_between
from churnlens.functions.dates import month_start
from churnlens.operators.conform import NOT_REPORTED
from churnlens.operators.contracts import parse_contract_dates
from churnlens.operators.flow import monthly_flow, segment_flow
from churnlens.operators.labels import attach_state, state_flow
from churnlens.operators.rate_change import base_changes, explain_changes, sum_changes
from churnlens.operators.tenure import tenure_flow
from churnlens.plans import sql_text as q
from churnlens.sources.sinks import write_table
from churnlens.sources.tables import Tables

FLOW_COLUMNS = ["data_inicio", "data_cancelamento"]


def parsed_contracts(spark: SparkSession, data_dir: str, extra: Sequence[str] = ()) -> DataFrame:
    """Contract rows with parsed dates and only the columns a report needs."""
    raw = Tables(spark, data_dir).contracts.select(*extra, *FLOW_COLUMNS)
    return parse_contract_dates(raw)


def churn_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening base, cancellations, activations, net adds and both rates per month."""
    return monthly_flow(parsed_contracts(spark, data_dir))


def churn_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly flow per plan id, dense over plans and months; null plans left out."""
    return segment_flow(parsed_contracts(spark, data_dir, ["plano_id"]), ["plano_id"])


def churn_by_segment(spark: SparkSession, data_dir: str, by: Sequence[str] = ("plano_id", "fidelidade_meses")) -> DataFrame:
    """The monthly flow per combination of fixed contract attributes (default: plan and loyalty term)."""
    return segment_flow(parsed_contracts(spark, data_dir, list(by)), list(by))


def churn_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly flow per holder state, with the two unknown-state labels."""
    contracts = parsed_contracts(spark, data_dir, ["customer_id"])
    return state_flow(contracts, Tables(spark, data_dir).customers)


def churn_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly flow per tenure band on the first of each month, in month and band order."""
    return tenure_flow(parsed_contracts(spark, data_dir))


def churn_by_tenure_bands(
    spark: SparkSession,
    data_dir: str,
    edges: Sequence[int] = (-1, 60, 180, 365, 730, 1_000_000_000),
    labels: Sequence[str] = ("0-60 dias", "61-180 dias", "181-365 dias", "366-730 dias", "730+ dias"),
) -> DataFrame:
    """The tenure report with other bands: ages above one edge and up to the next, one label each."""
    return tenure_flow(parsed_contracts(spark, data_dir), bands_between(edges, labels))


def churn_change_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's change in churn, split into worse or better plans, states and tenure bands and shifts between them."""
    contracts = parsed_contracts(spark, data_dir, ["customer_id", "plano_id"])
    first_month = contracts.agg(month_start(F.min("data_inicio"))).scalar()
    last_month = contracts.agg(month_start(F.max("data_cancelamento"))).scalar()
    plan = F.coalesce(F.col("plano_id").cast("string"), F.lit(NOT_REPORTED))
    plans = base_changes(contracts, ["plano_id"]).select(F.lit("plano").alias("dimensao"), plan.alias("segmento"), "mes", "entram", "perdidos")
    # Summed per customer first, so a large account meets its customer row once a month.
    states = sum_changes(attach_state(base_changes(contracts, ["customer_id"]), Tables(spark, data_dir).customers), ["uf"])
    states = states.select(F.lit("uf").alias("dimensao"), F.col("uf").alias("segmento"), "mes", "entram", "perdidos")
    bands = tenure_flow(contracts).select(
        F.lit("tempo_de_casa").alias("dimensao"), F.col("faixa_tempo_de_casa").alias("segmento"), "mes",
        F.col("base_ativos_inicio").alias("base"), F.col("cancelamentos").alias("perdidos"),
    )
    return explain_changes(plans.unionByName(states), bands, first_month, last_month)


def report_head(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` months of the monthly flow report."""
    return churn_monthly(spark, data_dir).orderBy("mes").limit(n)


def write_report(report: DataFrame, out_dir: str) -> None:
    """Write a flow report as a folder, replacing the previous run's output."""
    write_table(report, out_dir)


def write_tenure_report(report: DataFrame, out_dir: str) -> None:
    """Write the tenure report as one ordered folder: part files follow month and band order."""
    write_table(report, out_dir)


MONTHLY_FLOW_SQL = f"""
WITH {q.PARSED_CONTRACTS}, {q.CALENDAR},
agg AS (SELECT cal.m, {q.FLOW_COUNTS} FROM cal LEFT JOIN parsed p ON true GROUP BY cal.m)
SELECT {q.month('m')} AS mes, {q.FLOW_METRICS} FROM agg ORDER BY mes
"""


def _segment_flow_sql(by: Sequence[str]) -> str:
    cols = ", ".join(by)
    seg_cols = ", ".join(f"seg.{c}" for c in by)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in by)
    join = " AND ".join(f"p.{c} = seg.{c}" for c in by)
    return f"""
WITH {q.PARSED_CONTRACTS}, {q.CALENDAR},
seg AS (SELECT DISTINCT {cols} FROM parsed WHERE {not_null}),
agg AS (
  SELECT cal.m, {seg_cols}, {q.FLOW_COUNTS}
  FROM cal CROSS JOIN seg LEFT JOIN parsed p ON {join}
  GROUP BY cal.m, {seg_cols}
)
SELECT {q.month('m')} AS mes, {cols}, {q.FLOW_METRICS} FROM agg ORDER BY mes, {cols}
"""


PLAN_FLOW_SQL = _segment_flow_sql(["plano_id"])
PLAN_LOYALTY_FLOW_SQL = _segment_flow_sql(["plano_id", "fidelidade_meses"])

STATE_FLOW_SQL = f"""
WITH {q.PARSED_CONTRACTS}, {q.CALENDAR},
enriched AS (
  SELECT p.*, COALESCE(c.uf, 'Não informado') AS uf
  FROM parsed p LEFT JOIN (SELECT customer_id, {q.CUSTOMER_STATE} AS uf FROM dim_clientes) c
    ON p.customer_id = c.customer_id
),
seg AS (SELECT DISTINCT uf FROM enriched),
agg AS (
  SELECT cal.m, seg.uf,
    count(*) FILTER (WHERE p.s IS NOT NULL AND p.s <= cal.m AND (p.e IS NULL OR p.e >= cal.m)) AS base,
    count(*) FILTER (WHERE p.e BETWEEN cal.m AND cal.l) AS canc,
    count(*) FILTER (WHERE p.s BETWEEN cal.m AND cal.l) AS act
  FROM cal CROSS JOIN seg LEFT JOIN enriched p ON p.uf = seg.uf
  GROUP BY cal.m, seg.uf
)
SELECT {q.month('m')} AS mes, uf, {q.FLOW_METRICS} FROM agg ORDER BY mes, uf
"""

TENURE_FLOW_SQL = f"""
WITH {q.PARSED_CONTRACTS}, {q.CALENDAR},
panel AS (
  SELECT cal.m, p.s, p.e,
    CASE WHEN p.s BETWEEN cal.m AND cal.l THEN 0
         WHEN date_diff('day', p.s, cal.m) BETWEEN 0 AND 30 THEN 0
         WHEN date_diff('day', p.s, cal.m) BETWEEN 31 AND 90 THEN 1
         WHEN date_diff('day', p.s, cal.m) BETWEEN 91 AND 180 THEN 2
         WHEN date_diff('day', p.s, cal.m) >= 181 THEN 3 END AS band,
    (p.s IS NOT NULL AND p.s <= cal.m AND (p.e IS NULL OR p.e >= cal.m)) AS active,
    (p.e BETWEEN cal.m AND cal.l) AS cancelled,
    (p.s BETWEEN cal.m AND cal.l) AS started
  FROM cal CROSS JOIN parsed p
),
agg AS (
  SELECT m, band, count(*) FILTER (WHERE active) AS base,
         count(*) FILTER (WHERE active AND cancelled) AS canc,
         count(*) FILTER (WHERE started) AS act
  FROM panel WHERE band IS NOT NULL GROUP BY m, band
)
SELECT {q.month('m')} AS mes,
       ['0-30 dias', '31-90 dias', '91-180 dias', '180+ dias'][band + 1] AS faixa_tempo_de_casa,
       {q.FLOW_METRICS}
FROM agg ORDER BY mes, band
"""

REPORT_HEAD_SQL = f"SELECT * FROM ({MONTHLY_FLOW_SQL}) ORDER BY mes LIMIT 5"

RATE_CHANGE_SQL = f"""
WITH {q.PARSED_CONTRACTS}, {q.CALENDAR},
seg AS (
  SELECT 'plano' AS dimensao, COALESCE(CAST(plano_id AS VARCHAR), 'nao informado') AS segmento, s, e FROM parsed
  UNION ALL SELECT 'uf', COALESCE(c.uf, 'Não informado'), s, e
  FROM parsed p LEFT JOIN (SELECT customer_id, {q.CUSTOMER_STATE} AS uf FROM dim_clientes) c ON p.customer_id = c.customer_id
),
fixo AS (
  SELECT dimensao, segmento, m, count(*) FILTER (WHERE s <= m AND (e IS NULL OR e >= m)) AS b,
         count(*) FILTER (WHERE s <= m AND e BETWEEN m AND l) AS c
  FROM seg CROSS JOIN cal GROUP BY ALL
),
faixas AS (
  SELECT strptime(mes || '-01', '%Y-%m-%d')::DATE AS m, faixa_tempo_de_casa AS segmento, base_ativos_inicio AS b, cancelamentos AS c
  FROM ({TENURE_FLOW_SQL})
),
todos AS (
  FROM fixo UNION ALL
  SELECT 'tempo_de_casa', g.segmento, cal.m, COALESCE(f.b, 0), COALESCE(f.c, 0)
  FROM (SELECT DISTINCT segmento FROM faixas) g CROSS JOIN cal LEFT JOIN faixas f ON f.segmento = g.segmento AND f.m = cal.m
),
soma AS (SELECT dimensao, m, sum(b) AS tb, sum(c) AS tc FROM todos GROUP BY ALL),
par AS (
  SELECT n.m, n.dimensao, n.segmento, a.b / sa.tb AS w0, n.b / sn.tb AS w1, sa.tc / sa.tb AS t0, sn.tc / sn.tb AS t1,
    COALESCE(a.c / NULLIF(a.b, 0), n.c / NULLIF(n.b, 0), 0) AS r0, COALESCE(n.c / NULLIF(n.b, 0), a.c / NULLIF(a.b, 0), 0) AS r1
  FROM todos n JOIN todos a ON a.dimensao = n.dimensao AND a.segmento = n.segmento AND a.m + INTERVAL 1 MONTH = n.m
  JOIN soma sn ON sn.dimensao = n.dimensao AND sn.m = n.m JOIN soma sa ON sa.dimensao = a.dimensao AND sa.m = a.m
  WHERE sn.tb > 0 AND sa.tb > 0
)
SELECT {q.month('m')} AS mes, dimensao, segmento,
  round_even((w0 + w1) / 2 * (r1 - r0) * 1e8, 0) / 1e8 + 0.0 AS efeito_taxa,
  round_even((w1 - w0) * (r0 + r1 - (t0 + t1)) / 2 * 1e8, 0) / 1e8 + 0.0 AS efeito_mistura
FROM par
"""
