"""Conformed loads of the raw tables, and shared readers for the other reports.

Each ``*_conform_load`` returns the clean table; ``write_*`` variants write it
(partitioned by month for the two monthly facts, replacing only the months the
load covers) and write unreadable rows to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.conform import (
    clean_plan_catalog,
    conform_customers,
    conform_payments,
    conform_tickets,
    conform_usage,
)
from churnlens.operators.merge import apply_customer_delivery, current_contracts, merge_customer_dimension, merge_raw_contracts, typed_current
from churnlens.plans import sql_text as q
from churnlens.sources.sinks import overwrite_partitions, publish, publish_next, published, published_version, write_table
from churnlens.sources.tables import Tables


def payments_conform_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per invoice with a readable month, the month normalised to yyyy-MM."""
    return conform_payments(Tables(spark, data_dir).payments)[0]


def usage_conform_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per usage row id with a readable month and a normalised congestion level."""
    return conform_usage(Tables(spark, data_dir).usage)[0]


def tickets_conform_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ticket with normalised category, status, SLA flag and days to close."""
    return conform_tickets(Tables(spark, data_dir).tickets)


def customers_conform_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers without exact copies; state, gender and age normalised; repeated ids flagged."""
    return conform_customers(Tables(spark, data_dir).customers)


def plan_catalog_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plan catalogue with typed prices, stripped names and unlimited minutes flagged."""
    return clean_plan_catalog(Tables(spark, data_dir).plans)


def contracts_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current-state row per contract id."""
    return current_contracts(Tables(spark, data_dir).contracts)


def upsert_current_contracts(spark: SparkSession, data_dir: str, table_dir: str) -> DataFrame:
    """Merge the contracts of ``data_dir`` into the table stored at ``table_dir`` and return its current state.

    The stored table keeps the raw rows, so batches may come in any order or
    again. Each merge is published as a version of its own: a stop leaves the
    old one in place.
    """
    merged = merge_raw_contracts(Tables(spark, data_dir).contracts, published(spark, table_dir))
    return typed_current(publish_next(merged, table_dir))


def write_payments(spark: SparkSession, data_dir: str, table_dir: str, quarantine_dir: str) -> None:
    good, bad = conform_payments(Tables(spark, data_dir).payments)
    overwrite_partitions(good, table_dir, ["mes"])
    write_table(bad, quarantine_dir)


def write_usage(spark: SparkSession, data_dir: str, table_dir: str, quarantine_dir: str) -> None:
    good, bad = conform_usage(Tables(spark, data_dir).usage)
    overwrite_partitions(good, table_dir, ["mes"])
    write_table(bad, quarantine_dir)


def write_tickets(spark: SparkSession, data_dir: str, table_dir: str) -> None:
    write_table(tickets_conform_load(spark, data_dir), table_dir)


def write_customers(spark: SparkSession, data_dir: str, table_dir: str) -> None:
    write_table(customers_conform_load(spark, data_dir), table_dir)


def write_plan_catalog(spark: SparkSession, data_dir: str, table_dir: str) -> None:
    write_table(plan_catalog_clean(spark, data_dir), table_dir)


PAYMENTS_CONFORM_SQL = f"""
SELECT pagamento_id, any_value(customer_id) AS customer_id, any_value({q.billing_month('ano_mes')}) AS mes,
       any_value(valor_fatura) AS valor_fatura, any_value(valor_pago) AS valor_pago,
       any_value(dias_atraso) AS dias_atraso, any_value(foi_pago) AS foi_pago
FROM fato_pagamentos WHERE {q.billing_month('ano_mes')} IS NOT NULL GROUP BY pagamento_id
"""

USAGE_CONFORM_SQL = f"""
SELECT DISTINCT uso_mensal_id, customer_id, {q.billing_month('ano_mes')} AS mes, dados_consumidos_gb,
       minutos_utilizados, sms_enviados, roaming_minutos,
       CASE WHEN {q.label('congestao_rede')} IN ('baixa', 'media', 'alta') THEN {q.label('congestao_rede')} END
         AS congestao_rede
FROM fato_uso_mensal WHERE {q.billing_month('ano_mes')} IS NOT NULL
"""

TICKETS_CONFORM_SQL = f"""
SELECT DISTINCT ticket_id, customer_id, data_abertura, data_fechamento,
       {q.label('categoria')} AS categoria, {q.label('status')} AS status,
       CASE WHEN lower({q.strip('sla_atingido')}) = 'sim' THEN true
            WHEN lower({q.strip('sla_atingido')}) IN ('nao', 'não') THEN false END AS sla_atingido,
       CASE WHEN data_fechamento >= data_abertura THEN CAST(date_diff('day', data_abertura, data_fechamento) AS INT) END
         AS dias_para_fechar,
       COALESCE(data_fechamento < data_abertura, false) AS fechado_antes_de_abrir
FROM fato_tickets
"""

_UF_CODES = "', '".join(
    "AC AL AP AM BA CE DF ES GO MA MT MS MG PA PB PR PE PI RJ RN RS RO RR SC SP SE TO".split()
)

CUSTOMERS_CONFORM_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM dim_clientes),
r AS (SELECT customer_id, count(*) > 1 AS id_repetido FROM d GROUP BY customer_id)
SELECT d.customer_id, nome, CASE WHEN idade BETWEEN 0 AND 120 THEN idade END AS idade,
  CASE WHEN lower({q.strip('genero')}) IN ('f', 'feminino') THEN 'F'
       WHEN lower({q.strip('genero')}) IN ('m', 'masculino') THEN 'M'
       WHEN lower({q.strip('genero')}) IN ('o', 'outro') THEN 'O' END AS genero,
  cidade,
  CASE WHEN upper({q.strip('estado')}) IN ('{_UF_CODES}') THEN upper({q.strip('estado')}) END AS uf,
  tipo_residencia, renda_estimada, r.id_repetido
FROM d JOIN r ON d.customer_id = r.customer_id
"""

PLAN_CATALOG_SQL = f"""
SELECT plano_id, {q.strip('nome_plano')} AS nome_plano, franquia_dados_gb,
  CASE WHEN minutos_inclusos <> -1 THEN minutos_inclusos END AS minutos_inclusos,
  COALESCE(minutos_inclusos = -1, false) AS minutos_ilimitados,
  TRY_CAST(replace(replace({q.strip('preco_mensal')}, '.', ''), ',', '.') AS DOUBLE) AS preco_mensal
FROM dim_planos
"""

CURRENT_CONTRACTS_SQL = f"""
WITH {q.CURRENT_CONTRACTS}
SELECT contrato_id, customer_id, plano_id, s AS data_inicio, e AS data_cancelamento, fidelidade_meses,
       lower({q.strip('status')}) AS status, motivo_cancelamento
FROM parsed
"""


def conformed_facts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(invoices, tickets, usage) as conformed, for reports that combine them."""
    return (
        payments_conform_load(spark, data_dir),
        tickets_conform_load(spark, data_dir),
        usage_conform_load(spark, data_dir),
    )


def month_of(col: str) -> F.Column:
    return F.date_format(F.col(col), "yyyy-MM")


def customer_dim_merge(spark: SparkSession, data_dir: str, existing_dir: str | None = None, load_date=None) -> DataFrame:
    """Merge the customer table into a type-2 customer dimension.

    With ``existing_dir`` the stored dimension is the starting point; the load
    date defaults to the last observed contract date of the data.
    """
    from churnlens.operators.contracts import last_observed_date, parse_contract_dates

    tables = Tables(spark, data_dir)
    if load_date is None:
        load_date = last_observed_date(parse_contract_dates(tables.contracts)).first()["as_of"]
    existing = spark.read.parquet(existing_dir) if existing_dir else None
    return merge_customer_dimension(existing, tables.customers, load_date)


def store_customer_dimension(spark: SparkSession, data_dir: str, table_dir: str, load_date) -> DataFrame:
    """Merge the customers of ``data_dir`` into the dimension stored at ``table_dir`` and return it.

    The new state is published as a version of its own, so a stop leaves the old
    one in place, and loading the same customers again changes nothing.
    """
    merged = merge_customer_dimension(published(spark, table_dir), Tables(spark, data_dir).customers, load_date)
    return publish_next(merged, table_dir)


def store_customer_delivery(delivered: DataFrame, table_dir: str, number: int) -> DataFrame:
    """Add delivery ``number`` to the customer history stored at ``table_dir`` and return it.

    The table's version is the number of its last delivery. A delivery that is
    already in it is skipped, and one that was stopped half-way is loaded again
    from the version before, so no customer version is lost or repeated.
    """
    spark = delivered.sparkSession
    if published_version(spark, table_dir) < number:
        publish(apply_customer_delivery(published(spark, table_dir), delivered, number), table_dir, number)
    return published(spark, table_dir)
