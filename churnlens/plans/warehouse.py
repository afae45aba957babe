"""The whole warehouse in one run: clean tables, quarantine, flow report and a balance of every raw row.

All tables of a run form one release, in a folder of its own that readers are
told of after the last write. Until then, and if the run stops half-way, they
keep reading the previous release; the next run writes over what the stopped one
left. Only one run at a time may write to a warehouse.

Each raw table is listed once at the start, so files that land during a run
belong to the next release as a whole, and the balance always adds up.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.conform import clean_plan_catalog, conform_customers, conform_payments, conform_tickets, conform_usage
from churnlens.operators.contracts import validate_contracts
from churnlens.operators.flow import monthly_flow
from churnlens.operators.merge import current_contracts
from churnlens.plans import sql_text as q
from churnlens.plans.conformed import PAYMENTS_CONFORM_SQL, TICKETS_CONFORM_SQL, USAGE_CONFORM_SQL
from churnlens.plans.quality_reports import CHECKED_CONTRACTS
from churnlens.session import shared_path
from churnlens.sources.sinks import announce, published_version, read_if_written, version_folder, write_table
from churnlens.sources.tables import TABLE_NAMES, read_raw

MONTHLY = ("fato_pagamentos", "fato_uso_mensal")
BALANCE, MONTHLY_FLOW, QUARANTINE = "balanco", "churn_mensal", "quarentena"


def clean_tables(raw: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The six clean tables, and the rejected raw rows of those that reject any, with ``motivo_rejeicao``."""
    contracts = validate_contracts(raw["fato_contratos"], raw["dim_planos"], raw["dim_clientes"])
    invoices, unreadable_invoices = conform_payments(raw["fato_pagamentos"])
    usage, unreadable_usage = conform_usage(raw["fato_uso_mensal"])
    reason = F.lit("mes_invalido").alias("motivo_rejeicao")
    clean = {
        "dim_planos": clean_plan_catalog(raw["dim_planos"]),
        "dim_clientes": conform_customers(raw["dim_clientes"]),
        "fato_contratos": current_contracts(contracts.where("motivo_rejeicao is null")),
        "fato_pagamentos": invoices,
        "fato_uso_mensal": usage,
        "fato_tickets": conform_tickets(raw["fato_tickets"]),
    }
    rejected = {
        "fato_contratos": contracts.where("motivo_rejeicao is not null"),
        "fato_pagamentos": unreadable_invoices.select("*", reason),
        "fato_uso_mensal": unreadable_usage.select("*", reason),
    }
    return clean, rejected


def _count(df: DataFrame) -> Column:
    return df.agg(F.count(F.lit(1))).scalar()


def _orphans(facts: DataFrame, customers: DataFrame) -> Column:
    """How many facts belong to no customer; counted per customer first, so a hot one is a single row."""
    per_customer = facts.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    orphans = per_customer.join(customers.select("customer_id"), "customer_id", "left_anti")
    return orphans.agg(F.coalesce(F.sum("n"), F.lit(0))).scalar()


def row_balance(raw: dict[str, DataFrame], clean: dict[str, DataFrame], rejected: dict[str, DataFrame]) -> DataFrame:
    """What became of each raw table's rows: rejected, merged with another as a copy or older state, or published."""
    lines = []
    for name, rows in raw.items():
        numbers = {
            "linhas_quarentena": _count(rejected[name]) if name in rejected else F.lit(0),
            "linhas_publicadas": _count(clean[name]),
            "linhas_orfas": _orphans(clean[name], clean["dim_clientes"]) if name.startswith("fato_") else F.lit(0),
        }
        one = rows.agg(F.count(F.lit(1)).alias("linhas_lidas"))
        lines.append(one.select(F.lit(name).alias("tabela"), "linhas_lidas", *[n.cast("bigint").alias(c) for c, n in numbers.items()]))
    repeated = F.col("linhas_lidas") - F.col("linhas_quarentena") - F.col("linhas_publicadas")
    return reduce(DataFrame.unionByName, lines).select(
        "tabela", "linhas_lidas", "linhas_quarentena", repeated.alias("linhas_repetidas"), "linhas_publicadas", "linhas_orfas"
    )


def _write(df: DataFrame, name: str, folder: str) -> DataFrame:
    """Write ``df`` as the table ``name`` of a release and return it as stored. Monthly facts get a folder a month."""
    path = os.path.join(folder, name)
    if name in MONTHLY:
        write_table(df.hint("rebalance", "mes"), path, ["mes"])
        if read_if_written(df.sparkSession, path) is None:
            write_table(df.limit(0), path)  # without rows there is no month folder that tells the columns
    else:
        write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def refresh_warehouse(spark: SparkSession, data_dir: str, warehouse_dir: str) -> DataFrame:
    """Build the next release of ``warehouse_dir`` from the raw tables of ``data_dir`` and return its balance."""
    raw = {name: read_raw(spark, data_dir, name) for name in TABLE_NAMES}
    version = published_version(spark, warehouse_dir) + 1
    folder = version_folder(warehouse_dir, version)
    clean, rejected = clean_tables(raw)
    clean = {name: _write(df, name, folder) for name, df in clean.items()}
    rejected = {name: _write(df, os.path.join(QUARANTINE, name), folder) for name, df in rejected.items()}
    _write(monthly_flow(clean["fato_contratos"]), MONTHLY_FLOW, folder)
    balance = _write(row_balance(raw, clean, rejected), BALANCE, folder)
    announce(spark, warehouse_dir, version)
    return balance


def release_table(spark: SparkSession, warehouse_dir: str, name: str) -> DataFrame | None:
    """A table of the newest complete release, such as ``fato_contratos`` or ``quarentena/fato_contratos``; None before the first."""
    version = published_version(spark, warehouse_dir)
    return None if version < 0 else spark.read.parquet(os.path.join(version_folder(warehouse_dir, version), name))


def churn_warehouse_refresh(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Publish the warehouse built from the raw tables and return what became of every raw row."""
    return refresh_warehouse(spark, data_dir, warehouse_dir or shared_path(spark, "warehouse"))


def _balance_line(table: str, rejected: str, published: str, orphans: str) -> str:
    return f"""SELECT '{table}' AS tabela, (SELECT count(*) FROM {table}) AS lidas, ({rejected}) AS quarentena,
  ({published}) AS publicadas, ({orphans}) AS orfas"""


def _unreadable(table: str) -> str:
    return f"SELECT count(*) FROM {table} WHERE {q.billing_month('ano_mes')} IS NULL"


def _without_customer(table: str) -> str:
    return f"SELECT count(*) FROM {table} WHERE customer_id NOT IN (SELECT customer_id FROM dim_clientes)"


WAREHOUSE_BALANCE_SQL = f"""
WITH {CHECKED_CONTRACTS},
contratos AS (SELECT DISTINCT contrato_id FROM r WHERE motivo_rejeicao IS NULL),
faturas AS ({PAYMENTS_CONFORM_SQL}),
usos AS ({USAGE_CONFORM_SQL}),
tickets AS ({TICKETS_CONFORM_SQL}),
linhas AS (
""" + "\nUNION ALL\n".join((
    _balance_line("dim_planos", "0", "SELECT count(*) FROM dim_planos", "0"),
    _balance_line("dim_clientes", "0", "SELECT count(*) FROM (SELECT DISTINCT * FROM dim_clientes)", "0"),
    _balance_line("fato_contratos", "SELECT count(*) FROM r WHERE motivo_rejeicao IS NOT NULL", "SELECT count(*) FROM contratos", "0"),
    _balance_line("fato_pagamentos", _unreadable("fato_pagamentos"), "SELECT count(*) FROM faturas", _without_customer("faturas")),
    _balance_line("fato_uso_mensal", _unreadable("fato_uso_mensal"), "SELECT count(*) FROM usos", _without_customer("usos")),
    _balance_line("fato_tickets", "0", "SELECT count(*) FROM tickets", _without_customer("tickets")),
)) + """
)
SELECT tabela, lidas AS linhas_lidas, quarentena AS linhas_quarentena, lidas - quarentena - publicadas AS linhas_repetidas,
       publicadas AS linhas_publicadas, orfas AS linhas_orfas
FROM linhas
"""
