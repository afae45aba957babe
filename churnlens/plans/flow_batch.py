"""All four flow reports together: as a batch from CSV to CSV, and searched for lasting changes."""

from __future__ import annotations

import os
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.change_points import SHORTEST, churn_periods
from churnlens.operators.contracts import parse_contract_dates
from churnlens.operators.flow import monthly_flow, segment_flow
from churnlens.operators.labels import state_flow
from churnlens.operators.tenure import tenure_flow
from churnlens.plans.flow_reports import parsed_contracts
from churnlens.session import shared_path
from churnlens.sources.csv_io import csv_scan, write_locale_csv
from churnlens.sources.tables import RAW_SCHEMAS, Tables


def _reports(contracts: DataFrame, customers: DataFrame, today=None, one_unknown: bool = False) -> dict[str, tuple[DataFrame, Column]]:
    """The four flow reports by name, each with the column that names its segments."""
    return {
        "mensal": (monthly_flow(contracts, today), F.lit("total")),
        "plano": (segment_flow(contracts, ["plano_id"], today), F.col("plano_id").cast("string")),
        "uf": (state_flow(contracts, customers, today, one_unknown), F.col("uf")),
        "tempo_de_casa": (tenure_flow(contracts, today=today), F.col("faixa_tempo_de_casa")),
    }


def _as_one_table(reports: dict[str, tuple[DataFrame, Column]]) -> DataFrame:
    measures = reports["mensal"][0].columns[1:]
    return reduce(
        DataFrame.unionByName,
        [report.select(F.lit(name).alias("relatorio"), "mes", of.alias("segmento"), *measures) for name, (report, of) in reports.items()],
    )


def flow_reports_from_csv(
    spark: SparkSession, contracts_path: str, customers_path: str, out_dir: str | None = None, today=None, one_unknown: bool = False
) -> DataFrame:
    """Export the monthly, plan, state and tenure reports, each to its own folder, and return them as one table.

    ``today`` ends the calendar when nothing was cancelled; ``one_unknown`` gives
    null, blank and unmatched states one label. Without ``out_dir`` every run exports to a folder of
    its own under the session's shared folder.
    """
    out_dir = out_dir or shared_path(spark, "exports", "flow", uuid4().hex)
    contracts = parse_contract_dates(csv_scan(spark, contracts_path, RAW_SCHEMAS["fato_contratos"]))
    customers = csv_scan(spark, customers_path, RAW_SCHEMAS["dim_clientes"])
    reports = _reports(contracts, customers, today, one_unknown)
    for name, (report, _) in reports.items():
        write_locale_csv(report, os.path.join(out_dir, name))
    return _as_one_table(reports)


def churn_change_points(spark: SparkSession, data_dir: str, shortest: int = SHORTEST) -> DataFrame:
    """Periods of steady churn, overall and per plan, state and tenure band; each but the first begins with a lasting change."""
    contracts = parsed_contracts(spark, data_dir, ["customer_id", "plano_id"])
    return churn_periods(_as_one_table(_reports(contracts, Tables(spark, data_dir).customers)), shortest)
