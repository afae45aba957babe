"""Typed contract rows and their churn label.

Dates are parsed leniently; the raw status is kept because only the labelled
base uses it (the flow reports ignore status).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.dates import parse_date_lenient
from churnlens.functions.text import normalize_status, strip_ws

CHURNED = "cancelou"
ACTIVE = "ativo"

QUARANTINE_RULES = (
    "data_inicio_invalida",
    "data_cancelamento_invalida",
    "datas_invertidas",
    "plano_desconhecido",
    "cliente_desconhecido",
    "status_invalido",
)


def parse_contract_dates(contracts: DataFrame) -> DataFrame:
    """Replace the two date texts by dates; unparsable text becomes null."""
    return contracts.withColumns(
        {
            "data_inicio": parse_date_lenient("data_inicio"),
            "data_cancelamento": parse_date_lenient("data_cancelamento"),
        }
    )


def churn_label(start: Column | str, end: Column | str, status: Column | str) -> Column:
    """'cancelou' when a cancellation date parsed or the status says so, else
    'ativo' when the start parsed, else null. A null status is not 'cancelado'."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    cancelled_status = F.coalesce(normalize_status(status) == F.lit("cancelado"), F.lit(False))
    return F.when(end.isNotNull() | cancelled_status, F.lit(CHURNED)).when(start.isNotNull(), F.lit(ACTIVE))


def last_observed_date(parsed: DataFrame, today=None) -> DataFrame:
    """One row: the latest parsed start or cancellation over all rows (``today`` if none).

    ``greatest`` skips nulls, so a single scan replaces a union of both columns.
    """
    latest = F.max(F.greatest("data_inicio", "data_cancelamento"))
    if today is not None:
        latest = F.coalesce(latest, F.lit(today).cast("date"))
    return parsed.agg(latest.alias("as_of"))


def validate_contracts(contracts: DataFrame, plans: DataFrame, customers: DataFrame) -> DataFrame:
    """Raw contract rows with ``motivo_rejeicao``, the first of ``QUARANTINE_RULES`` they break; null if none."""
    plan_ids = plans.select("plano_id").distinct().withColumn("_plano_ok", F.lit(True))
    customer_ids = customers.select("customer_id").distinct().withColumn("_cliente_ok", F.lit(True))
    s = parse_date_lenient("data_inicio")
    e = parse_date_lenient("data_cancelamento")
    e_text = strip_ws("data_cancelamento")
    status = normalize_status("status")
    checked = contracts.join(plan_ids, on="plano_id", how="left").join(customer_ids, on="customer_id", how="left")
    reason = (
        F.when(s.isNull(), F.lit(QUARANTINE_RULES[0]))
        .when(e_text.isNotNull() & (e_text != "") & e.isNull(), F.lit(QUARANTINE_RULES[1]))
        .when(e < s, F.lit(QUARANTINE_RULES[2]))
        .when(F.col("plano_id").isNull() | F.col("_plano_ok").isNull(), F.lit(QUARANTINE_RULES[3]))
        .when(F.col("_cliente_ok").isNull(), F.lit(QUARANTINE_RULES[4]))
        .when(status.isNull() | ~status.isin("ativo", "cancelado", "suspenso"), F.lit(QUARANTINE_RULES[5]))
    )
    return checked.withColumn("motivo_rejeicao", reason).select(*contracts.columns, "motivo_rejeicao")
