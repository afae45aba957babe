"""Customer state enrichment and the labelled contract base.

Each contract row is matched to every customer row with the same id, so a
customer listed k times yields k rows; contracts with no customer row get the
unmatched label. The labelled base adds the churn label, a reference date
(cancellation date when churned, the last observed date of the data when
active), tenure in days and in whole 30-day months, and the 90-day look-back
window ending at the reference date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.text import UNKNOWN_STATE, state_label
from churnlens.operators.contracts import ACTIVE, CHURNED, churn_label, last_observed_date
from churnlens.operators.flow import aggregate_flow_events, flow_report_from_events

LOOKBACK_DAYS = 90

BASE_COLUMNS = (
    "contrato_id",
    "customer_id",
    "plano_id",
    "uf",
    "data_inicio",
    "data_cancelamento",
    "status_churn",
    "data_referencia",
    "tempo_de_casa_dias",
    "tempo_de_casa_meses",
    "inicio_janela_90d",
    "fim_janela_90d",
)


class ChurnGateError(ValueError):
    """The labelled base has rows that cannot be labelled or dated."""

    def __init__(self, gate: str, count: int):
        super().__init__(f"{gate}: {count} row(s)")
        self.gate = gate
        self.count = count


def customer_states(customers: DataFrame) -> DataFrame:
    """customer_id and the flow reports' state label, one row per customer row."""
    return customers.select("customer_id", state_label("estado").alias("uf"))


def attach_state(contracts: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join on customer_id; unmatched contracts get 'Não informado'."""
    joined = contracts.join(customer_states(customers), on="customer_id", how="left")
    return joined.withColumn("uf", F.coalesce(F.col("uf"), F.lit(UNKNOWN_STATE)))


def state_flow(parsed_contracts: DataFrame, customers: DataFrame, today=None, one_unknown: bool = False) -> DataFrame:
    """Flow metrics per month and holder state.

    Events are first summed per customer and month, so the join to customers
    moves one row per customer-month, however many contracts a customer holds,
    and a hot corporate account costs no more than any other customer.
    With ``one_unknown``, null, blank and unmatched states share one label.
    """
    per_customer = aggregate_flow_events(parsed_contracts, ["customer_id"])
    with_state = attach_state(per_customer, customers)
    if one_unknown:
        known = F.nullif(F.nullif(F.upper("uf"), F.lit("")), F.lit(UNKNOWN_STATE.upper()))
        with_state = with_state.withColumn("uf", F.coalesce(known, F.lit(UNKNOWN_STATE.upper())))
    events = with_state.groupBy("uf", "mes").agg(
        F.sum("d_base").alias("d_base"), F.sum("d_canc").alias("d_canc"), F.sum("d_ativ").alias("d_ativ")
    )
    return flow_report_from_events(events, ["uf"], today=today)


def labelled_contracts(parsed_contracts: DataFrame, lookback_days: int = LOOKBACK_DAYS, today=None) -> DataFrame:
    """Adds status_churn, data_referencia, tenure and the look-back window to parsed rows."""
    as_of = last_observed_date(parsed_contracts, today).select("as_of").scalar()
    label = churn_label("data_inicio", "data_cancelamento", "status")
    labelled = parsed_contracts.withColumn("status_churn", label)
    ref = F.when(F.col("status_churn") == CHURNED, F.col("data_cancelamento")).when(
        F.col("status_churn") == ACTIVE, as_of
    )
    days = F.datediff(F.col("data_referencia"), F.col("data_inicio")).cast("bigint")
    return labelled.withColumn("data_referencia", ref).withColumns(
        {
            "tempo_de_casa_dias": days,
            # floor, not truncation: -5 days is month -1
            "tempo_de_casa_meses": F.floor(days / F.lit(30)).cast("bigint"),
            "inicio_janela_90d": F.date_sub(F.col("data_referencia"), lookback_days),
            "fim_janela_90d": F.col("data_referencia"),
        }
    )


def label_gate_counts(labelled: DataFrame) -> DataFrame:
    """One row: rows with no label, and churned rows with no cancellation date."""
    return labelled.agg(
        F.count_if(F.col("status_churn").isNull()).alias("sem_rotulo"),
        F.count_if((F.col("status_churn") == CHURNED) & F.col("data_cancelamento").isNull()).alias(
            "churn_sem_data"
        ),
    )


def check_label_gates(labelled: DataFrame) -> None:
    """Raise ChurnGateError when any row is unlabelled, then when any churned row has no date.

    One aggregate action; a single row reaches the Spark driver.
    """
    row = label_gate_counts(labelled).first()
    if row["sem_rotulo"]:
        raise ChurnGateError("contracts without a churn label", int(row["sem_rotulo"]))
    if row["churn_sem_data"]:
        raise ChurnGateError("churned contracts without a cancellation date", int(row["churn_sem_data"]))


def contract_churn_base(parsed_contracts: DataFrame, customers: DataFrame, lookback_days: int = LOOKBACK_DAYS,
                        today=None) -> DataFrame:
    """One labelled row per contract row and matching customer row (no gate applied)."""
    labelled = labelled_contracts(parsed_contracts, lookback_days, today)
    return attach_state(labelled, customers).select(*BASE_COLUMNS)
