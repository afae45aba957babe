"""Forecasting which live contracts are cancelled soon after a cut date.

The model learns from earlier cut dates, one horizon apart, the last of which
saw its outcome before the forecast's own cut. A contract's inputs at a cut are
what was known then: facts of earlier months, tickets and cancellations dated
before it, and the contract's own terms. Status and reason are never used,
because they tell how the story ended.

Facts belong to customers. They are summed per customer and cut before they meet
the contracts, so a customer with many contracts is one row on that side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.dates import month_from_label, month_start
from churnlens.functions.metrics import ratio

HORIZON_DAYS = 90
LEARNED_CUTS = 4  # a year of earlier cut dates
FORECAST_FEATURES = (
    "log_tempo_de_casa",
    "em_fidelidade",
    "preco_plano",
    "preco_ausente",
    "log_contratos_vivos",
    "cancelados_por_contrato",
    "atraso_1m",
    "atraso_3m",
    "nao_pagas_3m",
    "congestao_1m",
    "congestao_3m",
    "variacao_uso",
    "tickets_por_contrato",
    "tickets_rede_por_contrato",
)


def cut_dates(cut: dt.date) -> list[dt.date]:
    """The cut and those to learn from, each one horizon before the next."""
    return [cut - dt.timedelta(days=HORIZON_DAYS * i) for i in range(LEARNED_CUTS + 1)]


def _at_cuts(rows: DataFrame, cuts: Sequence[dt.date]) -> DataFrame:
    return rows.withColumn("corte", F.explode(F.array(*[F.lit(c) for c in cuts])))


def months_before(cuts: Sequence[dt.date]) -> list[str]:
    """The labels of the three months before each cut, whose facts are known at it."""
    numbers = {cut.year * 12 + cut.month - 1 - ago for cut in cuts for ago in (1, 2, 3)}
    return [f"{n // 12:04d}-{n % 12 + 1:02d}" for n in sorted(numbers)]


def _live() -> Column:
    started = F.col("data_inicio") < F.col("corte")
    return started & (F.col("data_cancelamento").isNull() | (F.col("data_cancelamento") >= F.col("corte")))


def customers_at_cuts(contracts: DataFrame, invoices: DataFrame, usage: DataFrame, tickets: DataFrame, cuts: Sequence[dt.date]) -> DataFrame:
    """What was known about each customer at each cut: ``customer_id``, ``corte`` and the features it gives."""
    late = F.coalesce(F.col("dias_atraso") > 0, F.lit(False))
    unpaid = F.coalesce(~F.col("foi_pago"), F.lit(False))
    # Said before the facts are summed, so that Spark drops other months where it reads them.
    recent = F.col("mes").isin(months_before(cuts))
    billed = invoices.where(recent).groupBy("customer_id", "mes").agg(
        F.count(F.lit(1)).alias("faturas"), F.count_if(late | unpaid).alias("atrasadas"), F.count_if(unpaid).alias("nao_pagas")
    )
    used = usage.where(recent).groupBy("customer_id", "mes").agg(
        F.count(F.lit(1)).alias("usos"),
        F.count_if(F.col("congestao_rede") == "alta").alias("congestionados"),
        F.sum("dados_consumidos_gb").cast("double").alias("dados"),
    )
    months = billed.unionByName(used, allowMissingColumns=True)
    ago = F.months_between(month_start("corte"), month_from_label("mes"))
    months = _at_cuts(months, cuts).withColumn("ha_meses", ago).where("ha_meses between 1 and 3")

    asked = tickets.groupBy("customer_id", "data_abertura").agg(
        F.count(F.lit(1)).alias("tickets"), F.count_if(F.col("categoria") == "rede").alias("tickets_rede")
    )
    age = F.datediff("corte", "data_abertura")
    asked = _at_cuts(asked, cuts).where(age.between(1, HORIZON_DAYS)).drop("data_abertura")

    held = _at_cuts(contracts.select("customer_id", "data_inicio", "data_cancelamento"), cuts)
    lost = F.datediff("corte", "data_cancelamento").between(1, 2 * HORIZON_DAYS)
    held = held.groupBy("customer_id", "corte").agg(F.count_if(_live()).alias("vivos"), F.count_if(lost).alias("cancelados"))

    facts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [months, asked, held])
    # Dealt out first: summing where they are would hold most customers of a task in memory and save few rows.
    facts = facts.repartition(int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions")), "customer_id", "corte")

    def total(column: str, months: Sequence[int] = (1, 2, 3)) -> Column:
        return F.sum(F.when(F.col("ha_meses").isin(*months), F.col(column)))

    return facts.groupBy("customer_id", "corte").agg(
        F.log1p(F.sum("vivos")).alias("log_contratos_vivos"),
        ratio(F.sum("cancelados"), F.sum("vivos")).alias("cancelados_por_contrato"),
        ratio(total("atrasadas", [1]), total("faturas", [1])).alias("atraso_1m"),
        ratio(total("atrasadas"), total("faturas")).alias("atraso_3m"),
        ratio(total("nao_pagas"), total("faturas")).alias("nao_pagas_3m"),
        ratio(total("congestionados", [1]), total("usos", [1])).alias("congestao_1m"),
        ratio(total("congestionados"), total("usos")).alias("congestao_3m"),
        F.log1p(ratio(total("dados", [1]), total("usos", [1]))).alias("uso_recente"),
        F.log1p(ratio(total("dados", [2, 3]), total("usos", [2, 3]))).alias("uso_anterior"),
        ratio(F.sum("tickets"), F.sum("vivos")).alias("tickets_por_contrato"),
        ratio(F.sum("tickets_rede"), F.sum("vivos")).alias("tickets_rede_por_contrato"),
    ).withColumn("variacao_uso", F.col("uso_recente") - F.col("uso_anterior"))


def forecast_inputs(contracts: DataFrame, plans: DataFrame, customers: DataFrame, cuts: Sequence[dt.date]) -> DataFrame:
    """Every contract live at a cut, with ``cancelou_90d`` and its features; unknown values count as 0.

    ``customers`` comes from ``customers_at_cuts``.
    """
    live = _at_cuts(contracts, cuts).where(_live()).join(plans.select("plano_id", "preco_mensal"), "plano_id", "left")
    days = F.datediff("corte", "data_inicio")
    own = live.select(
        "contrato_id",
        "customer_id",
        "corte",
        F.coalesce(F.datediff("data_cancelamento", "corte") < HORIZON_DAYS, F.lit(False)).alias("cancelou_90d"),
        F.log1p(days).alias("log_tempo_de_casa"),
        (F.add_months("data_inicio", F.coalesce("fidelidade_meses", F.lit(0))) > F.col("corte")).alias("em_fidelidade"),
        F.col("preco_mensal").alias("preco_plano"),
        F.col("preco_mensal").isNull().alias("preco_ausente"),
    )
    known = own.join(customers, ["customer_id", "corte"], "left")
    return known.select(
        "contrato_id", "corte", "cancelou_90d", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FORECAST_FEATURES]
    )


def forecast(inputs: DataFrame, cut: dt.date) -> tuple[PipelineModel | None, DataFrame]:
    """Learn from the earlier cuts of ``inputs`` and give each contract live at ``cut`` its probability.

    The fit has one optimum and uses no random numbers, so it hardly depends on how
    rows are spread: probabilities agree to six decimals. Without any earlier
    contract there is no model, and every probability is 0.
    """
    earlier, asked = inputs.where(F.col("corte") < F.lit(cut)), inputs.where(F.col("corte") == F.lit(cut))
    columns = ["contrato_id", "corte", "cancelou_90d"]
    if earlier.isEmpty():
        return None, asked.select(*columns, F.lit(0.0).alias("probabilidade"))
    stages = [
        VectorAssembler(inputCols=list(FORECAST_FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(labelCol="label", maxIter=200, regParam=0.001, tol=1e-8),
    ]
    model = Pipeline(stages=stages).fit(earlier.withColumn("label", F.col("cancelou_90d").cast("double")))
    return model, model.transform(asked).select(*columns, vector_to_array("probability")[1].alias("probabilidade"))
