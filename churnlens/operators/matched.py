"""Churned against active contracts that are alike in plan, tenure and state.

Odds ratios are pooled over groups of like contracts (Mantel-Haenszel), so that
a driver doesn't look harmful only because the contracts it meets differ from
the rest. Contracts of a customer with the same reference date, plan, tenure band
and label see the same facts and are joined to them as one row with their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.bands import tenure_band
from churnlens.functions.metrics import ratio
from churnlens.operators.contracts import CHURNED
from churnlens.operators.drivers import invoices_before, months_before, tickets_in_windows

MATCHED_DRIVERS = ("rede", "atendimento", "cobranca")
LIKENESS = ("plano_id", "faixa", "uf")
NORMAL_95 = 1.96  # standard errors on either side of a 95% interval


def agreed_states(customers: DataFrame) -> DataFrame:
    """One row per customer with the state that all its rows share, else null."""
    shared = (F.min("uf") == F.max("uf")) & (F.count("uf") == F.count(F.lit(1)))
    return customers.groupBy("customer_id").agg(F.when(shared, F.min("uf")).alias("uf"))


def exposed_contracts(base: DataFrame, customers: DataFrame, payments: DataFrame, tickets: DataFrame, usage: DataFrame) -> DataFrame:
    """Number of contracts per plan, tenure band, state, label and exposure to each driver before the reference date."""
    seen = ("customer_id", "data_referencia", "mes_referencia")
    alike = base.groupBy(*seen, "plano_id", tenure_band("tempo_de_casa_dias").alias("faixa"), "status_churn").agg(
        F.count(F.lit(1)).alias("contratos")
    )
    congested = usage.where("congestao_rede = 'alta'").select("customer_id", "mes").distinct()
    exposed = {
        "rede": months_before(base).join(congested, ["customer_id", "mes"]).select("customer_id", "mes_referencia").distinct(),
        "atendimento": tickets_in_windows(base, tickets).select("customer_id", "data_referencia").distinct(),
        "cobranca": invoices_before(base, payments).where("faturas_problema > 0").select("customer_id", "mes_referencia"),
    }
    told = alike.join(agreed_states(customers), "customer_id", "left")
    for driver, found in exposed.items():
        told = told.join(found.withColumn(driver, F.lit(True)), found.columns, "left")
    flags = [F.coalesce(d, F.lit(False)).alias(d) for d in MATCHED_DRIVERS]
    return told.groupBy(*LIKENESS, "status_churn", *flags).agg(F.sum("contratos").alias("contratos"))


def matched_odds(exposed: DataFrame) -> DataFrame:
    """Crude and pooled odds ratio of each driver, with the pooled one's 95% limits.

    The limits use the variance of Robins, Breslow and Greenland. A ratio without
    a denominator is null.
    """
    per_driver = F.array(*[F.struct(F.lit(d).alias("driver"), F.col(d).alias("exposto")) for d in MATCHED_DRIVERS])
    churned = F.col("status_churn") == CHURNED

    def contracts(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("contratos"))), F.lit(0)).cast("double")

    groups = exposed.select(*LIKENESS, "status_churn", "contratos", F.inline(per_driver)).groupBy("driver", *LIKENESS).agg(
        contracts(F.col("exposto") & churned).alias("a"),
        contracts(F.col("exposto") & ~churned).alias("b"),
        contracts(~F.col("exposto") & churned).alias("c"),
        contracts(~F.col("exposto") & ~churned).alias("d"),
        F.sum("contratos").alias("n"),
    )
    r, s = F.expr("a * d / n"), F.expr("b * c / n")
    p, q = F.expr("(a + d) / n"), F.expr("(b + c) / n")
    sums = groups.groupBy("driver").agg(
        F.sum(F.when(r + s > 0, F.col("n"))).alias("comparaveis"),
        *[F.sum(x).alias(x) for x in "abcd"],
        F.sum(r).alias("r"), F.sum(s).alias("s"), F.sum(p * r).alias("pr"), F.sum(p * s + q * r).alias("psqr"), F.sum(q * s).alias("qs"),
    )
    both = (F.col("r") > 0) & (F.col("s") > 0)
    error = F.sqrt(F.expr("pr / (2 * r * r) + psqr / (2 * r * s) + qs / (2 * s * s)"))
    limit = lambda side: F.when(both, F.exp(F.log(F.expr("r / s")) + side * NORMAL_95 * error))
    every_driver = exposed.sparkSession.createDataFrame([(d,) for d in MATCHED_DRIVERS], "driver string")
    return every_driver.join(sums, "driver", "left").select(
        "driver",
        F.coalesce("comparaveis", F.lit(0)).cast("bigint").alias("comparaveis"),
        ratio(F.col("a") * F.col("d"), F.col("b") * F.col("c")).alias("razao_bruta"),
        ratio("r", "s").alias("razao_ajustada"),
        limit(-1).alias("ic_inferior"),
        limit(1).alias("ic_superior"),
    )
