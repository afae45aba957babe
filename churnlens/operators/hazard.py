"""Monthly odds of cancelling, with each driver's effect told apart from the others.

Contract-months at risk are counted per combination of warning signals, tenure
band and plan. These counts hold all that a logistic regression on 0/1 terms
needs, so the fit never sees a contract: it reads at most 32 rows per plan.

Contract-months are not built either. A customer's contracts that share plan and
band become a few intervals with a constant number at risk, however many there
are, and only the months after a warning are looked up in them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.bands import TENURE_BANDS, band_label_of
from churnlens.functions.dates import month_start, month_start_on_or_after, next_month
from churnlens.operators.conform import NOT_REPORTED
from churnlens.operators.warning_signals import SIGNALS, contract_spells, recent_signals

INTERCEPT = "base"
HAZARD_COLUMNS = "termo string, contratos_mes bigint, cancelamentos bigint, razao_chances double"


def _events_in_bands() -> Column:
    """Changes of the number at risk as a contract enters and leaves each tenure band, and its loss."""

    def event(band: int, month: Column, at_risk: int, lost: int) -> Column:
        counts = F.lit(at_risk).alias("entram"), F.lit(lost).alias("perdidos")
        return F.struct(F.lit(band).alias("faixa"), month.alias("mes"), *counts)

    events = []
    for band in TENURE_BANDS:
        first = F.greatest("de", month_start_on_or_after(F.date_add("data_inicio", band.lo)))
        last = F.col("ate") if band.hi is None else F.least("ate", month_start(F.date_add("data_inicio", band.hi)))
        held = last.isNull() | (first <= last)
        events += [
            event(band.ordinal, F.when(held, first), 1, 0),
            event(band.ordinal, F.when(held & (last == F.col("ate")), last), 0, 1),
            event(band.ordinal, F.when(held, next_month(last)), -1, 0),
        ]
    return F.filter(F.array(*events), lambda e: e["mes"].isNotNull())


def months_at_risk(contracts: DataFrame, first_month: Column, last_month: Column) -> DataFrame:
    """Intervals ``de`` to before ``ate`` in which a customer has ``base`` contracts at risk in a plan and tenure band.

    An interval with losses (``perdidos``) is one month long.
    """
    group = ("customer_id", "plano_id", "faixa")
    events = contract_spells(contracts, "plano_id", "data_inicio").select("customer_id", "plano_id", F.inline(_events_in_bands()))
    changes = events.groupBy(*group, "mes").agg(F.sum("entram").alias("entram"), F.sum("perdidos").alias("perdidos"))
    by_month = Window.partitionBy(*group).orderBy("mes")
    after_last = next_month(last_month)
    return changes.select(
        *group,
        F.greatest("mes", first_month).alias("de"),
        F.least(F.lead("mes").over(by_month), after_last).alias("ate"),
        F.sum("entram").over(by_month).alias("base"),
        "perdidos",
    ).where("base > 0 and de < ate")


def risk_cells(contracts: DataFrame, warnings: DataFrame, first_month: Column, last_month: Column) -> DataFrame:
    """Contract-months at risk and lost per signals of the three months before (0 or 1), tenure band and plan."""
    at_risk = months_at_risk(contracts, first_month, last_month)
    months = F.months_between("ate", "de").cast("bigint")
    quiet = [F.lit(0).alias(s) for s in SIGNALS]
    everyone = at_risk.groupBy("plano_id", "faixa").agg(F.sum(F.col("base") * months).alias("n"), F.sum("perdidos").alias("perdidos"))

    recent = recent_signals(warnings).select("customer_id", "mes", *[(F.col(s) > 0).cast("int").alias(s) for s in SIGNALS])
    warned = (
        at_risk.join(recent, "customer_id").where("mes >= de and mes < ate")
        .groupBy("plano_id", "faixa", *SIGNALS).agg(F.sum("base").alias("n"), F.sum("perdidos").alias("perdidos"))
    )
    # Months without a recent warning are all months less the warned ones.
    moved = F.array(
        F.struct(*SIGNALS, "n", "perdidos"),
        F.struct(*quiet, (-F.col("n")).alias("n"), (-F.col("perdidos")).alias("perdidos")),
    )
    counts = everyone.select("plano_id", "faixa", *quiet, "n", "perdidos").unionByName(warned.select("plano_id", "faixa", F.inline(moved)))
    summed = counts.groupBy(*SIGNALS, "faixa", "plano_id").agg(
        F.sum("n").cast("bigint").alias("contratos_mes"), F.sum("perdidos").cast("bigint").alias("cancelamentos")
    )
    return summed.where("contratos_mes > 0").withColumn("faixa", band_label_of("faixa"))


def fit_odds(terms: np.ndarray, at_risk: np.ndarray, lost: np.ndarray) -> np.ndarray:
    """Coefficients (the intercept first) of the grouped logistic regression with a unit ridge on all but the intercept."""
    a = np.column_stack([np.ones(len(terms)), terms])
    ridge = np.r_[0.0, np.ones(terms.shape[1])]

    def gain(w: np.ndarray) -> float:
        z = a @ w
        return lost @ z - at_risk @ np.logaddexp(0, z) - ridge @ w**2 / 2

    w = np.zeros(a.shape[1])
    w[0] = np.log(lost.sum() / (at_risk.sum() - lost.sum()))
    for _ in range(100):
        p = 1 / (1 + np.exp(-(a @ w)))
        curvature = (a * (at_risk * p * (1 - p))[:, None]).T @ a + np.diag(ridge)
        step = np.linalg.solve(curvature, a.T @ (lost - at_risk * p) - ridge * w)
        while np.abs(step).max() > 1e-9 and gain(w + step) < gain(w):
            step /= 2
        w += step
        if np.abs(step).max() <= 1e-9:
            break
    return w


def _odds_ratios(cells: pd.DataFrame) -> pd.DataFrame:
    cells = cells.sort_values([*SIGNALS, "faixa", "plano"])
    at_risk, lost = (cells[c].to_numpy(float) for c in ("contratos_mes", "cancelamentos"))
    if lost.sum() in (0, at_risk.sum()):
        return pd.DataFrame(columns=["termo", "contratos_mes", "cancelamentos", "razao_chances"], dtype=object)
    terms = pd.concat([cells[list(SIGNALS)], pd.get_dummies(cells.faixa), pd.get_dummies(cells.plano)], axis=1)
    x = terms.to_numpy(float)
    return pd.DataFrame(
        {
            "termo": [INTERCEPT, *terms.columns],
            "contratos_mes": np.r_[at_risk.sum(), at_risk @ x].astype(int),
            "cancelamentos": np.r_[lost.sum(), lost @ x].astype(int),
            "razao_chances": np.exp(fit_odds(x, at_risk, lost)),
        }
    )


def hazard_drivers(cells: DataFrame) -> DataFrame:
    """Odds ratio of each signal, tenure band and plan with the others held equal; no rows if none or all are lost.

    ``cells`` are those of ``risk_cells``: few enough for one task, since a
    catalogue has few plans.
    """
    plan = F.coalesce(F.concat(F.lit("plano "), F.col("plano_id").cast("string")), F.lit(NOT_REPORTED))
    return cells.withColumn("plano", plan).drop("plano_id").groupBy().applyInPandas(_odds_ratios, HAZARD_COLUMNS)
