"""Months in which churn moved to a lastingly different level.

A series of monthly cancellations and opening bases is cut into periods of
constant churn rate. The cuts maximise the likelihood of the counts less a
penalty for each cut, found exactly by dynamic programming over the months of one
segment; Spark spreads the segments.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.metrics import churn_rate

SHORTEST = 3  # months
TIE = 1e-6
SERIES = ("relatorio", "segmento")
PERIODS = "relatorio string, segmento string, inicio string, fim string, meses int, cancelamentos bigint, base_ativos_inicio bigint"


def cut_series(lost: np.ndarray, base: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """First month of every period but the first; of equally good cuts the fewest, then the earliest."""
    n = len(base)
    most = n // shortest
    if most < 2:
        return []
    c, b = (np.r_[0, np.cumsum(x, dtype=float)] for x in (lost, base))
    c, b = c[None, :] - c[:, None], b[None, :] - b[:, None]
    month = np.arange(n + 1)
    allowed = month[None, :] - month[:, None] >= shortest
    rate = np.divide(c, b, out=np.ones_like(c), where=allowed & (c > 0))
    score = np.where(allowed, c * np.log(rate), -np.inf)
    # rest[k][i]: best score of the months from i on in k + 1 periods
    rest = [score[:, n]]
    for _ in range(most - 1):
        rest.append((score + rest[-1]).max(axis=1))
    totals = np.array([r[0] for r in rest]) - np.log(n) * np.arange(most)
    enough = totals.max() - TIE
    number = int(np.argmax(totals >= enough))
    cuts, so_far = [], -np.log(n) * number
    for left in range(number - 1, -1, -1):
        at = cuts[-1] if cuts else 0
        cuts.append(int(np.argmax(so_far + score[at] + rest[left] >= enough)))
        so_far += score[at, cuts[-1]]
    return cuts


def churn_periods(months: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """One row per period of each series (``relatorio``, ``segmento``); months without an opening base are left out."""

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("mes", ignore_index=True)
        firsts = cut_series(series.cancelamentos.to_numpy(), series.base_ativos_inicio.to_numpy(), shortest)
        period = np.searchsorted(firsts, series.index, side="right")
        return series.groupby([*SERIES, period], as_index=False).agg(
            inicio=("mes", "first"), fim=("mes", "last"), meses=("mes", "size"),
            cancelamentos=("cancelamentos", "sum"), base_ativos_inicio=("base_ativos_inicio", "sum"),
        )[[c.split()[0] for c in PERIODS.split(", ")]]

    counted = months.where("base_ativos_inicio > 0").select(*SERIES, "mes", "cancelamentos", "base_ativos_inicio")
    found = counted.groupBy(*SERIES).applyInPandas(cut, PERIODS)
    return found.withColumn("taxa_churn", churn_rate("cancelamentos", "base_ativos_inicio")).orderBy(*SERIES, "inicio")
