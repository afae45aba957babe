"""Change points against every possible way to cut a short series."""

import math
from itertools import combinations

import numpy as np
import pytest

from churnlens.operators.change_points import churn_periods, cut_series
from churnlens.plans.flow_batch import churn_change_points
from churnlens.plans.flow_reports import churn_monthly


def _best_of_all(lost, base, shortest):
    n = len(base)
    found = []
    for k in range(n // shortest):
        for cuts in combinations(range(1, n), k):
            bounds = [0, *cuts, n]
            if k and min(b - a for a, b in zip(bounds, bounds[1:])) < shortest:
                continue
            sums = [(sum(lost[a:b]), sum(base[a:b])) for a, b in zip(bounds, bounds[1:])]
            found.append((sum(c * math.log(c / b) for c, b in sums if c) - k * math.log(n), k, list(cuts)))
    if not found:
        return []
    top = max(f[0] for f in found)
    return min(f[1:] for f in found if f[0] >= top - 1e-6)[1]


@pytest.mark.parametrize("seed", range(40))
def test_equals_trying_every_cut(seed):
    rng = np.random.default_rng(seed)
    n, shortest = int(rng.integers(1, 13)), int(rng.integers(1, 4))
    base = rng.integers(1, 400, n)
    lost = rng.binomial(base, rng.choice([0.0, 0.02, 0.3], n)) if seed % 2 else np.repeat(rng.integers(0, 3), n)
    assert cut_series(lost, base, shortest) == _best_of_all(lost.tolist(), base.tolist(), shortest)


def test_a_lasting_rise_and_an_empty_month(spark):
    # Series made up for the test: churn rises from 1% to 10% in May; March has no opening base.
    months = [("mensal", "total", f"2024-{m:02}", 10 if m < 5 else 100, 0 if m == 3 else 1000) for m in range(1, 9)]
    schema = "relatorio string, segmento string, mes string, cancelamentos bigint, base_ativos_inicio bigint"
    found = [tuple(r)[2:] for r in churn_periods(spark.createDataFrame(months, schema)).collect()]
    assert found == [("2024-01", "2024-04", 3, 30, 3000, 0.01), ("2024-05", "2024-08", 4, 400, 4000, 0.1)]
    assert churn_periods(spark.createDataFrame([], schema)).collect() == []


def test_periods_hold_the_whole_report(spark, data_root):
    found = churn_change_points(spark, f"{data_root}/sf0.001").where("relatorio = 'mensal'").collect()
    report = [r for r in churn_monthly(spark, f"{data_root}/sf0.001").collect() if r.base_ativos_inicio]
    assert sum(r.meses for r in found) == len(report)
    assert sum(r.cancelamentos for r in found) == sum(r.cancelamentos for r in report)
