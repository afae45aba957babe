"""Pooled odds ratios against values computed by hand."""

import math

import pytest

from churnlens.operators.matched import matched_odds

SCHEMA = "plano_id bigint, faixa string, uf string, status_churn string, rede boolean, atendimento boolean, cobranca boolean, contratos bigint"


def _group(plan, uf, a, b, c, d):
    """Contracts of one group, where only the network varies."""
    cells = ((True, "cancelou", a), (True, "ativo", b), (False, "cancelou", c), (False, "ativo", d))
    return [(plan, None, uf, label, exposed, False, False, n) for exposed, label, n in cells if n]


def test_a_different_mix_is_no_driver(spark):
    # Counts made up for the test: within each plan the odds ratio is 1, but exposed contracts mostly hold the plan that churns more.
    rows = _group(1, "SP", 80, 80, 10, 10) + _group(None, None, 2, 18, 20, 180)
    found = {r.driver: r for r in matched_odds(spark.createDataFrame(rows, SCHEMA)).collect()}
    network = found["rede"]
    assert network.comparaveis == 400
    assert network.razao_bruta == pytest.approx(82 * 190 / (98 * 30))
    assert network.razao_ajustada == pytest.approx(1)
    r, s = 80 * 10 / 180 + 2 * 180 / 220, 80 * 10 / 180 + 18 * 20 / 220
    p, q = (90 / 180, 182 / 220), (90 / 180, 38 / 220)
    ri = si = (800 / 180, 360 / 220)
    variance = sum(x * y for x, y in zip(p, ri)) / (2 * r * r)
    variance += sum(x * y + z * w for x, y, z, w in zip(p, si, q, ri)) / (2 * r * s) + sum(x * y for x, y in zip(q, si)) / (2 * s * s)
    assert network.ic_superior == pytest.approx(math.exp(1.96 * math.sqrt(variance)))
    assert network.ic_inferior == pytest.approx(1 / network.ic_superior)
    assert tuple(found["cobranca"]) == ("cobranca", 0, None, None, None, None)


def test_no_contracts_and_one_sided_groups(spark):
    none = matched_odds(spark.createDataFrame([], SCHEMA)).collect()
    assert sorted(map(tuple, none)) == [(d, 0, None, None, None, None) for d in ("atendimento", "cobranca", "rede")]
    rows = _group(1, "SP", 5, 0, 0, 5)
    (one,) = matched_odds(spark.createDataFrame(rows, SCHEMA)).where("driver = 'rede'").collect()
    assert tuple(one) == ("rede", 10, None, None, None, None)
