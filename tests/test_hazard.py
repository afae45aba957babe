"""Odds ratios of the churn drivers meet the condition that only the best fit meets."""

import math

import pytest

from churnlens.operators.hazard import hazard_drivers
from churnlens.plans.warning_reports import MONTHS_AT_RISK_SQL, churn_hazard_drivers
from tests.conftest import duck_for

CELL = "cobranca int, rede int, atendimento int, faixa string, plano_id bigint, contratos_mes bigint, cancelamentos bigint"


def _terms(cobranca, rede, atendimento, faixa, plano):
    signals = {"cobranca": cobranca, "rede": rede, "atendimento": atendimento}
    return {"base", faixa, "nao informado" if plano is None else f"plano {plano}", *(s for s, on in signals.items() if on)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_expected_losses_equal_observed_losses(spark, data_root, folder):
    found = {r.termo: r for r in churn_hazard_drivers(spark, f"{data_root}/{folder}").collect()}
    cells = duck_for(f"{data_root}/{folder}").execute(MONTHS_AT_RISK_SQL).fetchall()
    assert set(found) == {"cobranca", "rede", "atendimento"}.union(*(_terms(*c[:5]) for c in cells))
    for term, row in found.items():
        held = [(_terms(*c[:5]), *c[5:]) for c in cells if term in _terms(*c[:5])]
        assert (row.contratos_mes, row.cancelamentos) == (sum(c[1] for c in held), sum(c[2] for c in held))
        odds = [math.prod(found[t].razao_chances for t in terms) for terms, *_ in held]
        expected = sum(n * o / (1 + o) for o, (_, n, _) in zip(odds, held))
        penalty = 0 if term == "base" else math.log(row.razao_chances)
        assert row.cancelamentos - expected == pytest.approx(penalty, abs=1e-5)


def test_known_effects_are_recovered(spark):
    # Counts made up for the test: late billing triples the odds, and bad network only seems to matter because it comes with it.
    rows = []
    for late, bad, n in ((0, 0, 9_000_000), (0, 1, 1_000_000), (1, 0, 1_000_000), (1, 1, 9_000_000)):
        odds = 0.02 * 3**late
        rows.append((late, bad, 0, "180+ dias", 1, n, round(n * odds / (1 + odds))))
    found = {r.termo: r.razao_chances for r in hazard_drivers(spark.createDataFrame(rows, CELL)).collect()}
    assert found["cobranca"] == pytest.approx(3, rel=1e-3)
    assert found["rede"] == pytest.approx(1, rel=1e-3)


@pytest.mark.parametrize("rows", [[], [(0, 0, 0, "180+ dias", 1, 5, 0)], [(1, 0, 0, "0-30 dias", None, 5, 5)]])
def test_no_rows_without_both_outcomes(spark, rows):
    assert hazard_drivers(spark.createDataFrame(rows, CELL)).collect() == []
