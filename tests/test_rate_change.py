from collections import defaultdict

import pytest

from churnlens.plans.flow_reports import churn_by_tenure, churn_change_explained


def test_effects_add_up_to_the_change_of_the_rate(spark, data_root):
    folder = f"{data_root}/sf0.001"
    base, lost = defaultdict(int), defaultdict(int)
    for r in churn_by_tenure(spark, folder).collect():
        base[r.mes] += r.base_ativos_inicio
        lost[r.mes] += r.cancelamentos
    months = sorted(base)
    before = dict(zip(months[1:], months))
    effects = defaultdict(float)
    for r in churn_change_explained(spark, folder).where("dimensao != 'uf'").collect():
        effects[r.dimensao, r.mes] += r.efeito_taxa + r.efeito_mistura
    assert {d for d, _ in effects} == {"plano", "tempo_de_casa"}
    for (_, month), total in effects.items():
        change = lost[month] / base[month] - lost[before[month]] / base[before[month]]
        assert total == pytest.approx(change, abs=2e-7)
