"""Small hand-made contracts that exercise every boundary rule of the flow reports.

All rows are made up for the test.
"""

import datetime as dt

import pytest

from churnlens.plans import base_reports, flow_reports
from tests.conftest import write_raw, write_raw_contracts

CONTRACTS = [
    (1, 1, 1, "2023-01-01", None, 12, "Ativo", None),
    (2, 2, 1, "2023-01-15", "2023-01-20", 0, " CANCELADO ", "preco"),
    (3, 3, 2, "2023-01-02", "2023-03-01", 0, "cancelado", None),
    (4, 4, 2, "2023-01-31", "2023-05-31", 12, "ativo", None),
    (5, 99, 3, "2023-02-02", "2023-08-10", 24, "cancelado", "rede"),
    (6, 1, None, "2023-03-10", None, 0, None, None),
    (7, 2, 4, "2023-10-05", None, 0, "ativo", None),
    (8, 3, 1, "garbage", "2023-04-12", 0, "cancelado", None),
    (9, 4, 1, "2023-06-15", "2023-04-20", 0, "cancelado", None),
]

CUSTOMERS = [
    (1, "Ana", 30, "F", "Campinas", "SP", "casa", 1000.0),
    (2, "Bia", 40, "F", "Santos", " sp ", "casa", 1000.0),
    (3, "Caio", 50, "M", "Niterói", None, "casa", 1000.0),
    (4, "Duda", 60, "F", "Rio", "RJ", "casa", 1000.0),
]

MONTHLY = [
    ("2023-01", 1, 1, 4, 3, 1.0, 3.0),
    ("2023-02", 3, 0, 1, 1, 0.0, 0.3333),
    ("2023-03", 4, 1, 1, 0, 0.25, 0.0),
    ("2023-04", 4, 2, 0, -2, 0.5, -0.5),
    ("2023-05", 4, 1, 0, -1, 0.25, -0.25),
    ("2023-06", 3, 0, 1, 1, 0.0, 0.3333),
    ("2023-07", 3, 0, 0, 0, 0.0, 0.0),
    ("2023-08", 3, 1, 0, -1, 0.3333, -0.3333),
]

# month -> {band: (base, cancellations, activations)}
TENURE = {
    "2023-01": {"0-30 dias": (1, 0, 4)},
    "2023-02": {"0-30 dias": (2, 0, 1), "31-90 dias": (1, 0, 0)},
    "2023-03": {"0-30 dias": (2, 0, 1), "31-90 dias": (2, 1, 0)},
    "2023-04": {"0-30 dias": (1, 0, 0), "31-90 dias": (3, 0, 0)},
    "2023-05": {"31-90 dias": (3, 1, 0), "91-180 dias": (1, 0, 0)},
    "2023-06": {"0-30 dias": (0, 0, 1), "31-90 dias": (1, 0, 0), "91-180 dias": (2, 0, 0)},
    "2023-07": {"0-30 dias": (0, 0, 0), "91-180 dias": (2, 0, 0), "180+ dias": (1, 0, 0)},
    "2023-08": {"31-90 dias": (0, 0, 0), "91-180 dias": (2, 1, 0), "180+ dias": (1, 0, 0)},
}

BASE = {
    1: ("SP", "ativo", "2023-10-05", 277, 9, "2023-07-07"),
    2: ("SP", "cancelou", "2023-01-20", 5, 0, "2022-10-22"),
    3: ("NÃO INFORMADO", "cancelou", "2023-03-01", 58, 1, "2022-12-01"),
    4: ("RJ", "cancelou", "2023-05-31", 120, 4, "2023-03-02"),
    5: ("Não informado", "cancelou", "2023-08-10", 189, 6, "2023-05-12"),
    6: ("SP", "ativo", "2023-10-05", 209, 6, "2023-07-07"),
    7: ("SP", "ativo", "2023-10-05", 0, 0, "2023-07-07"),
    8: ("NÃO INFORMADO", "cancelou", "2023-04-12", None, None, "2023-01-12"),
    9: ("RJ", "cancelou", "2023-04-20", -56, -2, "2023-01-20"),
}


@pytest.fixture(scope="module")
def edge_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge"))
    write_raw_contracts(spark, folder, CONTRACTS)
    write_raw(spark, folder, "dim_clientes", CUSTOMERS)
    return folder


def test_monthly_flow(spark, edge_dir):
    rows = [tuple(r) for r in flow_reports.churn_monthly(spark, edge_dir).collect()]
    assert rows == MONTHLY


def test_no_negative_zero(spark, edge_dir):
    for r in flow_reports.churn_monthly(spark, edge_dir).collect():
        for v in (r["taxa_churn"], r["taxa_crescimento_liquido"]):
            assert str(v) != "-0.0"


def test_tenure_flow_in_band_order(spark, edge_dir):
    rows = flow_reports.churn_by_tenure(spark, edge_dir).collect()
    assert len(rows) == 18
    got = {(r["mes"], r["faixa_tempo_de_casa"]): (r["base_ativos_inicio"], r["cancelamentos"], r["novas_ativacoes"])
           for r in rows}
    want = {(m, b): v for m, bands in TENURE.items() for b, v in bands.items()}
    assert got == want
    order = ["0-30 dias", "31-90 dias", "91-180 dias", "180+ dias"]
    keys = [(r["mes"], order.index(r["faixa_tempo_de_casa"])) for r in rows]
    assert keys == sorted(keys)


def test_plan_report_is_dense_and_drops_null_plans(spark, edge_dir):
    rows = flow_reports.churn_by_plan(spark, edge_dir).collect()
    assert len(rows) == 32
    plan4 = [r for r in rows if r["plano_id"] == 4]
    assert len(plan4) == 8 and all(r["base_ativos_inicio"] == 0 and r["novas_ativacoes"] == 0 for r in plan4)
    monthly = {r[0]: r for r in MONTHLY}
    for mes in monthly:
        base = sum(r["base_ativos_inicio"] for r in rows if r["mes"] == mes)
        # contract 6 (null plan) is active from April on
        assert base + (1 if mes >= "2023-04" else 0) == monthly[mes][1]


def test_state_report_labels(spark, edge_dir):
    rows = flow_reports.churn_by_state(spark, edge_dir).collect()
    assert len(rows) == 32
    assert {r["uf"] for r in rows} == {"SP", "RJ", "NÃO INFORMADO", "Não informado"}


def test_contract_base(spark, edge_dir):
    rows = base_reports.contract_churn_base(spark, edge_dir).collect()
    assert len(rows) == 9
    for r in rows:
        uf, label, ref, days, months, start = BASE[r["contrato_id"]]
        assert (r["uf"], r["status_churn"]) == (uf, label)
        assert r["data_referencia"] == dt.date.fromisoformat(ref) == r["fim_janela_90d"]
        assert (r["tempo_de_casa_dias"], r["tempo_de_casa_meses"]) == (days, months)
        assert r["inicio_janela_90d"] == dt.date.fromisoformat(start)


def test_calendar_with_fewer_contracts(spark, tmp_path):
    folder = str(tmp_path)
    write_raw_contracts(spark, folder, [c for c in CONTRACTS if c[0] == 9])
    assert flow_reports.churn_monthly(spark, folder).count() == 0
    assert base_reports.observation_window(spark, folder).first()["meses_calendario"] == 0


def test_rounding_ties(spark, tmp_path):
    # 5 cancellations on a base of 160 is an exact tie at 0.03125
    rows = [(i, 1, 1, "2020-01-01", None, 0, "ativo", None) for i in range(155)]
    rows += [(1000 + i, 1, 1, "2020-01-01", "2020-02-10", 0, "cancelado", None) for i in range(5)]
    folder = str(tmp_path)
    write_raw_contracts(spark, folder, rows)
    feb = [r for r in flow_reports.churn_monthly(spark, folder).collect() if r["mes"] == "2020-02"][0]
    assert feb["base_ativos_inicio"] == 160 and feb["taxa_churn"] == 0.0312
