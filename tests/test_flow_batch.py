"""The flow batch over CSV files that the test writes."""

import pytest

from churnlens.plans.flow_batch import flow_reports_from_csv

CUSTOMERS = "estado,customer_id,nome,idade,genero,cidade,tipo_residencia,renda_estimada\n"
CONTRACTS = "status,contrato_id,customer_id,plano_id,data_inicio,data_cancelamento,fidelidade_meses,motivo_cancelamento\n"


@pytest.fixture()
def files(scratch):
    with open(f"{scratch}/customers.csv", "w") as f:
        f.write(CUSTOMERS + 'sp,1,"Ana ""A"",\nfilha",30,F,Santos,casa,1.5\n  ,2,Rui,,,,,\nNA,3,Eva,,,,,\n')
    with open(f"{scratch}/contracts.csv", "w") as f:
        f.write(CONTRACTS + "".join(f"ativo,{i},{i},16,2024-01-{i:02},None,12,\n" for i in (1, 2, 3, 4)))
    return scratch


def test_calendar_ends_today_and_unknown_states_share_a_label(spark, files):
    report = flow_reports_from_csv(spark, f"{files}/contracts.csv", f"{files}/customers.csv", f"{files}/out", "2024-02-10", True)
    found = sorted(tuple(r)[:6] for r in report.where("relatorio in ('mensal', 'uf')").collect())
    assert found == [
        ("mensal", "2024-01", "total", 1, 0, 4),
        ("mensal", "2024-02", "total", 4, 0, 0),
        ("uf", "2024-01", "NÃO INFORMADO", 0, 0, 3),
        ("uf", "2024-01", "SP", 1, 0, 1),
        ("uf", "2024-02", "NÃO INFORMADO", 3, 0, 0),
        ("uf", "2024-02", "SP", 1, 0, 0),
    ]
    lines = spark.read.text(f"{files}/out/mensal").count()
    assert lines >= 3  # a header and two months


def test_without_today_or_cancellation_there_are_no_rows(spark, files):
    assert flow_reports_from_csv(spark, f"{files}/contracts.csv", f"{files}/customers.csv", f"{files}/out").count() == 0
