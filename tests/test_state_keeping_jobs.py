import datetime as dt
import os

import pytest

from churnlens.operators.merge import merge_customer_dimension
from churnlens.plans.conformed import store_customer_dimension
from churnlens.plans.flow_reports import churn_monthly
from churnlens.sources.tables import RAW_SCHEMAS
from churnlens.streaming import incremental, jobs
from tests.conftest import rows_of, write_raw

# All rows are made up for the tests.
FIRST = [
    (1, 1, 10, "2024-01-05", None, 12, "ativo", None),
    (2, 1, 10, "2024-01-20", "2024-03-02", 12, "cancelado", "preco"),
]
SECOND = [(3, 2, 11, "2023-12-01", "2024-02-10", 0, "cancelado", "rede")]


@pytest.mark.parametrize("stopped_in", ["overwrite_partitions", "_record_files", "publish"])
@pytest.mark.parametrize("after", [False, True])
def test_refresh_recovers_from_a_stop_at_every_write(spark, scratch, monkeypatch, stopped_in, after):
    landing, state, report = (os.path.join(scratch, p) for p in ("landing", "state", "report"))
    land = lambda rows, n: spark.createDataFrame(rows, RAW_SCHEMAS["fato_contratos"]).write.parquet(f"{landing}/lote={n}")
    land(FIRST, 1)
    incremental.refresh_monthly_flow(spark, landing, state, report)
    land(SECOND, 2)
    write = getattr(incremental, stopped_in)

    def stop(*args):
        if after:
            write(*args)
        raise InterruptedError

    monkeypatch.setattr(incremental, stopped_in, stop)
    with pytest.raises(InterruptedError):
        incremental.refresh_monthly_flow(spark, landing, state, report)
    monkeypatch.undo()
    got = incremental.refresh_monthly_flow(spark, landing, state, report)
    write_raw(spark, scratch, "fato_contratos", FIRST + SECOND)
    expected = churn_monthly(spark, scratch)
    assert got.columns == expected.columns
    assert rows_of(got.collect()) == rows_of(expected.collect())


def _customer(i, city, state, name="Ana"):
    return (i, name, 30, "F", city, state, "casa", 1.0)


def test_stored_dimension_keeps_every_row_and_gains_history(spark, scratch):
    table = os.path.join(scratch, "dimension")

    def load(rows, day):
        write_raw(spark, scratch, "dim_clientes", rows)
        found = store_customer_dimension(spark, scratch, table, dt.date(2024, 1, day)).collect()
        return sorted((r.customer_id, r.estado, r.atual, r.valido_de.day, r.valido_ate and r.valido_ate.day, r.ambiguo) for r in found)

    twice = [_customer(1, "Santos", "SP"), _customer(1, "Recife", "PE"), _customer(2, "Rio", "RJ"), _customer(2, "Rio", "RJ")]
    first = load(twice, 1)
    assert first == [(1, "PE", True, 1, None, True), (1, "SP", True, 1, None, True), (2, "RJ", True, 1, None, False)]
    assert load(twice, 2) == first
    assert load([_customer(1, "Natal", "RN")], 3) == [
        (1, "PE", False, 1, 3, True),
        (1, "RN", True, 3, None, False),
        (1, "SP", False, 1, 3, True),
        (2, "RJ", True, 1, None, False),
    ]


def test_unmoved_customer_takes_over_other_columns(spark):
    rows = lambda *r: spark.createDataFrame(r, RAW_SCHEMAS["dim_clientes"])
    dim = merge_customer_dimension(None, rows(_customer(1, "Rio", None)), dt.date(2024, 1, 1))
    (only,) = merge_customer_dimension(dim, rows(_customer(1, "Rio", None, "Ana Maria")), dt.date(2024, 2, 1)).collect()
    assert (only.nome, only.valido_de, only.atual) == ("Ana Maria", dt.date(2024, 1, 1), True)


def test_invoice_stream_starts_with_unreadable_months_only(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")

    def run(rows):
        spark.createDataFrame(rows, RAW_SCHEMAS["fato_pagamentos"]).coalesce(1).write.mode("append").parquet(landing)
        jobs.start_payments_billing(spark, landing, out, os.path.join(scratch, "progress")).awaitTermination()
        return [tuple(r) for r in jobs.read_report(spark, out).collect()]

    assert run([(1, 1, "junk", 10.0, 10.0, 0, True)]) == []
    late = [(2, 1, "2024-05", 10.0, 4.0, 3, False), (2, 1, "2024-05", 10.0, 4.0, 3, False), (3, 1, "05/2024", 5.5, 5.5, 0, True)]
    assert run(late) == [("2024-05", 2, 15.5, 9.5, 1, 1)]
