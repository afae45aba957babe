import datetime as dt
import os
import random

from churnlens.llm.spelling_variants import near_words
from churnlens.operators.audits import foreign_key_counts
from churnlens.operators.conform import conform_payments
from churnlens.operators.forecast import customers_at_cuts
from churnlens.operators.operations import winbacks
from churnlens.operators.revenue import unbilled_months
from churnlens.sources.tables import RAW_SCHEMAS
from churnlens.streaming import jobs


def test_a_batch_writes_one_file_a_month(spark, scratch):
    rows = spark.range(0, 400, 1, 4).selectExpr("id", "format_string('2024-%02d', int(id % 12) + 1) AS mes")
    jobs._store(rows, scratch, 0)
    files = [f for _, _, names in os.walk(scratch) for f in names if f.endswith(".parquet")]
    assert len(files) == 12 and spark.read.parquet(scratch).count() == 400


def test_facts_are_dealt_by_id_before_they_are_grouped(spark):
    row = [(1, 1, "2024-05", 1.0, 1.0, 0, True)]
    good, _ = conform_payments(spark.createDataFrame(row, RAW_SCHEMAS["fato_pagamentos"]))
    plan = good._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Aggregate" not in plan[plan.index("Exchange") :]


def test_live_months_are_not_added_up_with_invoices(spark):
    contracts = spark.createDataFrame([(1, dt.date(2024, 1, 5), None)], "customer_id long, data_inicio date, data_cancelamento date")
    found = unbilled_months(contracts, spark.createDataFrame([(1, "2024-01"), (1, "2024-03")], "customer_id long, mes string"))
    assert [tuple(r) for r in found.collect()] == [(1, "2024-02", 1, 0, 1)]
    assert "Union" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_signatures_of_words_are_never_broadcast(spark):
    found = near_words(spark.createDataFrame([("casas", 9), ("casa", 5), ("mesas", 3)], "word string, n long"))
    assert {tuple(r) for r in found.collect()} == {("casas", "casa", 5), ("casa", "casas", 9)}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_orphans_are_counted_without_a_join(spark):
    tables = {name: spark.createDataFrame([], schema) for name, schema in RAW_SCHEMAS.items()}
    tables["dim_clientes"] = spark.createDataFrame([(1,), (1,), (4,), (None,)], "customer_id long")
    tables["fato_tickets"] = spark.createDataFrame([(1,), (2,), (2,), (3,), (None,)], "customer_id long")
    found = foreign_key_counts(tables)
    assert {r.relacao: (r.linhas_orfas, r.chaves_orfas) for r in found.collect()}["fato_tickets.customer_id -> dim_clientes.customer_id"] == (3, 2)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_winbacks_read_contracts_once(spark):
    day = dt.date(2024, 5, 1)
    # Customer 2 has one contract, which ends before it starts: no other contract follows it.
    rows = [(1, 1, day, day), (2, 1, day + dt.timedelta(9), None), (3, 1, day + dt.timedelta(9), None), (4, 2, day, day - dt.timedelta(1))]
    contracts = spark.createDataFrame(rows, "contrato_id long, customer_id long, data_inicio date, data_cancelamento date")
    found = winbacks(contracts)
    assert [tuple(r) for r in found.collect()] == [(1, day, day + dt.timedelta(9), 9, 2)]
    assert found._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1


def test_forecast_drops_other_months_before_it_sums_invoices(spark):
    facts = [spark.createDataFrame([], RAW_SCHEMAS[t]) for t in ("fato_pagamentos", "fato_uso_mensal", "fato_tickets")]
    invoices, usage = (f.withColumnRenamed("ano_mes", "mes") for f in facts[:2])
    invoices = invoices.union(spark.createDataFrame([(1, 1, f"2024-{m:02d}", 1.0, 1.0, 0, False) for m in range(1, 13)], invoices.schema))
    contracts = spark.createDataFrame([(1, dt.date(2020, 1, 1), None)], "customer_id long, data_inicio date, data_cancelamento date")
    found = customers_at_cuts(contracts, invoices, usage, facts[2], [dt.date(2024, 2, 9)])
    assert [(r.customer_id, r.nao_pagas_3m) for r in found.collect()] == [(1, 1.0)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "2023-11,2023-12,2024-01" in plan.replace(", ", ",")
