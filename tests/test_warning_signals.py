"""The watch list is the same however the three tables arrive, and after a stop."""

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException

from churnlens.sources.tables import RAW_SCHEMAS
from churnlens.streaming import jobs

# All rows are made up for the tests.
LATE = (1, 1, "2024-05", 10.0, 10.0, 3, True)
UNPAID = (2, 1, "2024-05", 10.0, 10.0, None, False)
PAID = (3, 1, "2024-05", 10.0, 10.0, 0, True)
UNREADABLE = (4, 1, "maio", 10.0, 10.0, 0, True)
CONGESTED = (1, 1, "05/2024", None, 1, 1, 0, " Alta")
CONGESTED_TOO = (2, 2, "2024-05", None, 1, 1, 0, "alta")
QUIET = (3, 2, "2024-06", None, 1, 1, 0, None)
TICKET = (1, 2, dt.date(2024, 5, 31), None, "rede", "aberto", None)
DELIVERIES = [
    {"fato_pagamentos": [LATE, LATE, PAID]},
    {"fato_uso_mensal": [CONGESTED, CONGESTED_TOO], "fato_pagamentos": [UNPAID, LATE, UNREADABLE]},
    {"fato_tickets": [TICKET, TICKET], "fato_uso_mensal": [QUIET, CONGESTED]},
]
EXPECTED = [(1, "2024-05", 2, 1, 0, 2), (2, "2024-05", 0, 1, 1, 2)]


def _deliver(spark, folder, rows):
    for table, schema in RAW_SCHEMAS.items():
        if table in ("fato_pagamentos", "fato_uso_mensal", "fato_tickets"):
            path = os.path.join(folder, table)
            spark.createDataFrame(rows.get(table, []), schema).coalesce(1).write.mode("append").parquet(path)


def _run(spark, folder):
    sources = {t: os.path.join(folder, t) for t in ("fato_pagamentos", "fato_uso_mensal", "fato_tickets")}
    jobs.start_watch_list(spark, sources, f"{folder}/out", f"{folder}/progress").awaitTermination()
    return sorted(map(tuple, jobs.read_watch_list(spark, f"{folder}/out").collect()))


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 2, 0)])
def test_any_order_of_arrival(spark, scratch, order):
    for i in order:
        _deliver(spark, scratch, DELIVERIES[i])
        found = _run(spark, scratch)
    assert found == EXPECTED
    (bad,) = spark.read.parquet(f"{scratch}/out/quarantine").collect()
    assert bad.id == 4 and '"ano_mes":"maio"' in bad.linha


@pytest.mark.parametrize("after", [False, True])
def test_a_stopped_batch_counts_once(spark, scratch, monkeypatch, after):
    _deliver(spark, scratch, DELIVERIES[0])
    assert _run(spark, scratch) == []
    _deliver(spark, scratch, DELIVERIES[1])
    _deliver(spark, scratch, DELIVERIES[2])
    write = jobs.overwrite_partitions
    for step in range(1, 5):  # quarantine, warnings, sums, report
        calls = []

        def stop(*args):
            calls.append(args)
            if len(calls) < step or after:
                write(*args)
            if len(calls) == step:
                raise InterruptedError

        monkeypatch.setattr(jobs, "overwrite_partitions", stop)
        with pytest.raises(StreamingQueryException):
            _run(spark, scratch)
    monkeypatch.setattr(jobs, "overwrite_partitions", write)
    assert _run(spark, scratch) == EXPECTED


def test_the_list_has_one_file_a_month(spark, scratch):
    invoices = [(i, i, f"2024-{i % 12 + 1:02d}", 10.0, 10.0, 3, True) for i in range(240)]
    tickets = [(i, i, dt.date(2024, i % 12 + 1, 5), None, "rede", "aberto", None) for i in range(240)]
    _deliver(spark, scratch, {"fato_pagamentos": invoices, "fato_tickets": tickets})
    assert len(_run(spark, scratch)) == 240
    files = [f for _, _, names in os.walk(f"{scratch}/out/report") for f in names if f.endswith(".parquet")]
    assert len(files) == 12
