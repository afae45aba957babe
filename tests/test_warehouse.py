"""The warehouse is published whole or not at all."""

import pytest

from churnlens.plans import conformed, flow_reports, warehouse
from tests.conftest import rows_of, write_raw

# All rows are made up for the tests.
PLAN = (10, "Basico ", 20, -1, "39,90")
CUSTOMER = (1, "Ana", 30, "F", "Recife", "PE", "casa", 1.0)
OPEN = (1, 1, 10, "2024-01-05", None, 12, "ativo", None)
CANCELLED = (1, 1, 10, "2024-01-05", "2024-03-02", 12, "cancelado", "preco")
UNDATED = (2, 1, 10, "N/A", None, 12, "ativo", None)
INVOICE = (1, 1, "2024-02", 39.9, 39.9, 0, True)


def _land(spark, folder, contracts, invoices):
    usage = [(1, 1, "02/2024", None, 1, 1, 0, "Alta"), (2, 9, "2024-02", None, 1, 1, 0, None)]
    for name, rows in {
        "dim_planos": [PLAN],
        "dim_clientes": [CUSTOMER, CUSTOMER],
        "fato_contratos": contracts,
        "fato_pagamentos": invoices,
        "fato_uso_mensal": usage,
        "fato_tickets": [],
    }.items():
        write_raw(spark, folder, name, rows)


def _lines(balance):
    return {r.tabela: tuple(r)[1:] for r in balance.collect()}


def test_every_raw_row_is_accounted_for(spark, scratch):
    _land(spark, scratch, [OPEN, CANCELLED, CANCELLED, UNDATED], [INVOICE, INVOICE, (2, 1, "junk", 1.0, 1.0, 0, True)])
    store = f"{scratch}/store"
    balance = _lines(warehouse.refresh_warehouse(spark, scratch, store))
    assert balance == {  # read, quarantined, repeated, published, without a customer
        "dim_planos": (1, 0, 0, 1, 0),
        "dim_clientes": (2, 0, 1, 1, 0),
        "fato_contratos": (4, 1, 2, 1, 0),
        "fato_pagamentos": (3, 1, 1, 1, 0),
        "fato_uso_mensal": (2, 0, 0, 2, 1),
        "fato_tickets": (0, 0, 0, 0, 0),
    }
    (contract,) = warehouse.release_table(spark, store, "fato_contratos").collect()
    assert (contract.contrato_id, str(contract.data_cancelamento)) == (1, "2024-03-02")
    (rejected,) = warehouse.release_table(spark, store, "quarentena/fato_contratos").collect()
    assert (rejected.contrato_id, rejected.motivo_rejeicao) == (2, "data_inicio_invalida")
    (unread,) = warehouse.release_table(spark, store, "quarentena/fato_pagamentos").collect()
    assert (unread.ano_mes, unread.motivo_rejeicao) == ("junk", "mes_invalido")
    assert _lines(warehouse.refresh_warehouse(spark, scratch, store)) == balance


def test_published_tables_equal_the_clean_loads(spark, data_root, scratch):
    odd = f"{data_root}/odd"
    warehouse.refresh_warehouse(spark, odd, scratch)
    for name, load in {
        "dim_planos": conformed.plan_catalog_clean,
        "dim_clientes": conformed.customers_conform_load,
        "fato_pagamentos": conformed.payments_conform_load,
        "fato_uso_mensal": conformed.usage_conform_load,
        "fato_tickets": conformed.tickets_conform_load,
    }.items():
        expected = load(spark, odd)
        stored = warehouse.release_table(spark, scratch, name).select(expected.columns)
        assert dict(stored.dtypes) == dict(expected.dtypes)
        assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty()


def test_a_stop_at_any_write_leaves_the_previous_release(spark, scratch, monkeypatch):
    store, writes = f"{scratch}/store", []
    _land(spark, scratch, [OPEN], [INVOICE])
    write, announce = warehouse.write_table, warehouse.announce

    def stopping_at(step, call):
        def run(*args):
            writes.append(args)
            if len(writes) == step:
                raise InterruptedError
            call(*args)

        return run

    def refresh(step):
        writes.clear()
        monkeypatch.setattr(warehouse, "write_table", stopping_at(step, write))
        monkeypatch.setattr(warehouse, "announce", stopping_at(step, announce))
        return warehouse.refresh_warehouse(spark, scratch, store)

    refresh(0)
    before = rows_of(warehouse.release_table(spark, store, "fato_contratos").collect())
    _land(spark, scratch, [OPEN, CANCELLED], [])
    for step in range(1, len(writes) + 1):
        with pytest.raises(InterruptedError):
            refresh(step)
        assert rows_of(warehouse.release_table(spark, store, "fato_contratos").collect()) == before
    refresh(0)
    flow = warehouse.release_table(spark, store, "churn_mensal")
    write_raw(spark, scratch, "fato_contratos", [CANCELLED])
    assert rows_of(flow.collect()) == rows_of(flow_reports.churn_monthly(spark, scratch).collect())
    assert warehouse.release_table(spark, store, "fato_pagamentos").isEmpty()
