import pytest

from churnlens.operators.merge import apply_customer_delivery
from churnlens.plans import conformed
from churnlens.sources.tables import RAW_SCHEMAS


def _delivery(spark, *rows):
    # Customers made up for the test.
    full = [(i, name, 30, "F", city, state, "casa", 1.0) for i, name, city, state in rows]
    return spark.createDataFrame(full, RAW_SCHEMAS["dim_clientes"])


def _versions(df):
    return sorted((r.customer_id, r.versao, r.nome, r.cidade, r.estado, r.carga_inicio, r.carga_fim, r.atual) for r in df.collect())


EXPECTED = [
    (1, 1, "Ana", "Santos", "SP", 1, 2, False),
    (1, 2, "Ana", "Recife", "PE", 2, None, True),
    (2, 1, "Bia Lima", " rio ", "rj", 1, None, True),
    (3, 1, "Caio", None, "RN", 1, 2, False),
    (3, 2, "Caio", "", "RN", 2, None, True),
    (4, 1, "Davi", "Natal", "RN", 1, None, True),
    (5, 1, "Eva", "Natal", None, 2, None, True),
]


@pytest.mark.parametrize("after", [False, True])
def test_moves_open_versions_and_a_stop_loses_none(spark, scratch, monkeypatch, after):
    first = _delivery(spark, (1, "Ana", "Santos", "SP"), (2, "Bia", "Rio", "RJ"), (3, "Caio", None, "RN"), (4, "Davi", "Natal", "RN"))
    second = _delivery(spark, (1, "Ana", "Recife", "PE"), (2, "Bia Lima", " rio ", "rj"), (3, "Caio", "", "RN"), (5, "Eva", "Natal", None))
    conformed.store_customer_delivery(first, scratch, 1)
    write = conformed.publish

    def stop(*args):
        if after:
            write(*args)
        raise InterruptedError

    monkeypatch.setattr(conformed, "publish", stop)
    with pytest.raises(InterruptedError):
        conformed.store_customer_delivery(second, scratch, 2)
    monkeypatch.undo()
    stored = conformed.store_customer_delivery(second, scratch, 2)
    assert _versions(stored) == EXPECTED
    assert _versions(apply_customer_delivery(stored, second, 3)) == EXPECTED
