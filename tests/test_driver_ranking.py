from churnlens.plans.driver_reports import driver_ranking
from tests.conftest import write_raw


def test_ranking_of_a_hand_computed_example(spark, scratch):
    # All rows are made up for the test. Customer 1 holds two contracts that see the same facts.
    write_raw(spark, scratch, "dim_planos", [(10, "Basico", 20, -1, "30,00"), (11, "Plus", 50, -1, "50,00")])
    write_raw(spark, scratch, "fato_contratos", [
        (1, 1, 11, "2024-01-10", "2024-06-15", 0, "cancelado", "rede"),
        (2, 2, 10, "2024-01-10", None, 0, "ativo", None),
        (3, 3, 11, "2024-01-10", None, 0, "ativo", None),
        (4, 4, 10, "2024-01-10", "2024-06-10", 0, "cancelado", "preco"),
        (5, 1, 10, "2024-01-10", None, 0, "ativo", None),
    ])
    write_raw(spark, scratch, "fato_uso_mensal", [(1, 1, "2024-05", None, 1, 1, 0, "alta"), (2, 3, "2024-04", None, 1, 1, 0, "Alta")])
    write_raw(spark, scratch, "fato_pagamentos", [
        (1, 1, "2024-05", 10.0, 10.0, 4, True),
        (2, 4, "2024-03", 10.0, 0.0, None, False),
        (3, 2, "2024-06", 10.0, 0.0, 9, False),  # in the reference month, so not before it
    ])
    ticket_day = spark.sql("SELECT DATE'2024-06-01'").first()[0]
    write_raw(spark, scratch, "fato_tickets", [(1, 1, ticket_day, None, "rede", "aberto", None)])
    found = [tuple(r) for r in driver_ranking(spark, scratch).collect()]
    assert found == [
        ("atendimento", 2, 1 / 2, 1 / 3, 1.5, 1),
        ("preco", 2, 1 / 2, 1 / 3, 1.5, 1),
        ("rede", 3, 1 / 3, 1 / 2, (1 / 3) / (1 / 2), 2),
        ("cobranca", 3, 2 / 3, 0.0, None, 3),
    ]
