import datetime as dt

from churnlens.operators.merge import merge_customer_dimension


def test_moved_customer_closes_old_version(spark):
    # made-up customers for the test
    cols = "customer_id bigint, nome string, idade int, genero string, cidade string, estado string, " \
           "tipo_residencia string, renda_estimada double"
    first = spark.createDataFrame([(1, "A", 30, "F", "Santos", "SP", "casa", 1.0),
                                   (2, "B", 40, "M", "Rio", "RJ", "casa", 1.0)], cols)
    dim = merge_customer_dimension(None, first, dt.date(2024, 1, 1))
    second = spark.createDataFrame([(1, "A", 30, "F", "Recife", "PE", "casa", 1.0),
                                    (2, "B", 40, "M", "Rio", "RJ", "casa", 1.0),
                                    (3, "C", 50, "F", "Natal", "RN", "casa", 1.0)], cols)
    merged = merge_customer_dimension(dim, second, dt.date(2024, 6, 1)).collect()
    rows = sorted((r["customer_id"], r["estado"], r["atual"], r["valido_de"], r["valido_ate"]) for r in merged)
    assert rows == [
        (1, "PE", True, dt.date(2024, 6, 1), None),
        (1, "SP", False, dt.date(2024, 1, 1), dt.date(2024, 6, 1)),
        (2, "RJ", True, dt.date(2024, 1, 1), None),
        (3, "RN", True, dt.date(2024, 6, 1), None),
    ]
    again = merge_customer_dimension(merge_customer_dimension(dim, second, dt.date(2024, 6, 1)), second,
                                     dt.date(2024, 7, 1)).collect()
    assert len(again) == 4
