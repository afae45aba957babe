"""Tenure reports with bands given by the caller."""

import datetime as dt

import pytest

from churnlens.functions.bands import TENURE_LABELS, bands_between, tenure_band
from churnlens.operators.tenure import tenure_flow
from churnlens.plans import flow_reports


def _flow(spark, rows, edges, labels):
    contracts = spark.createDataFrame(rows, "data_inicio date, data_cancelamento date")
    found = tenure_flow(contracts, bands_between(edges, labels)).collect()
    return [tuple(r)[:5] for r in found]


def test_standard_edges_give_the_standard_report(spark, data_root):
    small = f"{data_root}/sf0.001"
    standard = flow_reports.churn_by_tenure(spark, small).collect()
    assert flow_reports.churn_by_tenure_bands(spark, small, (-1, 30, 90, 180, 1_000_000_000), TENURE_LABELS).collect() == standard


def test_contract_moves_through_given_bands(spark):
    rows = [(dt.date(2024, 1, 10), dt.date(2024, 4, 5))]
    # Ages on the first of February, March and April: 22, 51 and 82 days.
    assert _flow(spark, rows, (-1, 25, 60, 90), ("a", "b", "c")) == [
        ("2024-01", "a", 0, 0, 1),
        ("2024-02", "a", 1, 0, 0),
        ("2024-03", "b", 1, 0, 0),
        ("2024-04", "c", 1, 1, 0),
    ]


def test_ages_outside_all_edges_fall_nowhere_but_the_start_month_counts(spark):
    rows = [(dt.date(2024, 1, 10), dt.date(2024, 4, 5))]
    assert _flow(spark, rows, (40, 60), ("a",)) == [("2024-01", "a", 0, 0, 1), ("2024-03", "a", 1, 0, 0)]


@pytest.mark.parametrize("edges, labels", [((0, 0, 9), "ab"), ((0, 5, 9), "a"), ((0, 5, 9), "aa")])
def test_bad_bands_are_refused(edges, labels):
    with pytest.raises(ValueError):
        bands_between(edges, tuple(labels))


def test_no_band_without_an_age(spark):
    ages = spark.createDataFrame([(None,), (-5,), (0,), (400,)], "dias int")
    found = [r.faixa for r in ages.select(tenure_band("dias").alias("faixa")).collect()]
    assert found == [None, None, "0-30 dias", "180+ dias"]
