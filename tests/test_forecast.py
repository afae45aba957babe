"""The forecast rests on the past alone, and tells contracts apart."""

import datetime as dt
import json

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from churnlens.functions.dates import parse_billing_month, parse_date_lenient
from churnlens.operators.forecast import FORECAST_FEATURES
from churnlens.plans.driver_reports import churn_forecast_90d
from churnlens.sources.tables import TABLE_NAMES, read_raw, table_path
from tests.conftest import write_raw

CUT = dt.date(2025, 3, 18)


def _without_future(spark, data_dir, folder):
    """Copy the tables as they would have stood at the cut."""
    cut = F.lit(CUT)
    for name in TABLE_NAMES:
        rows = read_raw(spark, data_dir, name)
        if "ano_mes" in rows.columns:
            rows = rows.where(parse_billing_month("ano_mes") < str(CUT)[:7])
        if name == "fato_tickets":
            closed = F.when(F.col("data_fechamento") < cut, F.col("data_fechamento"))
            rows = rows.where(F.col("data_abertura") < cut).withColumn("data_fechamento", closed)
        if name == "fato_contratos":
            later = F.coalesce(parse_date_lenient("data_cancelamento") >= cut, F.lit(False))
            rows = rows.withColumns({
                "data_cancelamento": F.when(~later, F.col("data_cancelamento")),
                "status": F.when(later, "ativo").otherwise(F.col("status")),
                "motivo_cancelamento": F.when(~later, F.col("motivo_cancelamento")),
            })
        rows.write.parquet(table_path(folder, name))


def test_later_facts_change_no_probability(spark, data_root, scratch):
    full = f"{data_root}/sf0.01"
    stores = {"model_dir": f"{scratch}/model", "forecasts_dir": f"{scratch}/forecasts"}
    seen = churn_forecast_90d(spark, full, CUT, **stores).select("contrato_id", "probabilidade", "cancelou_90d").collect()
    _without_future(spark, full, f"{scratch}/past")
    past = churn_forecast_90d(spark, f"{scratch}/past", CUT, **stores).collect()
    assert not any(r.cancelou_90d for r in past)
    known = {r.contrato_id: r.probabilidade for r in past}
    assert known.keys() == {r.contrato_id for r in seen}
    assert max(abs(known[r.contrato_id] - r.probabilidade) for r in seen) < 5e-7
    (about,) = spark.read.json(f"{scratch}/model/features").collect()
    assert about.corte == str(CUT) and json.loads(about.features) == list(FORECAST_FEATURES)


def test_forecast_tells_contracts_apart(spark, data_root, scratch):
    found = churn_forecast_90d(spark, f"{data_root}/sf0.01", forecasts_dir=scratch)
    assert found.columns == ["contrato_id", "corte", "cancelou_90d", "probabilidade"]
    assert found.where("probabilidade not between 0 and 1 or probabilidade is null").isEmpty()
    judged = found.select("probabilidade", F.col("cancelou_90d").cast("double").alias("label"))
    assert BinaryClassificationEvaluator(rawPredictionCol="probabilidade").evaluate(judged) >= 0.6


@pytest.mark.parametrize("contracts", [0, 2])
def test_without_a_past_nothing_is_learned(spark, scratch, contracts):
    # Contracts made up for the test: one ends on the last day that counts, one a day later.
    rows = [(1, 1, 10, "2025-03-17", "2025-06-15", 0, "cancelado", None), (2, 1, 10, "2025-03-17", "2025-06-16", 0, "cancelado", None)]
    for name in TABLE_NAMES:
        write_raw(spark, scratch, name, rows[:contracts] if name == "fato_contratos" else [])
    found = churn_forecast_90d(spark, scratch, CUT, forecasts_dir=f"{scratch}/forecasts").orderBy("contrato_id").collect()
    assert [tuple(r) for r in found] == [(1, CUT, True, 0.0), (2, CUT, False, 0.0)][:contracts]
