"""Queries whose result has no single SQL statement: checked by round trips,
brute force, error bounds and held-out accuracy."""

import math
import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from churnlens.plans import base_reports, conformed, driver_reports, operations_reports


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_churn_model_held_out_auc(spark, small, scratch):
    scored = driver_reports.churn_risk_model(spark, small, seed=42, model_dir=scratch)
    assert scored.where((F.col("probabilidade_churn") < 0) | (F.col("probabilidade_churn") > 1)).count() == 0
    test = scored.where("conjunto = 'teste'").withColumn("label", (F.col("status_churn") == "cancelou").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probabilidade_churn", labelCol="label").evaluate(test)
    assert auc >= 0.60
    again = driver_reports.churn_risk_model(spark, small, seed=42, model_dir=scratch)
    def split(df):
        return sorted((r[0], r[1]) for r in df.select("contrato_id", "conjunto").collect())

    assert split(scored) == split(again)
    assert os.path.isdir(os.path.join(scratch, "pipeline"))


def test_distinct_customers_sketch_bound(spark, small):
    approx = {r["mes"]: r["clientes_aprox"] for r in operations_reports.billed_customers_approx(spark, small).collect()}
    pay = conformed.payments_conform_load(spark, small)
    exact = {r["mes"]: r["n"] for r in pay.groupBy("mes").agg(F.count_distinct("customer_id").alias("n")).collect()}
    exact["total"] = pay.select("customer_id").distinct().count()
    assert set(approx) == set(exact)
    for mes, n in exact.items():
        assert approx[mes] == n if n < 1000 else abs(approx[mes] - n) <= 0.05 * n


def test_delay_quantiles_exact_rank_on_small_months(spark, small):
    pay = conformed.payments_conform_load(spark, small).where(F.col("dias_atraso").isNotNull())
    values = {}
    for r in pay.select("mes", "dias_atraso").collect():
        values.setdefault(r["mes"], []).append(r["dias_atraso"])
    for r in operations_reports.payment_delay_quantiles(spark, small).collect():
        v = sorted(values[r["mes"]])
        assert r["faturas"] == len(v)
        for q, col in ((0.5, "atraso_p50"), (0.9, "atraso_p90"), (0.99, "atraso_p99")):
            rank = math.ceil(q * len(v))
            tol = 0 if len(v) <= 100 else int(0.01 * len(v))
            assert v[max(rank - 1 - tol, 0)] <= r[col] <= v[min(rank - 1 + tol, len(v) - 1)]


def test_survival_curve_matches_brute_force(spark, small):
    base = base_reports.contract_churn_base(spark, small).where(
        F.col("status_churn").isNotNull() & (F.col("tempo_de_casa_meses") >= 0)
    ).select("tempo_de_casa_meses", "status_churn").collect()
    surv = 1.0
    curve = {r["meses"]: r for r in base_reports.tenure_survival_curve(spark, small).collect()}
    for m in range(max(r[0] for r in base) + 1):
        at_risk = sum(1 for r in base if r[0] >= m)
        cancelled = sum(1 for r in base if r[0] == m and r[1] == "cancelou")
        surv *= 1 - cancelled / at_risk if at_risk else 1
        assert curve[m]["em_risco"] == at_risk and curve[m]["cancelamentos"] == cancelled
        assert curve[m]["sobrevivencia"] == pytest.approx(surv, abs=1e-12)
