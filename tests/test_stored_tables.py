"""Jobs that write: run again, they leave one correct copy."""

from churnlens.plans import conformed, driver_reports
from churnlens.sources.tables import RAW_SCHEMAS


def _store(spark, folder, rows):
    spark.createDataFrame(rows, RAW_SCHEMAS["fato_contratos"]).write.mode("overwrite").parquet(f"{folder}/fato_contratos.parquet")


def test_contract_upsert_gives_the_same_table_in_any_order(spark, scratch):
    active = (1, 7, 16, "2024-01-05", None, 12, " ATIVO", None)
    cancelled = (1, 7, 16, "2024-01-05", "2024-03-01", 12, "cancelado", "preco")
    other = (2, 8, 16, "2024-02-01", "", 0, "ativo", None)
    found = []
    for name, batches in {"forth": ([active], [cancelled, other]), "back": ([cancelled, other], [active], [active])}.items():
        for i, rows in enumerate(batches):
            _store(spark, f"{scratch}/{name}-{i}", rows)
            table = conformed.upsert_current_contracts(spark, f"{scratch}/{name}-{i}", f"{scratch}/{name}")
        found.append(sorted((r.contrato_id, str(r.data_cancelamento), r.status) for r in table.collect()))
    assert found == [[(1, "2024-03-01", "cancelado"), (2, "None", "ativo")]] * 2


def test_month_tables_and_quarantine_hold_one_copy_after_two_runs(spark, data_root, scratch):
    odd = f"{data_root}/odd"
    jobs = {"payments": (conformed.write_payments, conformed.payments_conform_load), "usage": (conformed.write_usage, conformed.usage_conform_load)}
    for name, (write, load) in jobs.items():
        sizes = []
        for _ in range(2):
            write(spark, odd, f"{scratch}/{name}", f"{scratch}/{name}-unreadable")
            sizes.append([spark.read.parquet(f"{scratch}/{name}{x}").count() for x in ("", "-unreadable")])
        assert sizes[0] == sizes[1] and sizes[0][0] == load(spark, odd).count()


def test_risk_scores_are_stored(spark, data_root, scratch):
    scored = driver_reports.churn_risk_model(spark, f"{data_root}/sf0.001", model_dir=f"{scratch}/model", scores_dir=f"{scratch}/scores")
    stored = spark.read.parquet(f"{scratch}/scores")
    assert stored.count() == scored.count() > 0 and stored.columns == scored.columns
