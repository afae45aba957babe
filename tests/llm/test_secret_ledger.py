from dataclasses import replace

from churnlens.llm.secret_ledger import RULES, findings_by_path, mask_secrets, scan_unseen, secret_spans

# All credentials below are made up for the test.
KEY = "AKIA" + "Q" * 16
TEXTS = [
    'password = "hunter22" and more',
    f"key {KEY} twice {KEY}",
    "é" * 10 + " token: abc",
    None,
    "",
    f"key {KEY} twice {KEY}",
    "0123456789abcdef01234567",
    "ſecret = abcdefgh",
]


def _docs(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, blob string")


def _spans(found):
    return {r.doc_id: [(f.kind, f.start, f.end) for f in r.findings] for r in found.collect()}


def test_spans_reach_every_copy(spark):
    docs = _docs(spark)
    got = _spans(findings_by_path(docs, scan_unseen(docs)))
    assert got[0] == [("assign", 0, 20)]
    assert got[1] == got[5] == [("access", 4, 24), ("access", 31, 51)]
    assert got[6] == [("hex", 0, 24)]
    assert got[2] == got[3] == got[4] == got[7] == []


def test_a_path_with_a_copied_and_a_unique_version(spark):
    rows = [(1, TEXTS[0]), (2, TEXTS[0]), (2, TEXTS[6]), (3, TEXTS[6])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ledger = scan_unseen(docs)
    assert ledger.count() == 2
    found = findings_by_path(docs, ledger).collect()
    assert sorted((r.doc_id, r.findings[0].kind) for r in found) == [(1, "assign"), (2, "assign"), (2, "hex"), (3, "hex")]


def test_only_unseen_pairs_are_scanned(spark):
    docs = _docs(spark)
    ledger = scan_unseen(docs)
    assert ledger.count() == 6  # null and empty text are one blob, the copies another
    assert scan_unseen(docs, ledger=ledger).count() == 0
    newer = (*RULES[1:], replace(RULES[0], version=2))
    again = scan_unseen(docs, rules=newer, ledger=ledger)
    assert {tuple(r.scanned) for r in again.collect()} == {("assign@2",)}
    assert again.count() == 6
    more = _docs(spark, [*TEXTS, "passwd=longenough"])
    assert scan_unseen(more, ledger=ledger).count() == 1
    assert _spans(findings_by_path(docs, ledger.unionByName(again), rules=newer))[0] == [("assign", 0, 20)]


def test_masking_keeps_rows_and_columns(spark):
    docs = _docs(spark)
    masked = mask_secrets(docs, scan_unseen(docs))
    got = {r.doc_id: r.text for r in masked.collect()}
    assert masked.columns == docs.columns and len(got) == len(TEXTS)
    assert got[0] == '[SECRET]" and more' and got[3] is None and got[5] == "key [SECRET] twice [SECRET]"


def test_empty_table_and_repeated_rows(spark):
    none = _docs(spark, [])
    assert findings_by_path(none, scan_unseen(none)).count() == 0
    twice = _docs(spark).union(_docs(spark))
    assert scan_unseen(twice).select("blob").distinct().count() == 6
    assert findings_by_path(twice, scan_unseen(twice)).count() == 2 * len(TEXTS)


def test_a_later_run_scans_only_new_texts(spark, scratch):
    ledger, first, second = (f"{scratch}/{name}" for name in ("ledger", "first", "second"))
    _docs(spark).write.parquet(f"{first}/documents.parquet")
    _docs(spark, [*TEXTS, "passwd=longenough"]).write.parquet(f"{second}/documents.parquet")
    rows = lambda folder: sorted(map(tuple, secret_spans(spark, folder, ledger).collect()))
    scanned = lambda: sorted(r["count"] for r in spark.read.parquet(ledger).groupBy("run").count().collect())
    found = rows(first)
    assert scanned() == [6]
    assert rows(first) == found and scanned() == [6]
    assert rows(second)[: len(TEXTS)] == found and scanned() == [1, 6]
