"""Secret scans with a ledger of blobs that were already scanned.

Every version of a text is a blob named by its SHA-256. The ledger records which
rules, in which version, have seen a blob and what they found. A scan reads the
text of one copy of each blob, applies only the rule versions that the ledger
lacks, and joins the findings back to every path that holds the blob. A stored
ledger serves later runs, which then scan only what is new.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.membership import possible_rows, remove_keys
from churnlens.llm.store import bound_batches, read_table, written
from churnlens.llm.word_hashes import small_batches
from churnlens.session import shared_path
from churnlens.sources.sinks import read_if_written

FINDINGS = "array<struct<start:int, end:int, rank:int, kind:string, rule:string>>"
LEDGER = f"blob binary, scanned array<string>, findings {FINDINGS}"
BATCH_CHARS = 4_000_000  # characters of text scanned before their findings are handed on


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches are secrets when ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule(
        "assign",
        r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", "AKIA[A-Z0-9]+", least=20),
    Rule("hex", "[0-9a-f]+", least=24),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{0,40}PRIVATE KEY-----)?"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("code_host_token", r"gh[pousr]_[A-Za-z0-9]+", least=40),
)
BASE_KINDS = ("assign", "access", "hex")


def blob_of(text: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256))


def _matcher(rule: Rule) -> re.Pattern:
    if (rule.pattern, rule.group) == ("[0-9a-f]+", 0):
        return re.compile("[0-9a-f]{%d,}" % rule.least)  # the same runs, without stopping at short ones
    return re.compile(rule.pattern)


def scan_unseen(
    versions: DataFrame, path: str = "doc_id", text: str = "text", rules: Sequence[Rule] = RULES, ledger: DataFrame | None = None
) -> DataFrame:
    """New ledger rows for the (blob, rule version) pairs that ``ledger`` lacks.

    A null text is the empty blob. Repeated rows, copies and null paths are
    scanned once per blob.
    """
    bound_batches(versions)
    keys = [r.key for r in rules]
    copies = versions.select(F.col(path).alias("at"), blob_of(text).alias("blob"))
    texts = versions.select(F.col(path).alias("at"), blob_of(text).alias("blob"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    firsts = copies.groupBy("blob").agg(F.min("at").alias("first"))
    if ledger is None:
        version = F.struct("at", "blob")  # a path may hold a copy in one version and a text of its own in another
        further = copies.join(firsts, "blob").where("at != first").select(version.alias("version"))
        todo = remove_keys(texts.withColumn("version", version), "version", written(further, "secret-copies")).withColumn("rules", F.lit(keys))
    else:
        seen = ledger.groupBy("blob").agg(F.flatten(F.collect_list("scanned")).alias("seen"))
        lacking = F.array_except(F.lit(keys), F.coalesce("seen", F.array().cast("array<string>")))
        unseen = firsts.join(seen, "blob", "left").withColumn("rules", lacking).where(F.size("rules") > 0)
        unseen = written(unseen.select("blob", "first", "rules"), "secret-unseen")
        todo = possible_rows(texts, "at", unseen, "first").join(unseen, "blob").where(F.col("at").eqNullSafe(F.col("first")))

    @F.pandas_udf(FINDINGS)
    def scan(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        matchers = {r.key: (rank, r, _matcher(r)) for rank, r in enumerate(rules)}
        for b in small_batches((pd.DataFrame({"text": t, "rules": r}) for t, r in batches), BATCH_CHARS):
            yield pd.Series(
                [
                    [
                        {"start": m.start(), "end": m.end(), "rank": rank, "kind": r.kind, "rule": r.key}
                        for rank, r, pattern in (matchers[k] for k in keys)
                        for m in pattern.finditer(t)
                        if m.end(r.group) - m.start(r.group) >= r.least
                    ]
                    for t, keys in zip(b.text, b.rules)
                ],
                dtype=object,
            )

    return todo.select("blob", F.col("rules").alias("scanned"), scan("body", "rules").alias("findings"))


def updated_ledger(
    versions: DataFrame, ledger_dir: str, path: str = "doc_id", text: str = "text", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Scan what the ledger stored in ``ledger_dir`` lacks, add it, and return the whole ledger.

    Each run adds a folder of its own and changes no other, so runs may overlap, and
    a stopped run leaves a ledger that is right, if shorter.
    """
    spark = versions.sparkSession
    known = read_if_written(spark, ledger_dir, LEDGER)
    scan_unseen(versions, path, text, rules, known).write.parquet(os.path.join(ledger_dir, f"run={uuid.uuid4().hex}"))
    return spark.read.schema(LEDGER).parquet(ledger_dir).drop("run")


def findings_by_path(
    versions: DataFrame, ledger: DataFrame, path: str = "doc_id", text: str = "text", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Every path with all findings of its blob under the current rule versions, in text order."""
    current = F.array(*[F.lit(r.key) for r in rules])
    found = (
        ledger.where(F.size("findings") > 0)
        .select("blob", F.explode("findings").alias("f"))
        .where(F.array_contains(current, F.col("f.rule")))
        .groupBy("blob")
        .agg(F.sort_array(F.collect_set("f")).alias("findings"))
    )
    none = F.array().cast(FINDINGS)
    return (
        versions.select(path, blob_of(text).alias("blob"))
        .join(found, "blob", "left")
        .select(path, "blob", F.coalesce("findings", none).alias("findings"))
    )


def _listed(findings: Column) -> Column:
    return F.array_join(
        F.transform(findings, lambda f: F.concat_ws(":", f.kind, f.start.cast("string"), f.end.cast("string"))), ","
    )


def secret_spans(spark: SparkSession, data_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Secrets of every document: counts per base kind, their digest, and all spans.

    The ledger is kept in ``ledger_dir``, by default under the shared folder of the
    session, and a later run scans only texts and rule versions that it lacks.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = findings_by_path(docs, updated_ledger(docs, ledger_dir or shared_path(spark, "llm", "secret-ledger")))
    base = F.filter("findings", lambda f: f.kind.isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("findings", lambda f: f.kind == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("findings")).alias("spans"),
    )


def mask_secrets(docs: DataFrame, ledger: DataFrame, text: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """Replace every secret in ``text`` by ``mask``; rows without one stay as they are."""
    bound_batches(docs)
    marked = findings_by_path(docs, ledger, "doc_id", text).where(F.size("findings") > 0)
    spans = written(marked.groupBy("blob").agg(F.first("findings").alias("findings_")), "secret-spans")

    @F.pandas_udf("string")
    def masked(texts: pd.Series, found: pd.Series) -> pd.Series:
        def one(t: str, spans) -> str:
            parts, at = [], 0
            for s in spans:
                if s["start"] >= at:
                    parts += [t[at : s["start"]], mask]
                at = max(at, s["end"])
            return "".join([*parts, t[at:]])

        return pd.Series([one(t, s) for t, s in zip(texts, found)], dtype=object)

    spans = spans.withColumnRenamed("blob", "blob_")
    named = docs.withColumn("blob_", blob_of(text))
    hit = possible_rows(named, "blob_", spans).join(spans, "blob_").withColumn(text, masked(text, "findings_"))
    return remove_keys(named, "blob_", spans).select(*docs.columns).unionByName(hit.select(*docs.columns))
