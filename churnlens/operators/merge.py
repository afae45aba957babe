"""Current-state contracts keyed by contract id.

A contract can arrive more than once: as exact copies, or as an earlier
'ativo' snapshot followed by its cancellation. The current row of a contract
is the one with a parsed cancellation date, else one whose status is
'cancelado', else any; remaining ties go to the greatest raw row, comparing
columns in table order with nulls lowest.

That rule is a maximum over a struct (priority, raw columns), so merging is a
single hash aggregate with partial aggregation, and it is associative,
commutative and idempotent: merging batches one after another, in any order
or again, gives the same table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.dates import parse_date_lenient
from churnlens.functions.text import normalize_status, strip_ws

RAW_CONTRACT_COLUMNS = (
    "contrato_id",
    "customer_id",
    "plano_id",
    "data_inicio",
    "data_cancelamento",
    "fidelidade_meses",
    "status",
    "motivo_cancelamento",
)


def current_priority() -> Column:
    """2 for a parsed cancellation date, 1 for a 'cancelado' status, else 0."""
    return (
        F.when(parse_date_lenient("data_cancelamento").isNotNull(), F.lit(2))
        .when(normalize_status("status") == "cancelado", F.lit(1))
        .otherwise(F.lit(0))
    )


def _kept(df: DataFrame) -> DataFrame:
    """Reduce raw contract rows (with a ``prioridade`` column) to one per contrato_id."""
    row = F.struct(F.col("prioridade"), *[F.col(c) for c in RAW_CONTRACT_COLUMNS])
    return (
        df.groupBy("contrato_id")
        .agg(F.max(row).alias("kept"))
        .select(F.col("kept.prioridade").alias("prioridade"), *[F.col(f"kept.{c}").alias(c) for c in RAW_CONTRACT_COLUMNS])
    )


def merge_raw_contracts(raw: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Merge raw contract rows, and optionally an existing merged raw table, by contract id.

    Returns the kept raw rows with their ``prioridade``; ``typed_current`` turns
    them into the typed current-state table.
    """
    batch = raw.select(*RAW_CONTRACT_COLUMNS).withColumn("prioridade", current_priority())
    if existing is not None:
        batch = batch.unionByName(existing.select("prioridade", *RAW_CONTRACT_COLUMNS))
    return _kept(batch)


def typed_current(kept_raw: DataFrame) -> DataFrame:
    """The typed current-state columns of merged raw rows."""
    return kept_raw.select(
        "contrato_id",
        "customer_id",
        "plano_id",
        parse_date_lenient("data_inicio").alias("data_inicio"),
        parse_date_lenient("data_cancelamento").alias("data_cancelamento"),
        "fidelidade_meses",
        normalize_status("status").alias("status"),
        "motivo_cancelamento",
    )


def current_contracts(raw: DataFrame) -> DataFrame:
    """One typed current-state row per contrato_id."""
    return typed_current(merge_raw_contracts(raw))


CUSTOMER_TRACKED = ("estado", "cidade")
CUSTOMER_COLUMNS = ("customer_id", "nome", "idade", "genero", "cidade", "estado", "tipo_residencia", "renda_estimada")


def _places(rows: DataFrame, *more: F.Column) -> DataFrame:
    """Per customer, the set of tracked values among its rows."""
    return rows.groupBy("customer_id").agg(F.sort_array(F.collect_set(F.struct(*CUSTOMER_TRACKED))).alias("lugares"), *more)


def merge_customer_dimension(existing: DataFrame | None, batch: DataFrame, load_date) -> DataFrame:
    """Type-2 customer dimension: a customer arriving with another state or city closes
    its current version on ``load_date`` and opens a new one.

    A load may list a customer twice with different places, and nothing says which
    is newer. All its distinct rows are then current together, flagged
    ``ambiguo``, until a load with other places closes them. A customer whose
    places are unchanged takes over the other columns as delivered. Exact copies
    are one row, and a customer missing from a load stays as it is.
    """
    load = F.lit(load_date).cast("date")
    rows = batch.select(*CUSTOMER_COLUMNS).distinct()
    incoming = _places(rows, (F.count(F.lit(1)) > 1).alias("ambiguo"))
    if existing is None:
        since = incoming.select("customer_id", "ambiguo", load.alias("valido_de"))
        return _current(rows, since)
    current = existing.where("atual")
    before = _places(current, F.min("valido_de").alias("valido_de")).withColumnRenamed("lugares", "antes")
    paired = incoming.join(before, "customer_id", "left")
    same = F.col("antes").eqNullSafe(F.col("lugares"))
    since = paired.select("customer_id", "ambiguo", F.when(same, F.col("valido_de")).otherwise(load).alias("valido_de"))
    moved = paired.where(F.col("antes").isNotNull() & ~same).select("customer_id")
    closed = current.join(moved, "customer_id", "left_semi").withColumns({"valido_ate": load, "atual": F.lit(False)})
    missing = current.join(incoming, "customer_id", "left_anti")
    parts = [existing.where("not atual"), missing, closed, _current(rows, since)]
    return reduce(DataFrame.unionByName, parts)


def _current(rows: DataFrame, since: DataFrame) -> DataFrame:
    return rows.join(since, "customer_id").select(
        *CUSTOMER_COLUMNS, "valido_de", F.lit(None).cast("date").alias("valido_ate"), F.lit(True).alias("atual"), "ambiguo"
    )


def apply_customer_delivery(history: DataFrame | None, delivered: DataFrame, number: int) -> DataFrame:
    """Numbered versions of each customer after delivery ``number``, which has one row per customer.

    A customer delivered with another state or city closes its current version
    and opens the next; any other takes over the delivered values. Case and outer
    white space make no difference, and null is a place of its own. Closed versions
    never change, and customers that are missing stay as they are. Applying a
    delivery again changes nothing.
    """
    columns = ("customer_id", "versao", *CUSTOMER_COLUMNS[1:], "carga_inicio", "carga_fim", "atual")
    kinds = {"versao": "int", "carga_inicio": "int", "carga_fim": "int", "atual": "boolean"}

    def version(side: str, **known: Column) -> Column:
        return F.struct(
            *[F.col(f"{side}.{c}").alias(c) for c in CUSTOMER_COLUMNS],
            *[known.get(k, F.col(f"antes.{k}")).cast(kinds[k]).alias(k) for k in kinds],
        )

    opened = {"carga_inicio": F.lit(number), "carga_fim": F.lit(None), "atual": F.lit(True)}
    rows = delivered.select(*CUSTOMER_COLUMNS, F.lit(True).alias("chegou")).alias("agora")
    if history is None:
        return rows.withColumns({k: c.cast(kinds[k]) for k, c in {"versao": F.lit(1), **opened}.items()}).select(*columns)
    current = history.where("atual").alias("antes")
    pairs = current.join(rows, F.col("antes.customer_id").eqNullSafe(F.col("agora.customer_id")), "full")
    stays = [F.lower(strip_ws(f"antes.{c}")).eqNullSafe(F.lower(strip_ws(f"agora.{c}"))) for c in CUSTOMER_TRACKED]
    versions = (
        F.when(F.col("agora.chegou").isNull(), F.array(version("antes")))
        .when(F.col("antes.versao").isNull(), F.array(version("agora", versao=F.lit(1), **opened)))
        .when(reduce(Column.__and__, stays), F.array(version("agora")))
        .otherwise(F.array(
            version("antes", carga_fim=F.lit(number), atual=F.lit(False)),
            version("agora", versao=F.col("antes.versao") + 1, **opened),
        ))
    )
    return history.where("not atual").unionByName(pairs.select(F.inline(versions))).select(*columns)
