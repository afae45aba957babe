"""Revenue movements and missing invoices per customer and month.

Invoices and contracts are reduced to one row per customer and month before
anything else, so an account with a large share of them costs as much as any
other from there on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.dates import month_from_label, month_label, month_sequence, month_start, next_month

MOVEMENTS = ("receita_nova", "receita_retorno", "expansao", "contracao", "receita_perdida")
GROUPS = ("clientes_novos", "clientes_retorno", "clientes_perdidos")


def _calendar(months: DataFrame) -> tuple[Column, Column]:
    bounds = months.agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    return bounds.select("lo").scalar(), bounds.select("hi").scalar()


def revenue_bridge(invoices: DataFrame) -> DataFrame:
    """What new, returning, growing, shrinking and lost customers add to each month's billed revenue.

    Each billed customer-month is a movement of its own month and, when the
    customer isn't billed in the next one, a loss of that next month.
    """
    amount = F.bround(F.coalesce(F.sum(F.col("valor_fatura").cast("decimal(38,6)")), F.lit(0)), 2).cast("decimal(38,2)")
    billed = invoices.groupBy("customer_id", month_from_label("mes").alias("m")).agg(amount.alias("valor"))
    lo, hi = _calendar(billed)
    order = Window.partitionBy("customer_id").orderBy("m")
    steps = billed.select(
        "m", "valor",
        F.lag("m").over(order).alias("antes"), F.lag("valor").over(order).alias("valor_antes"), F.lead("m").over(order).alias("depois"),
    )
    value, before, follows = F.col("valor"), F.col("valor_antes"), next_month("antes") == F.col("m")
    kind = (
        F.when(F.col("antes").isNull(), "receita_nova")
        .when(~follows, "receita_retorno")
        .when(value >= before, "expansao")
        .otherwise("contracao")
    )
    lost = F.col("depois").isNull() | (F.col("depois") != next_month("m"))
    moves = F.array(
        F.struct(F.col("m"), kind.alias("tipo"), F.when(follows, F.abs(value - before)).otherwise(value).alias("delta"), value.alias("receita")),
        F.struct(
            F.when(lost, next_month("m")).alias("m"), F.lit("receita_perdida").alias("tipo"), value.alias("delta"), F.lit(0).cast("decimal(38,2)").alias("receita")
        ),
    )
    of = lambda tipo: F.col("tipo") == tipo
    monthly = (
        steps.select(F.inline(moves)).groupBy("m")
        .agg(
            F.sum("receita").alias("receita"),
            *[F.sum(F.when(of(k), F.col("delta"))).alias(k) for k in MOVEMENTS],
            *[F.count_if(of(k)).alias(n) for k, n in zip(("receita_nova", "receita_retorno", "receita_perdida"), GROUPS)],
        )
    )
    months = billed.sparkSession.range(1).select(F.explode(month_sequence(lo, hi)).alias("m"))
    money = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
    # One row per calendar month, so a window over all of them is small.
    full = months.join(monthly, "m", "left").withColumn("receita_anterior", F.lag("receita").over(Window.orderBy("m")))
    return full.select(
        month_label("m").alias("mes"),
        *[money(c) for c in ("receita_anterior", *MOVEMENTS, "receita")],
        *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in GROUPS],
    ).orderBy("mes")


def unbilled_months(current: DataFrame, invoices: DataFrame) -> DataFrame:
    """Customer-months with fewer invoices than live contracts.

    Starts and ends of contracts are summed per customer and month; the running
    sum holds from one change to the next, so contracts never meet invoices row
    by row.
    """
    billed = invoices.groupBy("customer_id", month_from_label("mes").alias("m")).agg(F.count("*").alias("faturas"))
    lo, hi = _calendar(billed)
    start, end = F.col("data_inicio"), F.col("data_cancelamento")
    changes = F.array(
        F.struct(month_start(start).alias("m"), F.lit(1).alias("d")),
        F.struct(next_month(month_start(end)).alias("m"), F.lit(-1).alias("d")),
    )
    changed = (
        current.where(start.isNotNull() & (end.isNull() | (end >= start)))
        .select("customer_id", F.inline(changes)).where("m is not null")
        .groupBy("customer_id", "m").agg(F.sum("d").alias("d"))
    )
    order = Window.partitionBy("customer_id").orderBy("m")
    held = changed.select(
        "customer_id", "m", F.sum("d").over(order).alias("vivos"), F.add_months(F.lead("m").over(order), -1).alias("ate")
    ).where("vivos > 0")
    # One row per customer and month already, so invoices are looked up, not added up with it.
    live = held.select("customer_id", F.explode(month_sequence(F.greatest("m", lo), F.least("ate", hi))).alias("m"), "vivos")
    paid = billed.withColumnRenamed("customer_id", "pagador").withColumnRenamed("m", "pago")
    same = F.col("customer_id").eqNullSafe(F.col("pagador")) & (F.col("m") == F.col("pago"))
    counts = live.join(paid, same, "left").select(
        "customer_id", "m", F.col("vivos").alias("contratos_vivos"), F.coalesce("faturas", F.lit(0)).alias("faturas")
    )
    return counts.where("contratos_vivos > faturas").select(
        "customer_id", month_label("m").alias("mes"), "contratos_vivos", "faturas", (F.col("contratos_vivos") - F.col("faturas")).alias("faltantes")
    )
