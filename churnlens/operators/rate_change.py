"""What moved the churn rate from one month to the next.

The overall rate is the mean of the segments' rates weighted by their shares of
the opening base. Its change therefore splits, without a remainder, into what
each segment's own rate did (at its mean share) and what a shift of the base
towards or away from the segment did (at its mean distance from the overall rate).

Cancellations count only if the contract was in the opening base, or the
shares and rates would not add up to the overall rate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.dates import month_from_label, month_label, month_sequence, month_start, month_start_on_or_after, next_month
from churnlens.functions.metrics import ratio, round_half_even

DIGITS = 8


def base_changes(contracts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Changes of the opening base (``entram``) and losses from it (``perdidos``) per segment and month.

    Every segment also has a row without a month, so one that never had a base is known too.
    """
    first, end = month_start_on_or_after("data_inicio"), month_start("data_cancelamento")
    based = end.isNull() | (first <= end)

    def event(month: Column, base: int, lost: int) -> Column:
        return F.struct(month.alias("mes"), F.lit(base).alias("entram"), F.lit(lost).alias("perdidos"))

    events = F.array(
        event(F.when(based, first), 1, 0), event(F.when(based, next_month(end)), -1, 0), event(F.when(based, end), 0, 1),
        event(F.lit(None).cast("date"), 0, 0),
    )
    return sum_changes(contracts.select(*by, F.inline(events)), by)


def sum_changes(changes: DataFrame, by: Sequence[str]) -> DataFrame:
    return changes.groupBy(*by, "mes").agg(F.sum("entram").alias("entram"), F.sum("perdidos").alias("perdidos"))


def explain_changes(changes: DataFrame, bands: DataFrame, first_month: Column, last_month: Column) -> DataFrame:
    """Rate and mix effect of every segment in every month that follows one with an opening base.

    ``changes`` has the columns of ``base_changes`` for ``dimensao`` and
    ``segmento``. Contracts move between tenure bands, so ``bands`` has the
    opening base and the losses themselves: ``mes``, ``base`` and ``perdidos``.
    """
    keys = ["dimensao", "segmento"]
    counted = changes.withColumn("base", F.lit(0)).unionByName(
        bands.select(*keys, month_from_label("mes").alias("mes"), F.lit(0).alias("entram"), "perdidos", "base")
    )
    grid = counted.select(*keys).distinct().select("*", F.explode(month_sequence(first_month, last_month)).alias("mes"))
    filled = grid.join(counted.where("mes is not null"), [*keys, "mes"], "left").fillna(0, ["entram", "perdidos", "base"])
    by_month = Window.partitionBy(*keys).orderBy("mes")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = filled.select(*keys, "mes", (F.col("base") + F.sum("entram").over(so_far)).alias("b1"), F.col("perdidos").alias("c1"))

    whole = Window.partitionBy("dimensao", "mes")
    pairs = levels.select("*", F.lag("b1").over(by_month).alias("b0"), F.lag("c1").over(by_month).alias("c0")).select(
        "*", *[F.sum(c).over(whole).alias(f"total_{c}") for c in ("b0", "c0", "b1", "c1")]
    ).where("total_b0 > 0 and total_b1 > 0")
    own = [ratio(f"c{i}", f"b{i}") for i in (0, 1)]
    r0, r1 = F.coalesce(*own, F.lit(0.0)), F.coalesce(*own[::-1], F.lit(0.0))
    w0, w1 = (ratio(f"b{i}", f"total_b{i}") for i in (0, 1))
    overall = ratio("total_c0", "total_b0") + ratio("total_c1", "total_b1")
    return pairs.select(
        month_label("mes").alias("mes"),
        *keys,
        round_half_even((w0 + w1) / 2 * (r1 - r0), DIGITS).alias("efeito_taxa"),
        round_half_even((w1 - w0) * (r0 + r1 - overall) / 2, DIGITS).alias("efeito_mistura"),
    ).orderBy("mes", *keys)
