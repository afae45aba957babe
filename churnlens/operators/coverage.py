"""Interval coverage lookups without pairing intervals with points.

Questions such as "did this customer have a live contract in this month" or
"what allowance did the customer's active plans give that month" join many
intervals (contracts) to many points (facts) of the same customer. Pairing
them grows with contracts x facts per customer, which explodes for a hot
corporate account.

Instead each interval becomes +v at its first position and -v just after its
last, events are summed per (customer, position), the point keys are reduced
to distinct (customer, position), and both are unioned and scanned once per
customer in position order: the running sum at a point is the total of the
intervals covering it. Per customer the window sees at most its distinct
event positions plus its distinct point positions (months or days), however
many contracts and facts it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def coverage_at(events: DataFrame, points: DataFrame, key: str, pos: str, values: Sequence[str]) -> DataFrame:
    """Running sums of ``values`` of the events at each distinct point.

    ``events`` has ``key, pos, *values`` (deltas); ``points`` has ``key, pos``
    and any other columns, which are kept. Returns the points with one column
    per value: the sum of all deltas at positions on or before the point.
    """
    values = list(values)
    summed = events.groupBy(key, pos).agg(*[F.sum(v).alias(v) for v in values])
    keys = points.select(key, pos).distinct()
    unioned = summed.withColumn("_is_point", F.lit(0)).unionByName(
        keys.select(key, pos, *[F.lit(0).cast(summed.schema[v].dataType).alias(v) for v in values]).withColumn(
            "_is_point", F.lit(1)
        )
    )
    w = Window.partitionBy(key).orderBy(pos, "_is_point").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = unioned.select(key, pos, "_is_point", *[F.sum(v).over(w).alias(v) for v in values])
    covered = scanned.where(F.col("_is_point") == 1).drop("_is_point")
    return points.join(covered, on=[key, pos], how="left")
