"""Monthly subscriber flow per tenure band.

A contract's age on the first day M of a calendar month is the number of days
from its start to M. In the month of its start the contract falls in the first
band (its activation month); after that it moves through the bands as it ages,
and cancelled contracts keep ageing. The tenure report counts, per month and
band: the opening base (active at M), cancellations of contracts that were in
the opening base, and activations (always in the first band). A month-band pair
is reported when any contract row falls in it, even with all counts zero.

Instead of a contracts x months panel, each contract row emits, per band, the
month range in which it is present in the band and the part of that range in
which it is also active, as +1/-1 events; running sums over the small
months x bands table then give presence and opening base.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.bands import LONGEST_AGE, TENURE_BANDS, Band, band_label_of, band_ordinal
from churnlens.functions.dates import (
    month_label,
    month_sequence,
    month_start,
    month_start_on_or_after,
    next_month,
)
from churnlens.operators.flow import flow_metrics, last_month

_FIELDS = ("faixa", "mes", "d_pres", "d_base", "d_canc", "d_ativ")


def _ev(band: int, month: Column, d_pres=0, d_base=0, d_canc=0, d_act=0, band_col: Column | None = None) -> Column:
    return F.struct(
        (band_col if band_col is not None else F.lit(band)).alias("faixa"),
        month.alias("mes"),
        F.lit(d_pres).alias("d_pres"),
        F.lit(d_base).alias("d_base"),
        F.lit(d_canc).alias("d_canc"),
        F.lit(d_act).alias("d_ativ"),
    )


def tenure_events(start: str = "data_inicio", end: str = "data_cancelamento", bands: Sequence[Band] = TENURE_BANDS) -> Column:
    """Events of one contract row for the tenure report; empty without a start."""
    s, e = F.col(start), F.col(end)
    active_from = month_start_on_or_after(s)
    active_to = month_start(e)  # null: still active
    events = []
    ranges = []
    for band in bands:
        # Months whose first day M has lo <= M - s <= hi; the first band also
        # holds the start month itself, apart when it takes no ages right after it.
        pres_from = month_start_on_or_after(F.date_add(s, min(band.lo, LONGEST_AGE)))
        pres_to = month_start(F.date_add(s, band.hi)) if band.hi is not None else F.lit(None).cast("date")
        if band.ordinal == 0 and band.lo > 1:
            ranges.append((band, month_start(s), month_start(s)))
        elif band.ordinal == 0:
            pres_from = month_start(s)
        ranges.append((band, pres_from, pres_to))
    for band, pres_from, pres_to in ranges:
        events.append(_ev(band.ordinal, pres_from, d_pres=1))
        events.append(_ev(band.ordinal, F.when(pres_to.isNotNull(), next_month(pres_to)), d_pres=-1))
        base_from = F.greatest(pres_from, active_from)
        base_to = F.least(pres_to, active_to)  # least skips nulls: null only when both are open
        non_empty = base_to.isNull() | (base_from <= base_to)
        events.append(_ev(band.ordinal, F.when(non_empty, base_from), d_base=1))
        events.append(_ev(band.ordinal, F.when(non_empty & base_to.isNotNull(), next_month(base_to)), d_base=-1))
    # A cancellation counts when the contract was in the opening base of the
    # cancellation month; its band is the band it is in on that month's first day.
    cancel_band = F.when(active_to == month_start(s), F.lit(0)).otherwise(band_ordinal(F.datediff(active_to, s), bands))
    events.append(
        _ev(0, F.when(active_from <= active_to, active_to), d_canc=1, band_col=cancel_band)
    )
    events.append(_ev(0, month_start(s), d_act=1))
    # Every month above derives from the start, so a row without one has no event.
    return F.filter(F.array(*events), lambda ev: ev["mes"].isNotNull())


def tenure_flow(parsed_contracts: DataFrame, bands: Sequence[Band] = TENURE_BANDS, today=None) -> DataFrame:
    """Flow metrics per calendar month and tenure band, in month and band order."""
    exploded = parsed_contracts.select(F.explode(tenure_events(bands=bands)).alias("ev")).select(
        *[F.col("ev")[f].alias(f) for f in _FIELDS]
    )
    events = exploded.groupBy("faixa", "mes").agg(*[F.sum(f).alias(f) for f in _FIELDS[2:]])

    # The calendar is the one of the monthly report: first start month to last
    # cancellation month, over every row.
    bounds = parsed_contracts.agg(
        month_start(F.min("data_inicio")).alias("lo"),
        month_start(F.max("data_cancelamento")).alias("hi"),
    )
    lo, hi = bounds.select("lo").scalar(), last_month(bounds.select("hi").scalar(), today)
    grid = bounds.select(F.explode(month_sequence(lo, hi)).alias("mes")).select(
        "mes", F.explode(F.array(*[F.lit(b.ordinal) for b in bands])).alias("faixa")
    )
    joined = grid.join(events, on=["faixa", "mes"], how="left").fillna(0, subset=list(_FIELDS[2:]))
    running = Window.partitionBy("faixa").orderBy("mes").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = joined.select(
        "faixa",
        "mes",
        F.sum("d_pres").over(running).alias("presentes"),
        F.sum("d_base").over(running).cast("bigint").alias("base"),
        F.col("d_canc").cast("bigint").alias("canc"),
        F.col("d_ativ").cast("bigint").alias("ativ"),
    ).where(F.col("presentes") > 0)
    return counted.orderBy("mes", "faixa").select(
        month_label("mes").alias("mes"),
        band_label_of("faixa", bands).alias("faixa_tempo_de_casa"),
        *flow_metrics(F.col("base"), F.col("canc"), F.col("ativ")),
    )
