"""Monthly subscriber flow from per-contract deltas.

The flow of a month M (first day M, last day L) is defined over every contract
row: the opening base counts rows with start <= M and no cancellation or one on
or after M; cancellations count rows cancelled in M..L whatever their start;
activations count rows started in M..L.

Crossing every contract with every month would cost contracts x months rows.
Instead each contract row emits at most four events:

* base +1 at the first month start on or after its start, and base -1 one month
  after the month of its cancellation (only if that range is non-empty);
* one cancellation in the month of its cancellation date;
* one activation in the month of its start.

Events are summed per segment and month with a map-side partial aggregate, so a
hot segment or customer costs one row per task, and the opening base is the
running sum of base events over a small months x segments table. A row whose
dates give no event still marks its segment as present (a null-month event), so
every segment that occurs gets its dense row of zeros.

The calendar runs from the month of the earliest start to the month of the
latest cancellation over all rows, null segments included, and is empty when
either bound is missing or they are inverted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.dates import (
    month_label,
    month_sequence,
    month_start,
    month_start_on_or_after,
    next_month,
)
from churnlens.functions.metrics import churn_rate, net_adds, net_growth_rate

METRIC_COLUMNS = (
    "base_ativos_inicio",
    "cancelamentos",
    "novas_ativacoes",
    "net_adds",
    "taxa_churn",
    "taxa_crescimento_liquido",
)

_EVENT_FIELDS = ("mes", "d_base", "d_canc", "d_ativ")


def _event(month: Column, d_base: int, d_canc: int, d_act: int) -> Column:
    return F.struct(
        month.alias("mes"),
        F.lit(d_base).alias("d_base"),
        F.lit(d_canc).alias("d_canc"),
        F.lit(d_act).alias("d_ativ"),
    )


def flow_events(start: Column | str = "data_inicio", end: Column | str = "data_cancelamento") -> Column:
    """Array of (month, base delta, cancellation, activation) events of one contract row."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    first_base = month_start_on_or_after(s)
    end_month = month_start(e)
    in_base = s.isNotNull() & (e.isNull() | (first_base <= end_month))
    events = F.array(
        _event(F.when(in_base, first_base), 1, 0, 0),
        _event(F.when(in_base, next_month(end_month)), -1, 0, 0),
        _event(end_month, 0, 1, 0),
        _event(month_start(s), 0, 0, 1),
    )
    dated = F.filter(events, lambda ev: ev["mes"].isNotNull())
    marker = F.array(_event(F.lit(None).cast("date"), 0, 0, 0))
    return F.when(F.size(dated) > 0, dated).otherwise(marker)


def aggregate_flow_events(contracts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the flow events of parsed contract rows per segment and month.

    Returns ``*by, mes, d_base, d_canc, d_ativ``; ``mes`` is null for rows that
    only mark a segment as present.
    """
    by = list(by)
    exploded = contracts.select(*by, F.explode(flow_events()).alias("ev")).select(
        *by, *[F.col("ev")[f].alias(f) for f in _EVENT_FIELDS]
    )
    return exploded.groupBy(*by, "mes").agg(
        F.sum("d_base").alias("d_base"),
        F.sum("d_canc").alias("d_canc"),
        F.sum("d_ativ").alias("d_ativ"),
    )


def calendar_bounds(events: DataFrame) -> DataFrame:
    """One row: the first activation month and the last cancellation month."""
    return events.agg(
        F.min(F.when(F.col("d_ativ") > 0, F.col("mes"))).alias("lo"),
        F.max(F.when(F.col("d_canc") > 0, F.col("mes"))).alias("hi"),
    )


def last_month(cancelled: Column, today=None) -> Column:
    """The last cancellation month, else the month of ``today`` where that is given."""
    return cancelled if today is None else F.coalesce(cancelled, month_start(F.lit(today).cast("date")))


def flow_metrics(base: Column | str, cancelled: Column | str, new: Column | str) -> list[Column]:
    """The six metric columns from the three counts."""
    base, cancelled, new = (F.col(c) if isinstance(c, str) else c for c in (base, cancelled, new))
    net = net_adds(new, cancelled)
    return [
        base.alias("base_ativos_inicio"),
        cancelled.alias("cancelamentos"),
        new.alias("novas_ativacoes"),
        net.alias("net_adds"),
        churn_rate(cancelled, base).alias("taxa_churn"),
        net_growth_rate(net, base).alias("taxa_crescimento_liquido"),
    ]


def flow_report_from_events(events: DataFrame, by: Sequence[str] = (), end_month: Column | None = None, today=None) -> DataFrame:
    """Dense months x segments flow report from aggregated events.

    Rows whose segment has a null value count in the calendar bounds only.
    ``end_month`` overrides the last calendar month (a date column of the
    bounds row, or a literal); ``today`` ends the calendar when nothing was cancelled.
    """
    by = list(by)
    bounds = calendar_bounds(events)
    lo = bounds.select("lo").scalar()
    hi = end_month if end_month is not None else last_month(bounds.select("hi").scalar(), today)

    present = events
    for c in by:
        present = present.where(F.col(c).isNotNull())

    if by:
        segments = present.select(*by).distinct()
        grid = segments.select(*by, F.explode(month_sequence(lo, hi)).alias("mes"))
    else:
        grid = bounds.select(F.explode(month_sequence(lo, hi)).alias("mes"))

    dated = present.where(F.col("mes").isNotNull())
    joined = grid.join(dated, on=[*by, "mes"], how="left").fillna(0, subset=["d_base", "d_canc", "d_ativ"])
    running = Window.partitionBy(*by).orderBy("mes").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_base = joined.withColumn("base", F.sum("d_base").over(running))
    return with_base.select(
        month_label("mes").alias("mes"),
        *by,
        *flow_metrics(F.col("base").cast("bigint"), F.col("d_canc").cast("bigint"), F.col("d_ativ").cast("bigint")),
    ).orderBy("mes", *by)


def monthly_flow(parsed_contracts: DataFrame, today=None) -> DataFrame:
    """Six flow metrics per calendar month over all contract rows."""
    return flow_report_from_events(aggregate_flow_events(parsed_contracts), today=today)


def segment_flow(parsed_contracts: DataFrame, by: Sequence[str], today=None) -> DataFrame:
    """Flow metrics per calendar month and any fixed contract attributes.

    A segment is a combination of values that occurs with no null among them;
    rows with a null segment value count only in the calendar bounds.
    """
    return flow_report_from_events(aggregate_flow_events(parsed_contracts, by), by, today=today)
