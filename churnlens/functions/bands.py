"""Tenure bands.

Ages in days are binned right-closed: 0-30, 31-90, 91-180 and 181 or more.
Each band is stored as a label plus an ordinal, so reports can group on the
ordinal and sort in band order rather than alphabetically.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens.functions.text import col_of


@dataclass(frozen=True)
class Band:
    ordinal: int
    label: str
    lo: int
    hi: int | None  # None: no upper end


# Tenure bands of the flow report: labels and inclusive day ranges.
TENURE_BANDS = (
    Band(0, "0-30 dias", 0, 30),
    Band(1, "31-90 dias", 31, 90),
    Band(2, "91-180 dias", 91, 180),
    Band(3, "180+ dias", 181, None),
)

# No two dates of the years 1 to 9999 are further apart.
LONGEST_AGE = 3_652_058


def bands_between(edges: Sequence[int], labels: Sequence[str]) -> tuple[Band, ...]:
    """Bands of ages above one edge and up to the next, one label each.

    Ages are never negative, and age 0 belongs to the month of the start, which
    is always in the first band.
    """
    if len(labels) != len(edges) - 1 or len(set(labels)) != len(labels):
        raise ValueError("there must be one distinct label per interval between edges")
    if any(a >= b for a, b in zip(edges, edges[1:])):
        raise ValueError("edges must ascend")
    return tuple(
        Band(i, label, max(lo + 1, min(i, 1)), max(hi, 0) if hi < LONGEST_AGE else None)
        for i, (label, lo, hi) in enumerate(zip(labels, edges, edges[1:]))
    )


TENURE_LABELS = tuple(b.label for b in TENURE_BANDS)


def band_ordinal(days: Column | str, bands=TENURE_BANDS) -> Column:
    """Ordinal of the band holding ``days``; null for null or out-of-range ages."""
    d = col_of(days)
    expr = None
    for b in bands:
        cond = d >= b.lo if b.hi is None else d.between(b.lo, b.hi)
        expr = F.when(cond, F.lit(b.ordinal)) if expr is None else expr.when(cond, F.lit(b.ordinal))
    return expr


def band_label_of(ordinal: Column | str, bands=TENURE_BANDS) -> Column:
    """Label for a band ordinal; null for null, for which ``element_at`` alone may take any element."""
    at = col_of(ordinal)
    return F.when(at.isNotNull(), F.element_at(F.array(*[F.lit(b.label) for b in bands]), at + 1))


def tenure_band(days: Column | str, bands=TENURE_BANDS) -> Column:
    """Label of the band holding ``days``; null outside every band."""
    return band_label_of(band_ordinal(days, bands), bands)
