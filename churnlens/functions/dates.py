"""Date and month expressions.

Dates arrive as hand-typed text. The lenient parser accepts an ISO calendar
date, optionally followed by a time of day that is dropped, and turns
everything else into null instead of failing the job (Spark runs in ANSI mode,
where a plain ``to_date`` throws on bad input).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens.functions.text import col_of, strip_ws

_ISO_DATE_WITH_OPTIONAL_TIME = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?)?$"
)


def parse_date_lenient(c: Column | str, fmt: str | None = None) -> Column:
    """Text to date; junk, impossible dates (2023-02-30) and blanks become null.

    With ``fmt`` given, the stripped text is parsed with that pattern instead of
    the ISO rule.
    """
    text = strip_ws(c)
    if fmt is not None:
        return F.try_to_date(text, fmt)
    day = F.regexp_extract(text, _ISO_DATE_WITH_OPTIONAL_TIME, 1)
    return F.try_to_date(F.nullif(day, F.lit("")), "yyyy-MM-dd")


def month_start(d: Column | str) -> Column:
    """First day of the date's month (the floor of a date to months)."""
    return F.trunc(col_of(d), "month")


def month_start_on_or_after(d: Column | str) -> Column:
    """First month start that is on or after the date (the ceiling to months)."""
    d = col_of(d)
    return F.date_add(F.last_day(F.date_sub(d, 1)), 1)


def next_month(m: Column | str) -> Column:
    return F.add_months(col_of(m), 1)


def month_label(d: Column | str) -> Column:
    """yyyy-MM text of a date."""
    return F.date_format(col_of(d), "yyyy-MM")


def month_from_label(label: Column | str) -> Column:
    """First day of the month of a yyyy-MM label."""
    return F.try_to_date(F.concat(col_of(label), F.lit("-01")), "yyyy-MM-dd")


def parse_billing_month(c: Column | str) -> Column:
    """Normalise a billing month to yyyy-MM.

    Accepts yyyy-MM, yyyy/MM, MM/yyyy and yyyyMM after stripping white space,
    with a month from 01 to 12. Anything else is null. Text that is yyyy-MM
    already is taken as it is. For the rest, one rewrite puts every accepted shape
    into yyyy-MM (groups of the branch that did not match add nothing), and one
    match validates the result.
    """
    text = col_of(c)
    t = strip_ws(text)
    shapes = r"^([0-9]{4})[-/]?([0-9]{2})$|^([0-9]{2})/([0-9]{4})$"
    normalised = F.regexp_replace(t, shapes, "$1$4-$2$3")
    month = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"
    return F.when(text.rlike(month), text).when(normalised.rlike(month), normalised)


def month_sequence(lo: Column, hi: Column) -> Column:
    """Array of month starts from ``lo`` to ``hi`` inclusive; null when inverted or missing.

    ``sequence`` throws on inverted bounds, and CASE evaluates only the chosen branch.
    """
    return F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH")))
