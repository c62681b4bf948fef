"""Date parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c) -> Column:
    """A DATE when the text is a real calendar day written exactly yyyy-MM-dd.

    Other layouts, signed years, impossible days (2021-02-30), blanks and NULL
    give NULL.
    """
    return _unsigned(c, F.try_to_date(_col(c), "yyyy-MM-dd"))


def _unsigned(c, parsed: Column) -> Column:
    """The parsed date if its text begins with a digit; the parser also takes years with a sign."""
    return F.when(_col(c).rlike(r"\A[0-9]"), parsed)


def parse_export_date(c) -> Column:
    """Date of an archive-export ``Date/Time`` cell.

    Accepted layouts: ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm`` (time dropped) and
    ``yyyy/MM/dd``.  Anything else is NULL.
    """
    c = _col(c)
    with_time = F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm"))
    return _unsigned(c, F.coalesce(
        F.try_to_date(c, "yyyy-MM-dd"),
        F.when(with_time.isNotNull(), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")),
        F.try_to_date(c, "yyyy/MM/dd"),
    ))


def add_calendar_parts(df, date_col: str = "date", day_of_year: bool = False):
    """Append ``year``, ``month`` and ``day`` (and optionally ``day_of_year``)."""
    d = F.col(date_col)
    parts = {"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)}
    if day_of_year:
        parts["day_of_year"] = F.dayofyear(d)
    return df.withColumns(parts)


def month_label(month_number) -> Column:
    """Three-letter English month name (Jan to Dec) of a month number 1..12."""
    return F.monthname(F.make_date(F.lit(2000), _col(month_number), F.lit(1)))
