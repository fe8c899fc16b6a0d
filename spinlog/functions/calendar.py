"""Calendar and time-of-day attributes of listens (UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def month_name(d: Column | str) -> Column:
    """Full English month name, e.g. 'January'."""
    return F.date_format(_c(d), "MMMM")


def weekday_name(d: Column | str) -> Column:
    """Full English weekday name, e.g. 'Monday'."""
    return F.date_format(_c(d), "EEEE")


def is_weekend(d: Column | str) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(_c(d)).isin(1, 7)


def time_period(hour: Column | str) -> Column:
    """Part of the day by inclusive hours: 5-11 Morning, 12-16 Afternoon,
    17-20 Evening, every other hour Night."""
    h = _c(hour)
    return (
        F.when(h.between(5, 11), F.lit("Morning"))
        .when(h.between(12, 16), F.lit("Afternoon"))
        .when(h.between(17, 20), F.lit("Evening"))
        .otherwise(F.lit("Night"))
    )


def percent(part: Column | str, total: Column | str) -> Column:
    """100 * part / total rounded half away from zero to two places; 0 when
    the total is 0 or NULL."""
    p, t = _c(part), _c(total)
    return F.when(t > 0, F.round(p.cast("double") * 100.0 / t.cast("double"), 2)).otherwise(F.lit(0.0))
