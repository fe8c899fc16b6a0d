"""Surrogate keys of the star schema.

Every key except the calendar ones is the lower-case hex MD5 of its parts
joined by a vertical bar.  A NULL part makes the whole key NULL, so callers
that want a missing value to hash like an empty one coalesce it first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "|"


def hash_key(*parts: Column | str) -> Column:
    """MD5 hex of the parts joined by '|'; NULL if any part is NULL."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    joined: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            joined.append(F.lit(KEY_SEPARATOR))
        joined.append(c)
    return F.md5(F.concat(*joined))


def listen_time_text(ts: Column | str) -> Column:
    """Text form of a listen time used inside ``listen_id``.

    ``yyyy-MM-dd HH:mm:ss.ffffff+00`` in UTC with a whole-second fraction
    dropped, or else trailing ``000`` of a millisecond fraction dropped.
    Needs a UTC session time zone.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    full = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    seconds = F.substring_index(full, ".", 1)
    fraction = F.substring_index(full, ".", -1)
    trimmed = (
        F.when(fraction == F.lit("000000"), seconds)
        .when(fraction.endswith("000"), F.concat(seconds, F.lit("."), F.substring(fraction, 1, 3)))
        .otherwise(full)
    )
    return F.concat(trimmed, F.lit("+00"))


def date_key(d: Column | str) -> Column:
    """A date as the integer yyyymmdd."""
    c = F.col(d) if isinstance(d, str) else d
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("long")


def time_key(hour: Column | str, minute: Column | str) -> Column:
    """A minute of the day as hour * 100 + minute."""
    h = F.col(hour) if isinstance(hour, str) else hour
    m = F.col(minute) if isinstance(minute, str) else minute
    return (h * 100 + m).cast("long")


def short_key(*ids: str) -> Column:
    """Several ids as one value of 16 bytes, for joins and groups that move many
    rows. NULL and empty ids differ."""
    return F.unhex(F.md5(F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("-")) for c in ids])))
