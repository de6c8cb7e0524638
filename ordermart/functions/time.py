"""Wall-clock time expressions.

Times in the exports are text without a zone.  They are parsed to
``TIMESTAMP_NTZ`` and every calendar field is taken from the wall-clock value
itself (``year``, ``month``, ``dayofweek`` and ``hour`` of an NTZ value do not
depend on the session time zone), so results are the same in every session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted time text: a calendar date, optionally followed by a space and a
# time of day, with blanks allowed around it.
_WALLCLOCK = r"^\s*(\d{4}-\d{2}-\d{2}(?: \d{2}:\d{2}:\d{2})?)\s*$"

# Full English weekday names, Monday first (the order used for sorting).
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

_SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wallclock(text: Column | str) -> Column:
    """Parse export time text into ``TIMESTAMP_NTZ``; anything unreadable is NULL.

    Text parses when, after trimming blanks, it is a real calendar date
    ``YYYY-MM-DD`` optionally followed by a space and a valid ``HH:MM:SS``.
    A date alone means midnight.  ``2020-02-30``, month 13, hour 24, second
    60, year 0000, other layouts, empty text and NULL all give NULL; the row
    itself is never dropped.
    """
    t = F.regexp_extract(_col(text), _WALLCLOCK, 1)
    return F.when(t.substr(1, 4) != F.lit("0000"), t.try_cast("timestamp_ntz"))


def day_span(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``: floor of elapsed seconds / 86400.

    26 hours is 1 day and minus 2 hours is -1 day.  NULL if either is NULL.
    """
    secs = F.timestamp_diff("SECOND", _col(start), _col(end))
    return F.floor(secs / F.lit(_SECONDS_PER_DAY)).cast("bigint")


def month_label(ts: Column | str) -> Column:
    """``yyyy-MM`` of a wall-clock time, NULL when the time is NULL."""
    t = _col(ts)
    return F.when(t.isNotNull(), F.format_string("%04d-%02d", F.year(t), F.month(t)))


def weekday_name(ts: Column | str) -> Column:
    """Full English weekday name of a wall-clock time ('Monday' ... 'Sunday')."""
    # dayofweek: 1 = Sunday ... 7 = Saturday
    t = _col(ts)
    names = F.array(*[F.lit(d) for d in ("Sunday",) + WEEKDAYS[:6]])
    return F.when(t.isNotNull(), F.element_at(names, F.dayofweek(t)))


def weekday_rank(name: Column | str) -> Column:
    """Position of a weekday name in the week, Monday = 1 ... Sunday = 7."""
    return F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), _col(name)).cast("int")


def half_label(month: Column | str) -> Column:
    """Half-year of a ``yyyy-MM`` label, such as ``2020-H2``; NULL stays NULL."""
    m = _col(month)
    half = F.when(m.substr(6, 2).cast("int") <= 6, F.lit("H1")).otherwise(F.lit("H2"))
    return F.when(m.isNotNull(), F.concat(m.substr(1, 4), F.lit("-"), half))


def first_by(value: Column | str, order: Column | str) -> Column:
    """First non-NULL ``value`` in ``order`` (file order), as an aggregate.

    ``min_by`` skips rows whose ordering key is NULL, so masking the key where
    the value is NULL yields the first present value, not a leading NULL.  It
    is a declarative aggregate with a two-field buffer, so it combines map-side
    and needs constant memory per group.
    """
    v = _col(value)
    return F.min_by(v, F.when(v.isNotNull(), _col(order)))
