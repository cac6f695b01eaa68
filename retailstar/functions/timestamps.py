"""Purchase-time parsing.

Purchase times land as ISO-8601 local-time text: a date, ``T`` or a space,
a time, an optional fraction of up to six digits and an optional zone offset.
The parsed value is the UTC wall time as a ``timestamp_ntz``: an offset such as
``-03:00`` is applied, text without one is taken as UTC.  Unreadable or
impossible text (``2026-02-30``, ``not a date``) gives NULL rather than an
error, so the row is kept.

The result does not depend on the session time zone: text without an offset
is parsed with an explicit ``Z`` and the instant is turned into wall time by
adding its epoch microseconds to the epoch, all in built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_LOCAL_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_zone_offset(text) -> Column:
    """True when readable-looking text ends in a zone offset or ``Z``."""
    return _col(text).rlike(ZONE_SUFFIX)


def parse_purchase_time(text) -> Column:
    """ISO-8601 text to UTC wall time (``timestamp_ntz``), NULL when unreadable."""
    t = _col(text)
    zoned = F.when(t.rlike(ZONE_SUFFIX), t).otherwise(F.concat(t, F.lit("Z")))
    instant = F.when(t.rlike(ISO_LOCAL_TIME), F.try_to_timestamp(zoned))
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def order_date(ts) -> Column:
    """Calendar date of a parsed purchase time."""
    return F.to_date(_col(ts))


def partition_text(day) -> Column:
    """A date as ``yyyy-MM-dd`` text, the fact's partition value; NULL stays NULL."""
    return F.date_format(_col(day), "yyyy-MM-dd")
