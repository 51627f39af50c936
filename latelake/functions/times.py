"""Time expressions that do not depend on the session time zone.

Event times are wall-clock values without a zone (``TIMESTAMP_NTZ``).  Only
operations that never consult the session zone are used here: parsing with a
fixed pattern, ``to_date``, ``hour``, ``datediff``, ``timestamp_add`` and
plain subtraction.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO local time with 'T' between date and time and an optional fraction of
# up to six digits.
EVENT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"

_EPOCH = "1970-01-01 00:00:00"


def ntz(text: str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal, folded to a constant so scans can push it down."""
    return F.lit(text).cast("timestamp_ntz")


def parse_event_time(text: Column) -> Column:
    """Parse ISO event-time text strictly to ``TIMESTAMP_NTZ``.

    A blank may stand in for the 'T'.  Microseconds are kept.  Text that does
    not parse fails the query instead of becoming NULL, whatever the session's
    ANSI setting; NULL text stays NULL.
    """
    parsed = F.to_timestamp_ntz(F.translate(text, " ", "T"), F.lit(EVENT_TIME_PATTERN))
    bad = text.isNotNull() & parsed.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit("unparseable event time: "), text))
                  ).otherwise(parsed)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as ``DECIMAL(18,6)``, exact to the microsecond."""
    return (end - start).cast("decimal(18,6)")


def add_seconds(ts: Column, seconds) -> Column:
    """``ts`` plus a whole number of seconds (negative moves back)."""
    if not isinstance(seconds, Column):
        seconds = F.lit(seconds)
    return F.timestamp_add("SECOND", seconds, ts)


def add_micros(ts: Column, micros: Column) -> Column:
    """``ts`` plus an exact number of microseconds."""
    return F.timestamp_add("MICROSECOND", micros, ts)


def hour_boundaries_crossed(start: Column, end: Column) -> Column:
    """Clock-hour boundaries crossed from ``start`` to ``end``.

    ``(days between the dates) * 24 + hour(end) - hour(start)``, so
    10:59:50 -> 11:00:10 counts 1 although only 20 seconds pass.
    """
    return (F.datediff(F.to_date(end), F.to_date(start)) * 24
            + F.hour(end) - F.hour(start))


def epoch_instant(ts: Column) -> Column:
    """A ``TIMESTAMP`` holding the same microseconds since 1970 as ``ts``.

    Streaming watermarks need an instant type; converting through epoch
    microseconds (instead of the session zone) keeps every gap exact, even
    across daylight-saving changes.
    """
    micros = (seconds_between(ntz(_EPOCH), ts) * F.lit(1_000_000)).cast("long")
    return F.timestamp_micros(micros)
