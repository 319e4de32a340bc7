"""Reading-time expressions.

Sensors write ``event_time`` as ISO-8601 text, but producers disagree on the
details.  The accepted shape is ``YYYY-MM-DD``, then ``T`` or a space, then
``HH:MM``, ``HH:MM:SS`` or ``HH:MM:SS.f`` with 1-6 fraction digits, optionally
followed by ``Z`` or ``+HH:MM``/``-HH:MM``.  The suffix is ignored: the written
wall-clock time is kept.  A date alone means midnight.  Anything else,
including impossible dates such as February 30th, has no time.

All expressions here are pure Spark SQL and do not depend on the session
time zone: casts of text to ``timestamp_ntz`` and back never shift values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Group 1 is the date, group 2 the optional clock part, group 3 the optional suffix.
WALL_CLOCK_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?)"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)

# A text that begins with a calendar date.
CALENDAR_DATE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Group 4 is the same text without its suffix.
_WITHOUT_SUFFIX = r"^(?=" + WALL_CLOCK_PATTERN[1:] + r")(.{10,26}?)(?:Z|[+-][0-9]{2}:[0-9]{2})?\z"

# Rush hours: 8-10 in the morning and 17-19 in the evening, both ends included.
RUSH_HOURS = (8, 9, 10, 17, 18, 19)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(text="event_time") -> Column:
    """Reading time as ``timestamp_ntz``, or NULL when the text has no valid time.

    The shape is checked with a regular expression; the calendar (month
    lengths, leap years, hours below 24, seconds below 60) by a cast,
    which yields NULL for impossible values and for the empty text of a wrong shape.
    """
    return F.regexp_extract(_col(text), _WITHOUT_SUFFIX, 4).try_cast("timestamp_ntz")


_MICROS_PER_DAY = 86_400_000_000


def epoch_micros(ts) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock ``timestamp_ntz``, as a bigint.

    Computed from the value's date and clock fields only, so no session time
    zone (and no daylight-saving gap) can shift it.
    """
    t = _col(ts)
    days = F.unix_date(F.to_date(t)).cast("long")
    clock = (
        F.hour(t).cast("long") * 3_600_000_000
        + F.minute(t).cast("long") * 60_000_000
        + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")
    )
    return days * _MICROS_PER_DAY + clock


def from_epoch_micros(us) -> Column:
    """The wall-clock ``timestamp_ntz`` a microsecond count from 1970-01-01 00:00 denotes."""
    u = _col(us).cast("long")
    days = F.floor(u / _MICROS_PER_DAY).cast("long")
    rest = u - days * _MICROS_PER_DAY
    d = F.date_from_unix_date(days.cast("int"))
    return F.make_timestamp_ntz(
        F.year(d),
        F.month(d),
        F.dayofmonth(d),
        F.floor(rest / 3_600_000_000).cast("int"),
        (F.floor(rest / 60_000_000) % 60).cast("int"),
        ((rest % 60_000_000) / F.lit(1_000_000)).cast("decimal(8,6)"),
    )


def time_suffix(text="event_time") -> Column:
    """The ``Z`` or offset suffix of a well-shaped time text, NULL when absent."""
    t = _col(text)
    s = F.regexp_extract(t, WALL_CLOCK_PATTERN, 3)
    return F.when(t.rlike(WALL_CLOCK_PATTERN) & (s != ""), s)


def instant_epoch_micros(text="event_time") -> Column:
    """Epoch microseconds of the instant a time text denotes.

    No suffix or ``Z`` means UTC; a ``+HH:MM``/``-HH:MM`` offset is subtracted.
    """
    local = epoch_micros(wall_clock(text))
    suffix = time_suffix(text)
    sign = F.when(F.substring(suffix, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = (
        F.substring(suffix, 2, 2).cast("int") * 60 + F.substring(suffix, 5, 2).cast("int")
    ) * sign
    offset_minutes = F.when(suffix.isNull() | (suffix == "Z"), F.lit(0)).otherwise(minutes)
    return local - offset_minutes.cast("long") * 60_000_000


def iso_text(ts) -> Column:
    """ISO-8601 text of a ``timestamp_ntz``: ``YYYY-MM-DDTHH:MM:SS`` plus a
    six-digit fraction only when the fraction is not zero."""
    s = F.regexp_replace(_col(ts).cast("string"), " ", "T")
    return F.when(F.instr(s, ".") > 0, F.rpad(s, 26, "0")).otherwise(s)


def event_date_text(text="event_time") -> Column:
    """Text of ``event_time`` before its first upper-case ``T``; the whole text without one."""
    return F.substring_index(_col(text), "T", 1)


def filing_date(text="event_time") -> Column:
    """The calendar date that a time text begins with, NULL if it begins otherwise.

    Names the folders of readings.  Unlike the date text it has few values: a time written
    with a space, or as a number of seconds, would make a folder for each reading.
    """
    return F.nullif(F.regexp_extract(_col(text), CALENDAR_DATE, 0), F.lit(""))


def is_rush_hour(ts) -> Column:
    """True in rush hour, false otherwise, NULL without a time."""
    return F.hour(_col(ts)).isin(*RUSH_HOURS)
