"""Time arithmetic on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(numerator: Column, denominator: int) -> Column:
    """Integer division rounded towards minus infinity, in exact long arithmetic."""
    rem = F.pmod(numerator, F.lit(denominator))
    return ((numerator - rem) / F.lit(denominator)).cast("long")


def wall_clock_micros(c: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a zone-less timestamp, read from its
    calendar fields. Unlike a cast to a zoned timestamp, this never depends on the
    session time zone, so a daylight-saving switch cannot shift a difference."""
    col = _col(c)
    day_micros = F.unix_date(F.to_date(col)).cast("long") * F.lit(MICROS_PER_DAY)
    clock = (F.hour(col).cast("long") * F.lit(3600) + F.minute(col).cast("long") * F.lit(60)) * F.lit(1_000_000)
    seconds = (F.date_part(F.lit("SECOND"), col) * F.lit(1_000_000)).cast("long")
    return day_micros + clock + seconds


def from_wall_clock_micros(micros: Column) -> Column:
    """The zone-less timestamp that ``wall_clock_micros`` turns into ``micros``."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    seconds = (micros.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return epoch + F.make_dt_interval(secs=seconds)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Exact microseconds from ``start`` to ``end`` (zone-less timestamps)."""
    return wall_clock_micros(end) - wall_clock_micros(start)


def days_to_deliver(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``, rounded down: 23:00 to 01:00 next day is 0,
    one hour before is -1. Null when either side is null."""
    return floor_div(micros_between(start, end), MICROS_PER_DAY)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Exact seconds from ``start`` to ``end`` as a double (fractions kept)."""
    return micros_between(start, end).cast("double") / F.lit(1e6)


def timestamp_offset(c: Column | str, days: int = 0, hours: int = 0) -> Column:
    """Add whole days and hours. Zone-less time, so a day is always 24 hours."""
    return _col(c) + F.make_dt_interval(F.lit(days), F.lit(hours))


def timestamp_iso(c: Column | str) -> Column:
    """ISO 8601 text ``YYYY-MM-DDTHH:MM:SS``; fractions of a second are dropped."""
    return F.date_format(_col(c), "yyyy-MM-dd'T'HH:mm:ss")


# A calendar-valid date, optionally followed by 'T' or one space and a time.
_DATE_TEXT = r"^(\d{4}-\d{2}-\d{2})([T ](\d{2}):(\d{2}):(\d{2}))?\z"


def valid_date_prefix(c: Column | str) -> Column:
    """The date part of text reading as YYYY-MM-DD, optionally followed by T or one
    space and HH:MM:SS, when both parts are valid; null for anything else."""
    col = _col(c)
    matches = col.rlike(_DATE_TEXT)
    day = F.try_to_date(F.regexp_extract(col, _DATE_TEXT, 1), "yyyy-MM-dd")
    has_time = F.regexp_extract(col, _DATE_TEXT, 2) != ""
    hh = F.regexp_extract(col, _DATE_TEXT, 3).cast("int")
    mm = F.regexp_extract(col, _DATE_TEXT, 4).cast("int")
    ss = F.regexp_extract(col, _DATE_TEXT, 5).cast("int")
    time_ok = (~has_time) | ((hh <= 23) & (mm <= 59) & (ss <= 59))
    return F.when(matches & time_ok, day)


_TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?\z"


def parse_timestamp_text(c: Column | str, column_name: str) -> Column:
    """Parse ``YYYY-MM-DD[T| ]HH:MM:SS[.ffffff]`` or a bare date into a zone-less
    timestamp; null stays null and any other text fails the query, naming the value."""
    col = _col(c)
    parsed = F.when(col.rlike(_TIMESTAMP_TEXT), col.try_cast("timestamp_ntz"))
    return F.when(col.isNull(), F.lit(None).cast("timestamp_ntz")).when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparseable timestamp in {column_name}: "), col)).cast("timestamp_ntz"),
    ).otherwise(parsed)
