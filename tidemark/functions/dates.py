"""Dates, time-of-day keys and the retention cutoff.

Legacy extracts carry dates as ``yyyyMMdd`` text. Two readings are used:

* :func:`safe_compact_date` for filters and calendar lookups, where blank or
  zero text is 0001-01-01 and malformed text is the sentinel 1111-11-11;
* :func:`strict_compact_datetime` for stored values, where malformed text fails
  the job instead of storing a wrong date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored for a missing datetime.
MISSING_DATETIME = dt.datetime(1, 1, 1)
# Date given to legacy date text that does not parse.
BAD_DATE = dt.date(1111, 11, 11)


def datetime_literal(value: dt.datetime) -> Column:
    """A datetime as a ``timestamp_ntz`` literal, whatever the session's time zone.

    The literal is made from text: a Python datetime would pass through the time
    zones of the Python process and of the session.
    """
    return F.expr(f"TIMESTAMP_NTZ'{value.replace(tzinfo=None).isoformat(sep=' ')}'")


def missing_datetime() -> Column:
    """The year-0001 datetime sentinel as a ``timestamp_ntz`` literal."""
    return F.expr("TIMESTAMP_NTZ'0001-01-01 00:00:00'")


def missing_date() -> Column:
    """0001-01-01 as a date literal."""
    return F.expr("DATE'0001-01-01'")


def bad_date() -> Column:
    """1111-11-11 as a date literal."""
    return F.expr("DATE'1111-11-11'")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(ts: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def time_key(ts: Column | str) -> Column:
    """12-hour clock text 'hh:mm:ss AM' of a timestamp; fractions are cut off."""
    ts = _col(ts).cast("timestamp_ntz")
    hour = F.hour(ts)
    parts = [F.lpad(n.cast("string"), 2, "0") for n in (F.pmod(hour + 11, F.lit(12)) + 1, F.minute(ts), F.second(ts))]
    return F.concat(F.concat_ws(":", *parts), F.when(hour < 12, " AM").otherwise(" PM"))


def second_of_day(ts: Column | str) -> Column:
    """Whole seconds since midnight of a timestamp."""
    ts = _col(ts).cast("timestamp_ntz")
    return F.hour(ts) * 3_600 + F.minute(ts) * 60 + F.second(ts)


def clock_seconds(c: Column | str) -> Column:
    """The second of the day whose :func:`time_key` is this text, NULL for any other text."""
    c = _col(c)
    hour, minute, second = (F.substring(c, start, 2).try_cast("int") for start in (1, 4, 7))
    seconds = F.pmod(hour, F.lit(12)) * 3_600 + minute * 60 + second + F.when(c.endswith("PM"), 43_200).otherwise(0)
    return F.when(time_key(micros_to_wall_clock(seconds.cast("long") * 1_000_000)) == c, seconds)


def is_blank_date_text(c: Column | str) -> Column:
    """NULL, empty or only '0' characters."""
    c = _col(c)
    return c.isNull() | (F.ltrim(c, F.lit("0")) == "")


def compact_date(c: Column | str) -> Column:
    """The calendar date of exactly eight digits ``yyyyMMdd``, NULL for any other text.

    The text is cast in its ISO form, which takes a fraction of the time of
    parsing it with a date pattern."""
    c = _col(c)
    iso = F.concat_ws("-", F.substring(c, 1, 4), F.substring(c, 5, 2), F.substring(c, 7, 2))
    return F.when(c.rlike(r"^[0-9]{8}\z"), iso.try_cast("date"))


def is_valid_compact_date(c: Column | str) -> Column:
    """Exactly eight digits forming a real calendar date ``yyyyMMdd``."""
    return compact_date(c).isNotNull()


def safe_compact_date(c: Column | str) -> Column:
    """Blank or zero text gives 0001-01-01; malformed text gives 1111-11-11."""
    c = _col(c)
    return F.when(is_blank_date_text(c), missing_date()).otherwise(F.coalesce(compact_date(c), bad_date()))


def strict_compact_datetime(c: Column | str, column_name: str = "date") -> Column:
    """Midnight of a ``yyyyMMdd`` date; blank gives year 0001; malformed text fails."""
    c = _col(c)
    malformed = F.raise_error(F.concat(F.lit(f"malformed yyyyMMdd text in {column_name}: "), c))
    return F.when(is_blank_date_text(c), missing_datetime()).otherwise(
        F.coalesce(compact_date(c).cast("timestamp_ntz"), malformed.cast("timestamp_ntz"))
    )


def retention_cutoff(as_of: dt.datetime | dt.date, years: int = 7) -> dt.date:
    """1 January of the year ``years`` before ``as_of``'s year."""
    return dt.date(as_of.year - years, 1, 1)


def load_clock(as_of: dt.datetime | None = None) -> Column:
    """One load time for a whole statement, as a ``timestamp_ntz`` literal."""
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return datetime_literal(as_of)


def wall_clock_micros(c: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a zoneless time, in any session time zone."""
    c = F.col(c) if isinstance(c, str) else c
    seconds = F.datediff(c, F.lit("1970-01-01")).cast("long") * 86_400 + F.hour(c) * 3_600 + F.minute(c) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")


def micros_to_wall_clock(c: Column) -> Column:
    """The zoneless time that lies the given microseconds after 1970-01-01 00:00:00."""
    seconds = (c.cast("decimal(20, 0)") / 1_000_000).cast("decimal(18, 6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
