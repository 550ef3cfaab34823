"""Time rules: ISO-8601 wall-clock parsing, calendar-day ages and the text
forms that timestamps take in the metric store and in reports.

All timestamps are zone-less (``TIMESTAMP_NTZ``).  Nothing here depends on
the session time zone.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 as the tracker writes it: date, 'T', time, a 1-6 digit fraction
# and a UTC offset (+hhmm, -hhmm, +hh:mm, -hh:mm or Z).
ISO_WITH_FRACTION_AND_OFFSET = (
    r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}(Z|[+-]\d{2}:?\d{2})\z"
)
# 'YYYY-MM-DD HH:MM:SS' at the start of a text.
STORED_TIME_PREFIX = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wall_clock(c: Column | str) -> Column:
    """Wall-clock timestamp of tracker ISO text; the offset is dropped, not applied.

    Text that lacks the fraction or the offset, or names an impossible date,
    gives NULL.
    """
    c = _col(c)
    return F.when(
        c.rlike(ISO_WITH_FRACTION_AND_OFFSET),
        F.substring(c, 1, 19).try_cast("timestamp_ntz"),
    )


def wall_clock_text(ts: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS' of a whole-second timestamp."""
    return F.substring(_col(ts).cast("string"), 1, 19)


def metric_time_text(ts: Column | str) -> Column:
    """Timestamp as stored in the metric table: 'YYYY-MM-DD HH:MM:SS.0000000'."""
    return F.concat(wall_clock_text(ts), F.lit(".0000000"))


def display_datetime(text: Column | str) -> Column:
    """Report display form 'M/d/yyyy h:mm AM|PM' of stored timestamp text.

    Built from date parts rather than ``date_format`` so that the session
    time zone (and its daylight-saving gaps) can never shift the value.
    NULL when the first 19 characters are not a valid time.
    """
    text = _col(text)
    ts = F.when(
        text.rlike(STORED_TIME_PREFIX),
        F.substring(text, 1, 19).try_cast("timestamp_ntz"),
    )
    hour = F.hour(ts)
    hour12 = ((hour + F.lit(11)) % F.lit(12)) + F.lit(1)
    return F.when(
        ts.isNotNull(),
        F.concat(
            F.month(ts).cast("string"), F.lit("/"),
            F.dayofmonth(ts).cast("string"), F.lit("/"),
            F.lpad(F.year(ts).cast("string"), 4, "0"), F.lit(" "),
            hour12.cast("string"), F.lit(":"),
            F.lpad(F.minute(ts).cast("string"), 2, "0"), F.lit(" "),
            F.when(hour < 12, F.lit("AM")).otherwise(F.lit("PM")),
        ),
    )


@dataclass(frozen=True)
class AsOf:
    """The evaluation time of a metric run.

    ``age(t)`` is the number of midnights between ``t`` and ``as_of``.  Age
    thresholds are turned into plain range predicates on the raw column so
    that they reach the Parquet scan as pushed filters.
    """

    moment: _dt.datetime

    @classmethod
    def of(cls, value: "AsOf | str | _dt.datetime") -> "AsOf":
        if isinstance(value, AsOf):
            return value
        if isinstance(value, _dt.datetime):
            return cls(value.replace(tzinfo=None))
        return cls(_dt.datetime.fromisoformat(str(value)))

    @property
    def day(self) -> _dt.date:
        return self.moment.date()

    def timestamp(self) -> Column:
        """The run time as a TIMESTAMP_NTZ literal."""
        return F.lit(self.moment.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")

    def date(self) -> Column:
        return F.lit(self.day.isoformat()).cast("date")

    def _midnight(self, days_before: int) -> Column:
        d = self.day - _dt.timedelta(days=days_before)
        return F.lit(d.isoformat() + " 00:00:00").cast("timestamp_ntz")

    def at_least_days_old(self, c: Column | str, days: int) -> Column:
        """``age(c) >= days``, written as ``c < midnight(as_of) - (days - 1)``."""
        return _col(c) < self._midnight(days - 1)

    def within_days(self, c: Column | str, days: int) -> Column:
        """``age(c) <= days`` (later times included), as ``c >= midnight(as_of) - days``."""
        return _col(c) >= self._midnight(days)


def age_days(as_of: AsOf, c: Column | str) -> Column:
    """Calendar days from the date of ``c`` to the date of ``as_of``."""
    return F.datediff(as_of.date(), _col(c))


def _second_of_day(c: Column) -> Column:
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.date_part(F.lit("SECOND"), c)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` as a decimal, by the clock: no day is longer than another."""
    start, end = _col(start), _col(end)
    return F.datediff(end, start) * F.lit(86_400) + _second_of_day(end) - _second_of_day(start)
