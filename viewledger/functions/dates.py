"""Date and timestamp helpers. All use UTC, regardless of the session time zone."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400


def parse_day(text: str) -> date:
    """Parse a YYYY-MM-DD date, raising ``ValueError`` for any other format."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"Expected a date as YYYY-MM-DD, got {text!r}")
    return date.fromisoformat(text)


def to_timestamp(value: date | datetime) -> datetime:
    """Return a timezone-aware datetime, treating dates as midnight and naive values as UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    return value if value.tzinfo else value.replace(tzinfo=timezone.utc)


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range, empty if ``start`` is after ``end``."""

    start: date
    end: date

    @classmethod
    def parse(cls, start: str, end: str) -> DayRange:
        return cls(parse_day(start), parse_day(end))

    @property
    def days(self) -> list[date]:
        return [
            self.start + timedelta(n) for n in range((self.end - self.start).days + 1)
        ]

    def holds(self, column: str) -> Column:
        return F.col(column).between(self.start, self.end)

    def as_array(self) -> Column:
        if self.start > self.end:
            return F.array().cast("array<date>")
        return F.sequence(F.lit(self.start), F.lit(self.end))

    def calendar(self, spark: SparkSession, column: str = "snapshot_date") -> DataFrame:
        """Return a DataFrame with one row per date in the range."""
        return spark.range(0, 1, 1, 1).select(F.explode(self.as_array()).alias(column))


def time_bucket(timestamp_col: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the epoch."""
    return F.expr(f"floor(unix_seconds({timestamp_col}) / {bucket_seconds})")


def elapsed_exceeds(seconds: int, start_col: str, end_col: str) -> Column:
    """Check whether the elapsed time exceeds ``seconds``, with microsecond precision."""
    return F.expr(
        f"unix_micros({end_col}) - unix_micros({start_col}) > {seconds * MICROS_PER_SECOND}"
    )


def utc_date(timestamp_col: str) -> Column:
    return F.date_from_unix_date(
        time_bucket(timestamp_col, SECONDS_PER_DAY).cast("int")
    )


def week_start(date_col: str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(date_col, F.weekday(date_col))
