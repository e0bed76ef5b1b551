from datetime import date

import pytest

from tests.building import at, march_date
from tests.comparing import collect_rows
from viewledger.functions.dates import DayRange, parse_day, utc_date, week_start
from viewledger.functions.durations import with_duration
from viewledger.functions.tags import parse_tags

UNPARSEABLE_DURATIONS = ("PT", "P1DT2H", "PT1.5S", " PT5S", "pt5s", "\nPT5S", "")

DURATIONS = [
    ("PT12M34S", 754, "12:34", "full_length"),
    ("PT1H12M54S", 4374, "1:12:54", "full_length"),
    ("PT3M", 180, "3:00", "short"),
    ("PT3M1S", 181, "3:01", "full_length"),
    ("PT1H", 3600, "1:00:00", "full_length"),
    ("PT0H5M", 300, "5:00", "full_length"),
    ("PT100S", 100, "0:100", "short"),
    ("PT75M", 4500, "75:00", "full_length"),
    ("PT2M1.5S", 120, "2:00", "short"),
    ("PT5Sjunk", 5, "0:05", "short"),
    ("PT5S3M", 5, "0:05", "short"),
    *((text, 0, "0:00", "short") for text in UNPARSEABLE_DURATIONS),
]


def test_with_duration_parses_prefix_without_normalizing_units(spark):
    df = spark.createDataFrame([case[:1] for case in DURATIONS], "duration_text string")
    assert collect_rows(with_duration(df)) == DURATIONS


def test_with_duration_returns_null_on_bigint_overflow(spark):
    df = spark.createDataFrame(
        [(f"PT{'9' * n}H",) for n in (17, 30)], "duration_text string"
    )
    assert (
        collect_rows(with_duration(df), "duration_seconds", "video_type")
        == [(None, None)] * 2
    )


def test_parse_tags_lowercases_trims_deduplicates_and_drops_blanks(spark):
    df = spark.createDataFrame(
        [(" Spark ,spark,,ÖL,\tx, ",), ("",), (None,)], "tags string"
    )
    assert collect_rows(df.select(parse_tags())) == [
        (["spark", "öl", "\tx"],),
        ([],),
        (None,),
    ]


@pytest.mark.parametrize(
    "text", ["20250301", "2025-3-1", "2025-02-30", "2025-03-01 ", "2025-W09"]
)
def test_parse_day_rejects_invalid_dates_and_formats(text):
    with pytest.raises(ValueError):
        parse_day(text)


def test_day_range_is_inclusive_and_empty_when_reversed(spark):
    valid_range = DayRange(march_date(1), march_date(2))
    reversed_range = DayRange(march_date(2), march_date(1))
    assert valid_range.days == [march_date(1), march_date(2)]
    assert collect_rows(valid_range.calendar(spark)) == [
        (march_date(1),),
        (march_date(2),),
    ]
    assert reversed_range.days == collect_rows(reversed_range.calendar(spark)) == []


def test_utc_date_and_week_start_ignore_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "America/Denver"})
    timestamps = [(at(3),), (at(3, seconds=-0.000001),), (at(-20147, seconds=-0.5),)]
    dates_df = spark.createDataFrame(timestamps, "t timestamp").select(
        utc_date("t").alias("day")
    )
    assert collect_rows(dates_df.select("day", week_start("day"))) == [
        (march_date(3), march_date(3)),
        (march_date(2), date(2025, 2, 24)),
        (date(1969, 12, 31), date(1969, 12, 29)),
    ]
