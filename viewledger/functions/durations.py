"""Parse the ISO 8601 video durations returned by the catalog service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORT = "short"
FULL_LENGTH = "full_length"

# Maximum duration of a short, and a regex capturing the leading hours, minutes and seconds.
SHORT_MAX_SECONDS = 180
DURATION_PATTERN = r"^PT(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?"


def video_type(seconds_col: str) -> Column:
    """Classify a video as short or full-length by duration. Return null for a null duration."""
    duration = F.col(seconds_col)
    return F.when(duration <= SHORT_MAX_SECONDS, SHORT).when(
        duration.isNotNull(), FULL_LENGTH
    )


def with_duration(df: DataFrame, duration_col: str = "duration_text") -> DataFrame:
    """Add duration_seconds, duration_formatted and video_type.

    Parts are shown as written, so 'PT90S' is '0:90'. Text that doesn't begin with 'PT', a day
    part included, has length 0. A length too great for a bigint is null.
    """
    hours, minutes, seconds = (
        f"try_cast('0' || regexp_extract({duration_col}, r'{DURATION_PATTERN}', {group}) AS bigint)"
        for group in (1, 2, 3)
    )
    return (
        df.selectExpr("*", f"{hours} AS _h", f"{minutes} AS _m", f"{seconds} AS _s")
        .selectExpr(
            "* EXCEPT (_h, _m, _s)",
            "try_add(try_multiply(try_add(try_multiply(_h, 60), _m), 60), _s) AS duration_seconds",
            """IF(_h > 0, format_string('%d:%02d:%02d', _h, _m, _s),
                          format_string('%d:%02d', _m, _s)) AS duration_formatted""",
        )
        .withColumn("video_type", video_type("duration_seconds"))
    )
