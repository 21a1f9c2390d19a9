"""Tests for parsing the mixed timestamp formats found in crawled data."""

import datetime

import pytest
from pyspark.sql.functions import col

from moodtide.functions.times import NEWS_SITE_FORMATS, format_number, utc_time
from tests.odd_data import VALID_TIMESTAMP, csv_text, url
from tests.support import evaluate, rows, stored

VALID_TIMESTAMPS = {
    "2024-02-29 23:59:59": (1, "2024-02-29 23:59:59"),
    "2024-01-31T00:04:05+0900": (2, "2024-01-31 00:04:05"),
    "2024-03-10T02:30:00-9999": (2, "2024-03-10 02:30:00"),
    "2024-01-31 15:04": (3, "2024-01-31 15:04:00"),
    "0999-01-31": (4, "0999-01-31 00:00:00"),
    "2024.01.31. 오후 3:04": (5, "2024-01-31 15:04:00"),
    "2024.01.31. 오후 12:00": (5, "2024-01-31 12:00:00"),
    "2024.01.31. 오전 12:30": (5, "2024-01-31 00:30:00"),
}
INVALID_TIMESTAMPS = (
    None,
    "",
    "3시간 전",
    "2023-02-29",
    "0000-01-01",
    "2024-13-01 10:00",
    "2024-01-31 24:00",
    "2024-01-31T15:04:05",
    "2024-01-31T15:04:05+09:00",
    "2024.01.31. 오후 03:04",
    "2024.01.31. 오전 0:04",
    "2024x01x31x 오후 3:04",
    "２０２４-01-31",
    " 2024-01-31",
    "2024-01-31\n",
)


def test_parses_each_format_strictly_without_timezone_conversion(spark, configure):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    raw_timestamps = [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS]
    value_col = col("value")
    actual = zip(
        *(
            evaluate(spark, parse(value_col, NEWS_SITE_FORMATS), raw_timestamps)
            for parse in (format_number, utc_time)
        )
    )
    expected = [
        (format_id, datetime.datetime.fromisoformat(timestamp))
        for format_id, timestamp in VALID_TIMESTAMPS.values()
    ]
    assert list(actual) == expected + [(None, None)] * len(INVALID_TIMESTAMPS)


@pytest.mark.parametrize("time_format", ["HH:mm", "yyyy-MM-dd EEE", "yyyy-MM-dd h:mm"])
def test_rejects_incomplete_or_unsupported_time_format(spark, time_format):
    with pytest.raises(ValueError, match="time format"):
        utc_time(col("value"), [time_format])
