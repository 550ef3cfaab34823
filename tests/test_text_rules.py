"""The text and time rules agree with Python's own string and date functions."""

import datetime

from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmetrics.functions.text import clean, cut, text_key
from flowmetrics.functions.time import display_datetime, parse_wall_clock
from flowmetrics.operators.flatten import change_id_of

CLEANED = {
    None: "None", "": "", "plain": "plain", " \t\n\x0b\x0c\r\x1c\x1f\x85\xa0\u3000 ": "",
    "\u3000a, b\xa0": "a\\, b", "in\tside ,": "in\tside \\,", "\\,'Zé中": "\\\\,'Zé中",
}


def test_clean_strips_unicode_spaces_and_escapes_commas(spark):
    df = spark.createDataFrame([(v,) for v in CLEANED], "v string")
    assert {r.v: r.c for r in df.select("v", clean("v").alias("c")).collect()} == CLEANED


def test_cut_counts_code_points(spark):
    df = spark.createDataFrame([("\U0001f600" * 3 + "abc",)], "v string")
    assert df.select(cut("v", 4).alias("c")).first().c == "\U0001f600" * 3 + "a"


def test_text_key_ignores_case_and_trailing_spaces_only(spark):
    df = spark.createDataFrame([("In Progress  ",), (" in progress",), ("IN PROGRESS\t",)],
                               "v string")
    assert [r.k for r in df.select(text_key("v").alias("k")).collect()] == [
        "in progress", " in progress", "in progress\t"]


def _python_wall(text):
    try:
        value = datetime.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%f%z")
    except (TypeError, ValueError):
        return None
    return value.replace(tzinfo=None, microsecond=0)


WALL_CASES = ["2024-03-01T23:30:15.987-0800", "2024-03-10T02:30:00.000+01:00",
             "2024-03-10T02:30:00.5Z", "2024-03-10T02:30:00.123456+0530",
             "2024-03-01T23:30:15", "2024-03-01T23:30:15Z", "2024-02-30T10:00:00.000+0000",
             "2024-03-01", "", None, "2024-13-01T00:00:00.000+0000"]



def test_wall_clock_matches_python(spark):
    cases = WALL_CASES
    df = spark.createDataFrame([(c,) for c in cases], T.StructType(
        [T.StructField("v", T.StringType())]))
    got = [r.w for r in df.select(parse_wall_clock("v").alias("w")).collect()]
    assert got == [_python_wall(c) for c in cases]


def test_values_that_end_in_a_line_feed_are_rejected(spark):
    row = spark.createDataFrame([("2024-03-01T23:30:15.987-0800\n", "17\n", "17")], "t string, bad string, good string")
    ids = [change_id_of(F.struct(F.col(c).alias("id"))).alias(c) for c in ("bad", "good")]
    assert tuple(row.select(parse_wall_clock("t"), *ids).first()) == (None, None, 17)


def test_display_format(spark):
    df = spark.createDataFrame(
        [("2024-03-01 21:05:00.0000000",), ("2024-12-31 00:07:09.0000000",),
         ("2024-06-15 12:00:00.0000000",), ("2024-02-30 10:00:00",), ("43",)], "v string")
    got = [r.d for r in df.select(display_datetime(F.col("v")).alias("d")).collect()]
    assert got == ["3/1/2024 9:05 PM", "12/31/2024 12:07 AM", "6/15/2024 12:00 PM", None, None]
