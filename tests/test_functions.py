from datetime import timedelta

from pyspark.sql.functions import array, col
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tempolake.functions import calendar, listening, text
from tempolake.functions.casts import strict_cast
from tempolake.sources.literal import literal_frame
from tests.helpers import at


def value():
    return col("value")


def assert_maps(spark, data_type, expression, expected):
    df = literal_frame(
        spark, [(input_value,) for input_value in expected], f"value {data_type}"
    )
    assert dict(df.select(value(), expression).collect()) == expected


def test_duration_flag_boundary_values(spark):
    expected = {149: "low", 150: "medium", 300: "medium", 301: "high", None: "high"}
    assert_maps(spark, "INT", listening.duration_flag(value()), expected)


def test_only_ascii_hyphens_are_replaced_with_spaces(spark):
    expected = {"a--b-": "a  b ", "a–b‑c": "a–b‑c", None: None}
    assert_maps(spark, "STRING", text.hyphens_to_spaces(value()), expected)


def test_upper_case_uses_full_unicode_case_mapping(spark):
    expected = {
        "straße": "STRASSE",
        "ﬁn": "FIN",
        "iı": "II",
        " é ": " É ",
        "": "",
        None: None,
    }
    assert_maps(spark, "STRING", text.upper_case(value()), expected)


def test_email_validation(spark):
    # These addresses are synthetic test data.
    valid = [
        "a@b.co",
        "a..b@c..de",
        "a@b.co\n",
        "A%+_@B-1.ORG",
        "a@" + "b." * 50_000 + "co",
    ]
    invalid = [
        "a@b.c",
        "a@b.co\r\n",
        "a@b.co\n\n",
        "é@b.co",
        " a@b.co",
        "x\na@b.co",
        "",
        None,
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_maps(spark, "STRING", text.is_valid_email(value()), expected)


def test_year_and_week_at_year_boundary(spark):
    days = [at("2024-01-01"), at("2024-12-30"), at("2021-01-01")]
    for iso_year, weeks in {
        False: [[2024, 1], [2024, 1], [2021, 53]],
        True: [[2024, 1], [2025, 1], [2020, 53]],
    }.items():
        year_week = array(calendar.year_and_week(value(), iso_year))
        assert_maps(spark, "TIMESTAMP_NTZ", year_week, dict(zip(days, weeks)))


def test_time_buckets_have_equal_width_before_and_after_epoch(spark):
    expected = {
        at("1969-12-31 23:59:59.5"): -1,
        at("1970-01-01 00:00:00"): 0,
        at("1970-01-01 00:29:59.999999"): 0,
        at("1970-01-01 00:30:00"): 1,
    }
    bucket = calendar.time_bucket(value(), timedelta(minutes=30))
    assert_maps(spark, "TIMESTAMP_NTZ", bucket, expected)


def test_hour_start_preserves_hour_in_dst_gap(spark):
    expected = {at("2026-03-08 02:30"): at("2026-03-08 02:00")}
    assert_maps(spark, "TIMESTAMP_NTZ", calendar.hour_start(value()), expected)


def test_strict_cast_accepts_only_well_formed_strings(spark):
    invalid = dict.fromkeys(["", "12.5", "1e3", "7\n", "١٢", "2147483648", None])
    expected = {" +7 ": 7, "-2147483648": -(2**31)} | invalid
    assert_maps(
        spark, "STRING", strict_cast(value(), StringType(), IntegerType()), expected
    )

    invalid = dict.fromkeys(
        ["2025-02-29 00:00:00", "0000-01-01 00:00:00", "2025-01-01"]
    )
    expected = {" 2024-02-29 01:02:03.5": at("2024-02-29 01:02:03.5")} | invalid
    assert_maps(
        spark,
        "STRING",
        strict_cast(value(), StringType(), TimestampNTZType()),
        expected,
    )


def test_strict_cast_returns_null_for_lossy_numeric_casts(spark):
    from_double = strict_cast(value(), DoubleType(), IntegerType())
    assert_maps(spark, "DOUBLE", from_double, {3.0: 3, 3.5: None, 1e12: None})
    from_long = strict_cast(value(), LongType(), IntegerType())
    assert_maps(spark, "BIGINT", from_long, {3: 3, 2**40: None})
