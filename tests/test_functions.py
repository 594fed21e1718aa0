"""Tests for the column expressions."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, expr, lit

from planlake.functions import times
from planlake.functions.pricing import (
    KNOWN_PLANS,
    plan_price,
    plan_sla,
    register_functions,
)
from planlake.functions.text import replace_line_breaks, lower_ascii
from planlake.functions.values import checked_int32, fingerprint, floor_div
from planlake.session import settings
from planlake.sources.landing import format_hour_folder
from tests.building import at, make_df
from tests.comparing import collect_sorted_rows


def evaluate(spark, data_type: str, values: list, expression) -> list:
    """Evaluate an expression over column ``x`` for each value, preserving input order."""
    input_df = make_df(spark, f"place int, x {data_type}", list(enumerate(values)))
    return [
        result
        for _, result in collect_sorted_rows(input_df.select("place", expression))
    ]


def test_price_and_sla_require_exact_plan_name(spark):
    plans = [
        "Gold",
        "Platinum",
        "Standard",
        "Student",
        "Free Trial",
        "gold",
        "Gold ",
        "",
        None,
    ]
    assert evaluate(spark, "string", plans, plan_price("x")) == [
        Decimal(price) for price in (25, 9, 13, 2, 0, 0, 0, 0, 0)
    ]
    sla_levels = evaluate(spark, "string", plans, plan_sla("x"))
    assert sla_levels == ["High", "High", "Normal", *["Low"] * 6]


def test_sql_function_matches_expression_and_registration_is_idempotent(spark):
    register_functions(spark)
    register_functions(spark)
    plans = [*KNOWN_PLANS, "gold", None]
    sql_results = evaluate(spark, "string", plans, expr("FN_SUBSCRIPTION_SLA(x)"))
    assert sql_results == evaluate(spark, "string", plans, plan_sla("x"))


def test_replaces_each_line_break_character_with_one_space(spark):
    assert evaluate(
        spark, "string", ["a\r\nb\rc\n", None], replace_line_breaks("x")
    ) == ["a  b c ", None]


def test_lowercases_only_ascii_letters(spark):
    assert evaluate(spark, "string", ["ÁNA İK"], lower_ascii("x")) == ["Ána İk"]


def test_epoch_millis_round_half_to_even(spark):
    timestamps = [
        times.from_micros(micros) for micros in (499, 500, 501, 1500, 2500, -500, -1500)
    ]
    rounded_millis = evaluate(
        spark, "timestamp", timestamps, times.round_to_epoch_millis("x")
    )
    assert rounded_millis == [0, 0, 1, 2, 2, 0, -2]


def test_hour_folders_handle_dst_transitions(spark):
    start_times = [
        datetime(2018, 2, 18, tzinfo=UTC),
        datetime(2018, 11, 4, tzinfo=UTC),
        at(days=69),
    ]
    timestamps = [
        start + timedelta(minutes=30 * step)
        for start in start_times
        for step in range(16)
    ]
    folders = evaluate(spark, "timestamp", timestamps, times.hour_folder("x"))
    assert folders == [format_hour_folder(timestamp) for timestamp in timestamps]
    assert folders[2:6] == ["2018/02/17/23"] * 4


def test_hour_offset_uses_elapsed_time():
    assert (
        format_hour_folder(datetime(2024, 1, 1, 3), offset_hours=-1) == "2023/12/31/23"
    )
    assert (
        format_hour_folder(datetime(2018, 11, 4, 3), offset_hours=0) == "2018/11/04/01"
    )
    assert (
        format_hour_folder(datetime(2018, 11, 4, 3), offset_hours=-1) == "2018/11/03/23"
    )
    assert format_hour_folder(datetime(2024, 1, 1, 3), zone="UTC") == "2024/01/01/03"


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    days = [date(2023, 2, 28), date(2023, 3, 1), date(2024, 2, 29), date(2000, 2, 28)]
    age = times.age_in_years(lit(date(2000, 2, 29)), col("x"))
    assert evaluate(spark, "date", days, age) == [22, 23, 24, None]


def test_floor_div_is_exact_and_rounds_towards_negative_infinity(spark):
    values = [-1, -10, 9, 2**63 - 1]
    assert evaluate(spark, "bigint", values, floor_div(col("x"), 10)) == [
        v // 10 for v in values
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_checked_int32_raises_on_overflow(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, "bigint", [2**31 - 1], checked_int32("x")) == [2**31 - 1]
        with pytest.raises(SparkRuntimeException, match="32-bit"):
            make_df(spark, "x bigint", [(2**31,)]).select(checked_int32("x")).collect()


def test_fingerprints_distinguish_nulls_empty_strings_and_column_boundaries(spark):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        ("abc", ""),
        ("abc", None),
        (None, "abc"),
        (None, None),
    ]
    fingerprints = make_df(spark, "a string, b string", pairs).select(
        fingerprint("a", "b")
    )
    assert fingerprints.distinct().count() == len(pairs)
