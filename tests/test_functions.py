import math
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_EVEN, Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unix_millis
from pyspark.sql.types import DecimalType

from tests.rows import INF, NAN
from tickbars.functions import numbers, symbols, times
from tickbars.functions.json_values import parse_decimal_number


def evaluate(spark, expression, values):
    """Evaluate the expression with ``values`` as column ``x`` and return a list of results."""
    input_df = spark.createDataFrame(pa.table({"x": list(values)}))
    return input_df.select(expression).toArrow().column(0).to_pylist()


def assert_maps(spark, expression, cases):
    assert dict(zip(cases, evaluate(spark, expression, cases), strict=True)) == cases


def assert_rounding_matches_python(spark, values):
    for decimal_type in (DecimalType(18, 2), DecimalType(24, 6)):
        unit, limit = Decimal(1).scaleb(-decimal_type.scale), 10 ** (
            decimal_type.precision - decimal_type.scale
        )
        expected = [
            (
                Decimal(value).quantize(unit, ROUND_HALF_EVEN)
                if abs(value) < limit
                else None
            )
            for value in values
        ]
        assert (
            evaluate(spark, numbers.round_exact("x", decimal_type), values) == expected
        )


def test_rounding_is_half_even_on_exact_binary_value(spark):
    cases = {
        0.125: "0.12",
        0.375: "0.38",
        2.675: "2.67",
        0.005: "0.01",
        -0.125: "-0.12",
    }
    expected = {value: Decimal(text) for value, text in cases.items()}
    assert_maps(
        spark, numbers.round_exact("x", DecimalType(18, 2)), {**expected, None: None}
    )


def test_rounding_is_exact_at_and_near_decimal_midpoints(spark):
    midpoints = [
        sign * (integer_part + (step + 0.5) / scale)
        for sign in (1, -1)
        for integer_part in (0, 7, 38_407, 123_456_789_012)
        for scale in (100, 1_000_000)
        for step in range(100)
    ]
    adjacent_floats = [
        math.nextafter(midpoint, direction)
        for midpoint in midpoints
        for direction in (-INF, INF)
    ]
    assert_rounding_matches_python(
        spark, [*midpoints, *adjacent_floats, NAN, INF, 1e16, 1e18, 1e300, -5e-324]
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats() | st.floats(-1e6, 1e6), min_size=50))
def test_rounding_matches_python_for_arbitrary_doubles(spark, values):
    assert_rounding_matches_python(spark, values)


def test_rounding_rejects_unsupported_decimal_type(spark):
    with pytest.raises(ValueError, match="places"):
        numbers.round_exact("x", DecimalType(38, 18))


def test_numeric_checks_reject_non_finite_values(spark):
    assert evaluate(spark, numbers.finite_or_null("x"), [-1.5, NAN, INF, -INF]) == [
        -1.5,
        None,
        None,
        None,
    ]
    assert (
        evaluate(spark, numbers.is_positive("x"), [1.0, 0.0, NAN, INF])
        == [True] + [False] * 3
    )


def test_percent_change_from_zero_is_zero(spark):
    assert_maps(
        spark, numbers.change_pct("x", lit(3.0)), {2.0: 50.0, 0.0: 0.0, 6.0: -50.0}
    )


def test_parse_iso_requires_valid_datetime_and_utc_offset(spark):
    assert_maps(
        spark,
        unix_millis(times.parse_iso("x")),
        {
            "2025-01-31T09:05:07.123Z": 1738314307123,
            "2025-01-31T09:05:07.123999999Z": 1738314307123,
            "2025-01-31T09:05:07Z": 1738314307000,
            "2025-01-31T09:05Z": 1738314300000,
            "2025-01-31T14:35:07.1+05:30": 1738314307100,
            "2025-01-31T04:05:07-0500": 1738314307000,
            "2025-01-31T09:05:07": None,
            "2025-01-31": None,
            "2025-02-30T09:05:07Z": None,
            "2025-01-31T25:05:07Z": None,
            "2025-01-31T09:05:07+99:00": None,
            "2025-01-31T09:05:07Z\n": None,
            "now": None,
        },
    )


def test_time_functions_use_utc_across_session_dst_transitions(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
        datetime(2024, 11, 3, 4, 45, 59, 999_999, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 30, tzinfo=UTC),
    ]
    iso_strings = [
        "2024-03-10T02:30:00Z",
        "2024-11-03T04:45:59Z",
        "1969-12-31T23:59:30Z",
    ]
    hours = [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
    dates = [date(2024, 3, 10), date(2024, 11, 3), date(1969, 12, 31)]
    assert evaluate(spark, times.format_iso("x"), timestamps) == iso_strings
    assert evaluate(spark, times.floor_time("x", times.HOUR), timestamps) == hours
    assert evaluate(spark, times.utc_date("x"), timestamps) == dates


def test_from_epoch_ms_returns_null_when_out_of_range(spark):
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    assert_maps(
        spark, times.from_epoch_ms("x"), {0: epoch, 2**63 - 1: None, -(2**63): None}
    )


def test_decimal_numbers_are_parsed_strictly(spark):
    valid_cases = {"1.5": 1.5, "-2": -2.0, "1e-3": 0.001, ".5": 0.5, "2.5E+2": 250.0}
    invalid_inputs = ("1,5", "NaN", "Infinity", "1e999", "1d", "0x1p3", "", "n/a")
    parsed = numbers.finite_or_null(parse_decimal_number(col("x")))
    assert_maps(spark, parsed, {**valid_cases, **dict.fromkeys(invalid_inputs)})


def test_product_symbol_strips_ascii_hyphens_and_display_label_strips_first_usd(spark):
    assert_maps(
        spark, symbols.product_symbol("x"), {"a-B-USD ": "aBUSD ", "A–USD": "A–USD"}
    )
    assert_maps(
        spark, symbols.display_label("x"), {"USDAUSD": "AUSD", "AEUR": "AEUR", "": ""}
    )
