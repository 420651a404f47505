"""Test scalar functions against known cases and Python's exact arithmetic."""

import csv
import datetime as dt
import io
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from profitloom.functions import dates, numbers, text
from profitloom.functions.python_rows import format_plain_decimal
from tests.support import parse_iso_date, parse_utc_timestamp

few_examples = settings(max_examples=10, deadline=None, derandomize=True, database=None)


def evaluate_expression(spark, expression, values, schema="x string"):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).selectExpr(expression).collect()
    ]


def check(spark, expression, cases, schema="x string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, schema))) == cases
    )


def test_number_parses_valid_input_and_defaults_to_zero(spark):
    valid_cases = {
        "12": 12,
        " -3.5 ": Decimal("-3.5"),
        "+.5": Decimal("0.5"),
        "7.": 7,
        "1.5E3": 1500,
        "0.00005": Decimal("0.0001"),
        "99999999999999.9999": Decimal("99999999999999.9999"),
    }
    invalid_inputs = [
        None,
        "",
        "N/A",
        "1,200",
        "12k",
        "1e14",
        "1e-999999999",
        "NaN",
        "１２",
        "1\n",
        "1 2",
    ]
    check(spark, numbers.number("x"), valid_cases | dict.fromkeys(invalid_inputs, 0))


def test_parse_count(spark):
    cases = {
        "007": 7,
        "9" * 18: 10**18 - 1,
        "9" * 19: 0,
        " 7": 0,
        "-7": 0,
        "7.0": 0,
        None: 0,
    }
    check(spark, numbers.parse_count("x"), cases)


def test_parse_integer(spark):
    cases = {
        "42": 42,
        "4.2E1": 42,
        "-1": -1,
        "4.2": None,
        "abc": None,
        str(2**63): None,
    }
    check(spark, numbers.parse_integer("x"), cases | {str(2**63 - 1): 2**63 - 1})


def test_line_value_is_exact_for_max_price_and_quantity(spark):
    max_value = "99999999999999.9999"
    [value] = evaluate_expression(spark, numbers.line_value("x", "x"), [max_value])
    assert Fraction(value) == Fraction(max_value) ** 2


def test_multiply_amount_handles_small_decimals_and_large_amounts(spark):
    cases = {
        (Decimal("0.0001"), Decimal("0.0001")): Decimal("1e-8"),
        (Decimal("1e20"), Decimal(3)): Decimal("3e20"),
    }
    check(
        spark,
        numbers.multiply_amount("a", "q"),
        cases,
        f"a {numbers.AMOUNT_TYPE}, q {numbers.NUMBER_TYPE}",
    )


@pytest.mark.parametrize("places, times", [(1, 100), (2, 100), (2, 1)])
def test_rounded_ratio_rounds_exact_quotient(spark, places, times):
    rng = random.Random(1)
    pairs = [(Decimal(1), Decimal(3)), (Decimal("1e14"), Decimal("0.0001"))]
    for _ in range(500):
        denominator = Decimal(
            rng.choice([-1, 1]) * rng.randrange(1, 10 ** rng.randrange(1, 14))
        )
        tie = (
            denominator
            * (2 * rng.randrange(-3000, 3000) + 1)
            / (2 * times * 10**places)
        )
        pairs += [
            (tie + delta, denominator)
            for delta in (0, Decimal("1e-8"), Decimal("-1e-8"))
        ]
    expected = [
        float(round(times * Fraction(n) / Fraction(d), places)) for n, d in pairs
    ]
    ratio = numbers.rounded_ratio("n", "d", places, times=times)
    assert (
        evaluate_expression(
            spark, ratio, pairs, f"n {numbers.AMOUNT_TYPE}, d {numbers.AMOUNT_TYPE}"
        )
        == expected
    )


def test_rounded_ratio_handles_zero_denominator(spark):
    check(spark, numbers.rounded_ratio("n", "d", 2), {(5, 0): 0}, "n int, d int")
    check(
        spark,
        numbers.rounded_ratio("n", "d", 2, if_zero="NULL"),
        {(5, 0): None},
        "n int, d int",
    )


def test_parse_business_date(spark):
    june_1 = parse_iso_date("2026-06-01")
    june_2 = parse_iso_date("2026-06-02")
    valid_cases = {
        "2026-06-01": june_1,
        "2026-06-01T16:59:59.999999999Z": june_1,
        "2026-06-01 17:00:00": june_2,
        "2026-06-01T23:59:59+07:00": june_1,
        "2026-06-01T16:30:00-00:30": june_2,
    }
    invalid_inputs = [
        None,
        "",
        "2026-02-30",
        "0000-01-01",
        "2026-6-1",
        "2026-06-01T24:00:00Z",
        "2026-06-01T10:00",
        "2026-06-01Z",
        " 2026-06-01",
        "2026-06-01T10:00:00+0700",
    ]
    check(
        spark,
        dates.parse_business_date("x", 420),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_timestamp_to_business_date_ignores_session_timezone(spark):
    cases = {
        parse_utc_timestamp("2026-06-01 16:59:59"): parse_iso_date("2026-06-01"),
        parse_utc_timestamp("2026-06-01 17:00"): parse_iso_date("2026-06-02"),
    }
    check(spark, dates.timestamp_to_business_date("x", 420), cases, "x timestamp")


@few_examples
@given(
    st.lists(
        st.tuples(
            st.datetimes(dt.datetime(1900, 1, 1), dt.datetime(2200, 1, 1)),
            st.integers(-1439, 1439),
        ),
        min_size=20,
    )
)
def test_parse_business_date_matches_python_timezone_conversion(spark, samples):
    timestamps = [
        ts.replace(tzinfo=dt.timezone(dt.timedelta(minutes=offset)))
        for ts, offset in samples
    ]
    business_tz = dt.timezone(dt.timedelta(hours=-3, minutes=-30))
    actual = evaluate_expression(
        spark,
        dates.parse_business_date("x", -210),
        [ts.isoformat() for ts in timestamps],
    )
    assert actual == [ts.astimezone(business_tz).date() for ts in timestamps]


def test_trim_whitespace_strips_only_unicode_whitespace(spark):
    zero_width_text = "\N{ZERO WIDTH SPACE}a"
    cases = {
        "\t a b\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}\n": "a b",
        " ": "",
        zero_width_text: zero_width_text,
    }
    check(spark, text.trim_whitespace("x"), cases)


def test_extract_trailing_digits(spark):
    check(
        spark,
        text.extract_trailing_digits("x"),
        {"SON007": "007", "1a2": "2", "SON": None, "SON1 ": None},
    )


@pytest.mark.parametrize(
    "value", ["O'Neil", "back\\slash", "${spark.app.name}", "50% {off}\n"]
)
def test_sql_literals_round_trip(spark, value):
    assert spark.sql(f"SELECT {text.literal(value)}").first()[0] == value


@few_examples
@given(
    st.lists(
        st.lists(st.text('12 ,"ố', max_size=5), min_size=2, max_size=5), min_size=30
    )
)
def test_csv_lines_round_trip(spark, records):
    buffer = io.StringIO()
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        csv.writer(buffer, quoting=quoting).writerows(records)
    expressions = (
        text.parse_csv_fields("x"),
        text.csv_field_count("x"),
        text.extract_csv_number("x", "3"),
    )
    actual = evaluate_expression(
        spark, f"struct({', '.join(expressions)})", buffer.getvalue().splitlines()
    )
    for record, (fields, count, third_field) in zip(records * 2, actual, strict=True):
        assert (fields, count) == (record, len(record))
        source_value = "".join(record[2:3])
        assert third_field == ('"' if set(source_value) & set(',"') else source_value)


def test_format_plain_decimal():
    cases = {
        "2.0": "2",
        "1E3": "1000",
        "-0.0": "0",
        "1.25e-7": "0.000000125",
        "100": "100",
    }
    assert {value: format_plain_decimal(value) for value in cases} == cases
