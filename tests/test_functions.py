"""Tests for scalar functions. The malformed dates and numbers are synthetic."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tablewright.functions.dates import age_years, parse_date_text
from tablewright.functions.numbers import (
    bin_index,
    indicator,
    parse_decimal,
    parse_integer,
)
from tablewright.functions.strings import contains_text, full_name, truncate_text, strip
from tablewright.functions.student import two_sided_p_value

NBSP = "\N{NO-BREAK SPACE}"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"


@pytest.fixture
def check(frame):
    """Return a helper that asserts an expression maps each key of `cases` to its value."""

    def assert_cases(expression, cases, data_type="string"):
        result_df = (
            frame(f"x {data_type}", zip(cases))
            .repartition(1)
            .select("x", expression(F.col("x")))
        )
        assert dict(result_df.collect()) == cases

    return assert_cases


def test_parse_date_text(check):
    valid = {
        "03-NOV-18 06.45.00.000000000 PM": datetime(2018, 11, 3, 18, 45),
        f" 03-nov-18 12.00.01.123456789 am{NBSP}": datetime(
            2018, 11, 3, 0, 0, 1, 123456
        ),
        "01-Jan-68 12.30.00.000000000 PM": datetime(2068, 1, 1, 12, 30),
        "01-JAN-69 01.00.00.000000000 AM": datetime(1969, 1, 1, 1),
        "29-FEB-96 11.59.59.999999999 PM": datetime(1996, 2, 29, 23, 59, 59, 999999),
        "2018-11-04 00:30:00": datetime(2018, 11, 4, 0, 30),
        "2018-11-04\n": datetime(2018, 11, 4),
    }
    invalid = [
        "31-FEB-19 08.00.00.000000000 PM",
        "01-ANF-19 08.00.00.000000000 PM",
        "01-JAN-19 13.00.00.000000000 PM",
        "01-JAN-19 00.00.00.000000000 AM",
        "01-JAN-19 08.00.60.000000000 PM",
        "2019-13-40",
        "2019-02-29",
        "0000-00-00",
        "2019-1-2",
        "2019",
        "2019-01-02T03:04:05",
        "TBD",
        "",
        None,
    ]
    check(parse_date_text, valid | dict.fromkeys(invalid))


def test_age_floors_to_whole_days_including_future_births(check):
    as_of = F.lit("2020-01-10 12:00:00")
    cases = {
        datetime(2020, 1, 1, 13): 8 / 365.25,
        datetime(2020, 1, 1, 12): 9 / 365.25,
        datetime(2020, 1, 10, 12, 0, 0, 1): -1 / 365.25,
        None: None,
    }
    check(lambda birth: age_years(birth, as_of), cases, "timestamp_ntz")


def test_completed_and_calendar_age(check):
    as_of = F.lit(date(2023, 2, 28))
    births = [date(2000, 2, 28), date(2000, 2, 29), date(2023, 9, 1), date(2025, 2, 27)]
    check(
        lambda b: age_years(b, as_of, "completed"),
        dict(zip(births, [23, 22, 0, -1])),
        "date",
    )
    check(
        lambda b: age_years(b, as_of, "calendar"),
        dict(zip(births, [23, 23, 0, -2])),
        "date",
    )
    with pytest.raises(ValueError, match="Unknown age method"):
        age_years(as_of, as_of, "lunar")


def test_parse_integer_never_rounds(check):
    valid = {
        "80.0": 80,
        " 07\t": 7,
        "+1e2": 100,
        "-2147483648": -(2**31),
        "5.": 5,
        "0.0e9": 0,
    }
    invalid = [
        "7.5",
        "1,0",
        "12a",
        "2147483648",
        "7.00000000000000000001",
        "1e-400",
        "NaN",
        "",
    ]
    check(parse_integer, valid | dict.fromkeys([*invalid, None]))


def test_parse_decimal_with_decimal_comma(check):
    valid = {
        "0,538": 0.538,
        f"{NBSP}0.538 ": 0.538,
        "6,3e-03": 0.0063,
        ",5": 0.5,
        "-4": -4.0,
    }
    invalid = [
        "null",
        "NaN",
        "Infinity",
        "1e999",
        "1,2,3",
        "4 5",
        "12f",
        "0x1p3",
        "١٢",
        ",",
        "",
    ]
    check(
        lambda text: parse_decimal(text, decimal_comma=True),
        valid | dict.fromkeys(invalid),
    )


def test_strip_removes_unicode_whitespace_but_not_bom(check):
    check(
        strip,
        {f"\t{NBSP}a b\r\n": "a b", f" {BOM}a": f"{BOM}a", "\x1fa": "\x1fa", " ": ""},
    )


def test_contains_text_is_literal_and_never_null(check):
    cases = {"a PENALTY!": True, "pen alty": False, None: False}
    check(lambda text: contains_text(text, "penalty"), cases)
    check(lambda text: contains_text(text, "ё.(\\E"), {"Ё.(\\e": True, "ёx(\\E": False})
    check(
        lambda text: contains_text(text, "pen", ignore_case=False),
        {"Pen": False, "open": True},
    )


def test_full_name(check):
    check(lambda first: full_name(first, F.lit("B")), {"A ": "A  B", None: "B"})
    check(
        lambda first: full_name(first, F.lit("B"), skip_null=False),
        {"A": "A B", None: None},
    )


def test_truncate_text_counts_characters(check):
    check(
        lambda text: truncate_text(text, 3),
        {"ab": "ab", "абв": "абв...", "😀bcd": "😀bc...", None: None},
    )


def test_indicator_is_zero_for_null(check):
    check(lambda minute: indicator(minute <= 45), {45: 1, 46: 0, None: 0}, "int")


def test_last_bin_includes_upper_bound(check):
    low = F.lit(0.0)
    high = F.lit(10.0)
    bins = F.lit(5)
    check(
        lambda v: bin_index(v, low, high, bins),
        {0.0: 0, 1.9: 0, 2.0: 1, 10.0: 4},
        "double",
    )
    check(lambda v: bin_index(v, high, high, bins), {10.0: 0}, "double")


@pytest.mark.parametrize("t_stat", [0.0, 1e-6, 0.3, -1.0, 1.8, 12.0, 1e5])
def test_p_values_match_closed_forms(t_stat):
    expected_one_dof = 1 - 2 * math.atan(abs(t_stat)) / math.pi
    root = math.sqrt(2 + t_stat**2)
    assert two_sided_p_value(t_stat, 1) == pytest.approx(expected_one_dof, rel=1e-9)
    assert two_sided_p_value(t_stat, 2) == pytest.approx(
        2 / (root * (root + abs(t_stat))), rel=1e-9
    )


@pytest.mark.parametrize(
    ("t_stat", "dof"), [(2.570582, 5), (2.042272, 30), (1.962339, 1000)]
)
def test_p_values_match_published_critical_values(t_stat, dof):
    assert two_sided_p_value(t_stat, dof) == pytest.approx(0.05, abs=1e-7)


@pytest.mark.parametrize("t_stat", [0.5, 1.7, 1.8, 3.0, 8.0])
def test_p_values_converge_to_normal_tail(t_stat):
    normal_p_value = math.erfc(t_stat / math.sqrt(2))
    assert two_sided_p_value(t_stat, 10**10) == pytest.approx(normal_p_value, rel=1e-4)
