"""Test column functions with explicit cases and property-based comparisons to plain Python."""

from __future__ import annotations

import hashlib
import math
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, strategies
from hypothesis import settings as hypothesis_settings

from quarterbook import functions as fn
from quarterbook import quarters
from quarterbook.functions.text import NULL_MARKER, slugify_name
from tests import brute_force
from tests.support import create_df, settings


def evaluate(spark, column, inputs, schema="x string") -> list:
    return [row[0] for row in create_df(spark, schema, inputs).select(column).collect()]


def check(spark, column, cases: dict, schema="x string") -> None:
    assert dict(zip(cases, evaluate(spark, column, cases, schema))) == cases


@pytest.fixture(params=[True, False], ids=["ansi", "legacy"])
def either_sql_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_parse_number(spark, either_sql_mode):
    valid = {
        "+75": 75.0,
        ".5": 0.5,
        "5.": 5.0,
        "1.5E6": 1.5e6,
        " -4200 ": -4200.0,
        "1e-999": 0.0,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "NaN",
        "inf",
        "1d",
        "1,250",
        "(35)",
        "1e999",
        "7\n",
        "\t7",
        "٣",
    ]
    check(spark, fn.parse_number("x"), valid | dict.fromkeys([*invalid, "9" * 400]))


def test_parse_integer(spark, either_sql_mode):
    valid = {
        "2021": 2021,
        "2021.0": 2021,
        " -3 ": -3,
        "2e3": 2000,
        "2147483647": 2**31 - 1,
    }
    invalid = [None, "2021.5", "2147483648", "1e30"]
    check(spark, fn.parse_integer("x"), valid | dict.fromkeys(invalid))


def test_parse_amount_uses_exact_decimal_rounding(spark, either_sql_mode):
    cases = {"1.005": "1.01", "-2.675": "-2.68", " 1.5E3 ": "1500"}
    cases |= {"1e-999999999": "0", "0e99": "0"}
    cases["12345678901234567.891"] = "12345678901234567.89"
    amounts = {text: Decimal(amount) for text, amount in cases.items()}
    check(spark, fn.parse_amount("x"), amounts | dict.fromkeys([None, "1e40", "n/a"]))


def test_parse_date(spark, either_sql_mode):
    valid = {"20200229": date(2020, 2, 29), " 2021-12-31 ": date(2021, 12, 31)}
    invalid = [None, "", "202112", "20210231", "2021-1-1", "2021-12", "20211231\n"]
    invalid += ["0000", "00000101"]
    check(
        spark,
        fn.parse_date("x"),
        valid | {"2021": date(2021, 1, 1)} | dict.fromkeys(invalid),
    )
    check(
        spark,
        fn.parse_iso_date("x"),
        {"2021-12-31": date(2021, 12, 31), "20211231": None},
    )


def test_company_id(spark):
    ids = {" 0010 ": "10", "000": "0", "0x1": "0x1", "0" + "9" * 30: "9" * 30}
    ids |= {" ": None, None: None}
    check(spark, fn.company_id("x"), ids)


@hypothesis_settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    strategies.lists(
        strategies.text("0012 .-+eE\n", max_size=10), min_size=50, max_size=200
    )
)
def test_parsers_match_python_reference(spark, texts):
    parsers = (
        fn.parse_number,
        fn.is_number,
        fn.parse_integer,
        fn.parse_date,
        fn.company_id,
    )
    rows = (
        create_df(spark, "x string", texts)
        .select("x", *(parse("x") for parse in parsers))
        .collect()
    )
    for text, *values in rows:
        expected_number = brute_force.number(text)
        expected_rest = [
            brute_force.integer(text),
            brute_force.day(text),
            brute_force.company(text),
        ]
        assert values == [expected_number, expected_number is not None, *expected_rest]


def test_null_safe_arithmetic(spark):
    schema = "a int, b int"
    check(spark, fn.safe_add(["a", "b", "1"]), {(2, None): 3, (None, None): 1}, schema)
    check(spark, fn.safe_subtract(["a", "b", "1"]), {(5, 2): 2, (None, 2): -3}, schema)
    check(
        spark,
        fn.safe_divide("a", "b"),
        {(1, 4): 0.25, (1, 0): None, (1, None): None},
        schema,
    )
    for terms in ("a", []):
        with pytest.raises(ValueError):
            fn.safe_subtract(terms)


def test_width_bucket_edges(spark):
    buckets = {-0.1: 0, 0.0: 1, 2.4: 1, 2.5: 2, 9.9: 4, 10.0: 5, None: None}
    check(spark, fn.width_bucket("x", 0, 10, 4), buckets, "x double")


def test_clamp_preserves_null(spark):
    clamped = {-1.0: 0.0, 1.0: 1.0, math.inf: 2.0, None: None}
    check(spark, fn.clamp("x", 0.0, 2.0), clamped, "x double")


def test_haversine_distance(spark):
    points = [
        (48.86, 2.35, 51.51, -0.13),
        (51.51, -0.13, 48.86, 2.35),
        (9.1, 7.3, 9.1, 7.3),
    ]
    points += [
        (10.0, 20.0, -10.0, -160.0),
        (math.nan, 0.0, 0.0, 0.0),
        (0.0, 0.0, 0.0, None),
    ]
    schema = "a double, b double, c double, d double"
    forward, reverse, same_point, antipodal, *invalid = evaluate(
        spark, fn.haversine_distance("a", "b", "c", "d", "km"), points, schema
    )
    assert forward == reverse == pytest.approx(344, abs=1)
    assert same_point == 0 and invalid == [None, None]
    assert antipodal == pytest.approx(math.pi * 3961 * 1.60934)
    with pytest.raises(ValueError, match="unit"):
        fn.haversine_distance("a", "b", "c", "d", "m")


@pytest.mark.parametrize(
    ("part", "start", "end", "crossed"),
    [
        ("year", "2021-12-31", "2022-01-01", 1),
        ("quarter", "2021-01-01", "2021-03-31", 0),
        ("month", "2021-01-31", "2021-02-01", 1),
        ("week", "2021-01-03", "2021-01-04", 1),
        ("day", "1969-12-31", "1970-01-02", 2),
        ("hour", "2021-01-01 10:59:59", "2021-01-01 11:00:00", 1),
    ],
)
def test_intervals_between_counts_boundaries(spark, part, start, end, crossed):
    interval_count = fn.intervals_between("timestamp(a)", "timestamp(b)", part)
    cases = {(start, end): crossed, (end, start): -crossed, (start, None): None}
    check(spark, interval_count, cases, "a string, b string")


def test_unknown_date_part_is_rejected(spark):
    with pytest.raises(ValueError, match="datepart"):
        fn.add_intervals("x", "fortnight", 1)


def test_slugify(spark):
    slugs = {"": "", "!Net  - Gain2": "net_gain2", "3 é—a\t_": "_3_a_", "a__b": "a__b"}
    check(spark, fn.slugify("x"), slugs | {None: ""})
    check(spark, fn.slugify(fn.slugify("x")), slugs)
    assert {text: slugify_name(text) for text in slugs} == slugs


def test_name_key_uppercases_only_ascii_letters(spark):
    check(spark, fn.name_key("x"), {" Größe ag ": "GRößE AG", "  ": None})


def test_surrogate_key(spark):
    def md5(text: str) -> str:
        return hashlib.md5(text.encode()).hexdigest()

    schema = "a int, b string"
    keys = {
        (1, "é"): md5("1-é"),
        (1, ""): md5("1-"),
        (1, None): md5(f"1-{NULL_MARKER}"),
    }
    check(spark, fn.surrogate_key(["a", "b"]), keys, schema)
    check(
        spark,
        fn.surrogate_key(["a", "b"], nulls_as_empty=True),
        {(1, None): md5("1-")},
        schema,
    )


def test_url_parts(spark):
    web_url, app_url = (
        "https://a.example:80/p/q#r?utm_source=x%20y&m=",
        "android-app://b.example/c",
    )
    common_cases = {"a.example": "a.example", None: None}
    check(
        spark,
        fn.url_host("x"),
        common_cases | {web_url: "a.example:80", app_url: "b.example", "h?a/b": "h"},
    )
    check(
        spark,
        fn.url_path("x"),
        common_cases | {web_url: "p/q#r", app_url: "/b.example/c", "h?a": ""},
    )
    check(spark, fn.url_parameter("x", "source"), {web_url: "x%20y", app_url: None})
    check(spark, fn.url_parameter("x", "m"), {web_url: None})


def test_period_bounds():
    assert quarters.get_period_bounds("2021Q1") == (date(2021, 1, 1), date(2021, 4, 1))
    assert quarters.get_period_bounds("2021Q4") == (date(2021, 10, 1), date(2022, 1, 1))


@pytest.mark.parametrize("period", ["2021q4", "2021Q5", "21Q4", "2021Q4\n", "", None])
def test_malformed_period_is_rejected(period):
    with pytest.raises(ValueError, match="2021Q4"):
        quarters.get_period_bounds(period)


@pytest.mark.parametrize(
    "choice", [(2008, 4), (2025, 1), (2021, 0), (2021, 5), (2021, None)]
)
def test_invalid_year_or_quarter_is_rejected(choice):
    with pytest.raises(ValueError):
        quarters.resolve_quarter(*choice)
