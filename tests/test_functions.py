import math
from datetime import date

import pytest

from holdfast.functions.dates import (
    add_months,
    closed_month_cutoff,
    parse_iso_date,
    to_utc_date,
)
from holdfast.functions.numbers import (
    log_bucket_index,
    divide_or_null,
    divide_or_zero,
    softplus,
    whole,
)
from holdfast.functions.sql import literal, literal_list, quoted


def evaluate_expression(
    spark, expression: str, values: list, col_name: str = "x"
) -> list:
    df = spark.sql(
        f"SELECT {expression} FROM (SELECT explode(array({literal_list(values)})) AS {col_name})"
    )
    return [row[0] for row in df.collect()]


def test_sql_literals_and_identifiers_round_trip(spark):
    # The SQL-like strings are synthetic test data.
    strings = [
        "it's",
        "a\\b",
        "${env:HOME}",
        "'); DROP TABLE t; --",
        "Cafés 😀",
        "line\nbreak",
        "",
    ]
    assert evaluate_expression(spark, "x", strings) == strings
    assert evaluate_expression(spark, "x", [0.1, 5e-324, -1.7e308, math.inf]) == [
        0.1,
        5e-324,
        -1.7e308,
        math.inf,
    ]
    assert spark.sql(f"SELECT {literal(None)} AS {quoted('a`b.c')}").columns == [
        "a`b.c"
    ]


def test_rounds_half_away_from_zero(spark):
    values = [0.5, -0.5, 1.5, 2.5, -2.5, 0.49999999999999994, 1e300, None]
    assert evaluate_expression(spark, whole("x"), values) == [
        1,
        -1,
        2,
        3,
        -3,
        0,
        1e300,
        None,
    ]
    assert str(evaluate_expression(spark, whole("x"), [-0.3])) == "[0.0]"


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_safe_division_handles_zero_and_null_denominators(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    assert evaluate_expression(spark, divide_or_null("1D", "x"), [0.0, None, 4.0]) == [
        None,
        None,
        0.25,
    ]
    assert evaluate_expression(spark, divide_or_zero("1D", "x"), [0.0, None, 4.0]) == [
        0,
        0,
        0.25,
    ]


def test_softplus_does_not_overflow(spark):
    assert evaluate_expression(
        spark, softplus("x"), [0.0, 1000.0, -1000.0]
    ) == pytest.approx([math.log(2), 1000, 0])


def test_log_bucket_index_preserves_order(spark):
    values = [
        -1.7e308,
        -2.0,
        -1.0,
        -5e-324,
        0.0,
        5e-324,
        0.999999,
        1.0,
        1.000001,
        1.7e308,
    ]
    buckets = evaluate_expression(spark, log_bucket_index("x", 2**32), values)
    assert buckets == sorted(set(buckets))


@pytest.mark.parametrize(
    ("as_of", "cut"),
    [
        ("2021-08-15", "2021-07-01"),
        ("2021-09-15", "2021-07-31"),
        ("2021-02-15", "2020-12-29"),
    ],
)
def test_closed_month_cutoff(as_of, cut):
    assert closed_month_cutoff(date.fromisoformat(as_of)) == date.fromisoformat(cut)


def test_latest_closed_month_is_two_months_ago():
    for offset in range(48):
        today = add_months(date(2019, 1, 1), offset)
        assert (
            add_months(today, -2) < closed_month_cutoff(today) <= add_months(today, -1)
        )
        assert (
            add_months(today, -1) < add_months(closed_month_cutoff(today), 1) <= today
        )


def test_to_utc_date_ignores_session_time_zone(spark):
    timestamps = ["2021-03-01 23:59:59Z", "1900-01-01 23:00:00Z"]
    assert evaluate_expression(spark, to_utc_date("timestamp(x)"), timestamps) == [
        date(2021, 3, 1),
        date(1900, 1, 1),
    ]


def test_parse_iso_date_returns_null_for_invalid_input(spark):
    strings = [
        "2020-02-29",
        "2021-02-29",
        "2020-2-1",
        "2020-02-01 ",
        "2020-02-01\n",
        "2020-02",
        "0000-01-01",
        None,
    ]
    assert evaluate_expression(spark, parse_iso_date("x"), strings) == [
        date(2020, 2, 29),
        *[None] * 7,
    ]
