import math
from datetime import UTC, date, datetime

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.functions import bins, churn, dates, numbers, significance
from holdfast.functions.sql import literal
from tests.support import make_df


def evaluate_expression(spark, expression: str, data_type: str, values) -> list:
    """Evaluate a SQL expression for each value of column ``x`` and return the results in input order."""
    rows = (
        make_df(spark, {"no": "int", "x": data_type}, enumerate(values))
        .selectExpr("no", expression)
        .collect()
    )
    return [value for _, value in sorted(rows, key=lambda row: row.no)]


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.one_of(st.text(), st.floats(allow_nan=False), st.integers(-(2**62), 2**62)),
        min_size=1,
    )
)
def test_sql_literals_round_trip(spark, values):
    values = [*values, "it's", "\\n", "${env:HOME}", True, None, date(2017, 2, 28)]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_parse_date_accepts_only_valid_calendar_dates(spark):
    def expected_date(number: int) -> date | None:
        try:
            return date(number // 10_000, number // 100 % 100, number % 100)
        except ValueError:
            return None

    candidates = [
        year * 10_000 + month_day
        for year in (1900, 2000, 2016, 2017, 9999)
        for month_day in range(1400)
    ]
    assert evaluate_expression(spark, dates.parse_date("x"), "bigint", candidates) == [
        expected_date(n) for n in candidates
    ]
    assert (
        evaluate_expression(
            spark, dates.parse_date("x"), "bigint", [None, 0, -20170101, 9990101, 2**62]
        )
        == [None] * 5
    )


def test_month_end_applies_month_offset():
    month_ends = [
        dates.month_end(date(2016, 1, 15), months) for months in (-1, 0, 1, 11)
    ]
    assert month_ends == [
        date(2015, 12, 31),
        date(2016, 1, 31),
        date(2016, 2, 29),
        date(2016, 12, 31),
    ]


def test_parse_timestamp_accepts_iso_8601_and_defaults_to_utc(spark):
    valid_inputs = [
        "2017-03-01T23:30:00.123456+00:00",
        "2017-03-01T23:30:00.1234567",
        "2017-03-01T23:30:00-08:00",
        "2017-03-01 23:30:00,5+0530",
        "2017-03-01T23:30Z",
        "2017-03-01",
    ]
    expected = [datetime.fromisoformat(text) for text in valid_inputs]
    expected = [ts.replace(tzinfo=ts.tzinfo or UTC).astimezone(UTC) for ts in expected]
    timestamp_expr = dates.parse_timestamp("x")
    assert [
        ts.astimezone(UTC)
        for ts in evaluate_expression(spark, timestamp_expr, "string", valid_inputs)
    ] == expected
    assert evaluate_expression(
        spark, dates.utc_date(timestamp_expr), "string", valid_inputs
    ) == [ts.date() for ts in expected]

    invalid_inputs = [
        None,
        "",
        "now",
        "2017",
        "10:00:00",
        "2017-02-30T00:00:00",
        "2017-03-01T25:00:00Z",
    ]
    assert evaluate_expression(spark, timestamp_expr, "string", invalid_inputs) == [
        None
    ] * len(invalid_inputs)


def test_clamp_preserves_nulls(spark):
    clamp_expr = numbers.clamp(numbers.to_number("x"), 0.0, 86_400.0)
    seconds = [-5.0, 100.0, 108_000.0, None, math.nan, math.inf]
    assert evaluate_expression(spark, clamp_expr, "double", seconds) == [
        0,
        100,
        86_400,
        None,
        None,
        86_400,
    ]


def test_to_number_uses_default_for_invalid_values(spark):
    assert evaluate_expression(
        spark, numbers.to_number("x", -1), "string", ["3", "junk", "NaN", None]
    ) == [3, -1, -1, -1]


def test_age_groups_are_left_closed(spark):
    groups = evaluate_expression(
        spark, bins.age_group("x"), "double", [17, 18, 25, 35, 50, 100, 101, None]
    )
    assert groups == [
        "0-18",
        "19-25",
        "26-35",
        "36-50",
        "51-100",
        "51-100",
        "Unknown",
        "Unknown",
    ]


@pytest.mark.parametrize(
    "values", [[0, 0.2, 0.5, 1], [0.0, 0.0], [-3.0, -3.0], [0.1, 0.37, 0.9]]
)
def test_equal_width_bins_match_pandas(spark, values):
    expected_bins, expected_edges = pd.cut(
        np.array(values), 5, labels=False, retbins=True
    )
    edges = bins.equal_width_edges(min(values), max(values), 5)
    assert edges == pytest.approx(expected_edges)
    assert evaluate_expression(
        spark, bins.cut("x", edges[1:-1]), "double", [*values, None]
    ) == [*expected_bins, None]


def test_churn_threshold_is_exclusive(spark):
    assert evaluate_expression(
        spark, churn.churn_decision("x"), "double", [0.5, 0.50001]
    ) == ["Stay", "Churn"]


def test_normal_two_sided_tail_matches_erfc(spark):
    z_scores = [0, 0.3, -1.96, 1.999, 2, 2.001, 6, -12, 50]
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores]
    actual = evaluate_expression(
        spark, significance.normal_two_sided_tail("x"), "double", z_scores
    )
    assert actual == pytest.approx(expected, rel=1e-12, abs=0)


@pytest.mark.parametrize(
    ("degrees", "five_percent_point"),
    [
        (1, 3.841459),
        (2, 5.991465),
        (5, 11.070498),
        (22, 33.924438),
        (100, 124.342113),
        (1000, 1074.679449),
    ],
)
def test_chi_square_tail_matches_critical_values(spark, degrees, five_percent_point):
    actual = evaluate_expression(
        spark,
        significance.chi_square_tail("x", str(degrees)),
        "double",
        [five_percent_point, 0, 1e9],
    )
    assert actual == pytest.approx([0.05, 1, 0], abs=1e-7)


def test_kolmogorov_tail_matches_critical_values(spark):
    p_value_expr = significance.clamp_p_value(significance.kolmogorov_tail("x"))
    assert evaluate_expression(
        spark, p_value_expr, "double", [0, 0.1, 0.16, 1.358099]
    ) == pytest.approx([1, 1, 1, 0.05], abs=1e-6)
    assert evaluate_expression(spark, p_value_expr, "double", [4, None]) == [0, None]
