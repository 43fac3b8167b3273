"""Edge-case tests for column functions."""

from datetime import date
from decimal import Decimal
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from barwright.functions import finance, numeric, text
from tests.support import collect_column, make_df


def evaluate_column_function(spark, function, cases: list, *types: str) -> list:
    arg_columns = [f"argument_{index}" for index in range(len(types))]
    schema = ", ".join(
        [
            "place int",
            *(f"{name} {data_type}" for name, data_type in zip(arg_columns, types)),
        ]
    )
    rows = [
        (index, *(case if len(types) > 1 else [case]))
        for index, case in enumerate(cases)
    ]
    return collect_column(
        make_df(spark, rows, schema).withColumn(
            "result", function(*map(F.col, arg_columns))
        ),
        "result",
        "place",
    )


@pytest.mark.parametrize(
    ("function", "types", "expected"),
    [
        (
            numeric.finite,
            ["double"],
            {1e308: 1e308, nan: None, inf: None, -inf: None, None: None},
        ),
        (
            numeric.whole_quotient,
            ["long", "long"],
            {(5, 2): 3, (-5, 2): -3, (5, -2): -3, (4, 3): 1, (5, 3): 2, (1, 0): None},
        ),
        (
            numeric.to_price,
            ["double"],
            {
                1.00005: Decimal("1.0001"),
                -1.00005: Decimal("-1.0001"),
                99999999.99995: None,
                nan: None,
            },
        ),
        (
            numeric.to_volume,
            ["double"],
            {
                0.5: 1,
                -2.5: -3,
                1e16: 10**16,
                2.0**63: None,
                1e19: None,
                nan: None,
                inf: None,
            },
        ),
        (numeric.to_volume, ["long"], {2**63 - 1: 2**63 - 1, 2**53 + 1: 2**53 + 1}),
        (
            text.parse_number,
            ["string"],
            {
                "-.5": -0.5,
                " 1e+3 ": 1000.0,
                "1,204.5": None,
                "1d": None,
                "0x1p3": None,
                "1e999": None,
            },
        ),
        (
            text.parse_whole_number,
            ["string"],
            {
                "12.0": 12,
                "9007199254740993": 2**53 + 1,
                "1.5": None,
                "9223372036854775808": None,
            },
        ),
        (
            text.parse_date,
            ["string"],
            {
                "2024-02-29": date(2024, 2, 29),
                "2026-02-29": None,
                "2026-2-3": None,
                "0000-01-01": None,
            },
        ),
        (
            text.is_valid_symbol,
            ["string"],
            {
                "BRK.B": True,
                "A" * 10: True,
                "A" * 11: False,
                "A\n": False,
                "": False,
                None: False,
            },
        ),
        (
            text.normalize_name,
            ["string"],
            {" \tbrk.b\n": "BRK.B", "a b": "A B", " x": "X"},
        ),
        (
            finance.rsi_zone,
            ["double"],
            {70.0: "overbought", 69.9: "neutral", 30.0: "oversold", None: None},
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_column_function_edge_cases(spark, function, types, expected):
    assert evaluate_column_function(spark, function, list(expected), *types) == list(
        expected.values()
    )


def test_percent_change_rounds_half_away_from_zero(spark):
    changes = evaluate_column_function(
        spark,
        lambda new, old: numeric.rounded_percent_change(new, old, 2),
        [(20201, 20000), (19799, 20000)],
        "long",
        "long",
    )
    assert changes == [1.01, -1.01]


def test_format_fixed_point_keeps_trailing_zeros_and_avoids_negative_zero(spark):
    formatted = evaluate_column_function(
        spark,
        lambda value: text.format_fixed_point(value, 2, suffix="%"),
        [-0.001, 1.005, 1234567.0, None],
        "double",
    )
    assert formatted == ["0.00%", "1.01%", "1234567.00%", None]


def test_market_position_is_neutral_at_threshold(spark):
    cases = [
        (0.105, 20_000),
        (0.1051, 20_000),
        (0.095, 20_000),
        (0.0949, 20_000),
        (9.0, None),
    ]
    signals = evaluate_column_function(
        spark,
        lambda quote_price, total: finance.market_position(quote_price, total, 200_000),
        cases,
        "double",
        "long",
    )
    assert signals == ["NEUTRAL", "OVERBOUGHT", "NEUTRAL", "OVERSOLD", "NEUTRAL"]
