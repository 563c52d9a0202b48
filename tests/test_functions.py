"""Edge-case tests for column functions."""

import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql.functions import col

from acreline.functions.numbers import format_money, divide_and_round, sum_of_products
from acreline.functions.parcels import base_parcel, county_of, review_parcel
from acreline.functions.text import (
    join_distinct_values,
    is_one_of,
    is_not_one_of,
    lookup_prefix,
)
from acreline.settings.land import COUNTIES
from tests.support.compare import values


def evaluate_expression(spark, expression, inputs, data_type="string"):
    rows = (
        spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
        .select(expression)
        .collect()
    )
    return [value for (value,) in rows]


def test_value_matching_ignores_only_case_and_trailing_spaces(spark):
    inputs = ["Fee", "FEE  ", " Fee", "Fee\t", "Fee Surface", None]
    assert evaluate_expression(spark, is_one_of("x", "fee "), inputs) == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]
    assert evaluate_expression(spark, is_not_one_of("x"), ["Fee", None]) == [
        True,
        False,
    ]


def test_lookup_prefix_uses_longest_match(spark):
    prefix_map = {"5": "short", "54-": "long"}
    assert evaluate_expression(
        spark, lookup_prefix("x", prefix_map), ["54-1", "54", "4", "", None]
    ) == ["long", "short", *[None] * 3]


def test_parses_parcel_numbers(spark):
    numbers = ["7", "7_1", "7_10", "7_1 ", "7 ", "_", "7_1_2"]
    assert evaluate_expression(spark, base_parcel("x"), numbers) == [
        "7",
        "7",
        "7",
        "7",
        "7 ",
        "",
        "7",
    ]
    assert evaluate_expression(spark, review_parcel(col("x")), numbers) == [
        "7",
        "7",
        "7_",
        "7",
        "7 ",
        "",
        "7_1",
    ]
    assert evaluate_expression(
        spark, county_of("x", COUNTIES), ["42-059-1", "42-0591", "39-1119"]
    ) == ["Greene", None, "Monroe"]


def test_join_distinct_values_sorts_by_code_point_and_returns_null_when_empty(spark):
    rows = [(1, "b"), (1, "É"), (1, "B"), (1, "b"), (1, None), (2, None), (3, "")]
    result_df = (
        spark.createDataFrame(rows, "k int, x string")
        .groupBy("k")
        .agg(join_distinct_values("x").alias("x"))
    )
    assert values(result_df, "k", "x") == [(1, "B,b,É"), (2, None), (3, "")]


def test_format_money_omits_leading_zero(spark):
    amounts = [
        Decimal(text) for text in ("5000", "0", "-0.5", "0.05", "-10.5", "1234567.8")
    ]
    formatted = evaluate_expression(spark, format_money("x"), amounts, "decimal(18,2)")
    assert formatted == ["5000.00", ".00", "-.50", ".05", "-10.50", "1234567.80"]


def test_divide_and_round_avoids_double_rounding(spark):
    rng = random.Random(7)
    just_under_half = (5 * 10**15 - 1, 10**18)
    pairs = [
        (1, 8),
        (-1, 8),
        (1, 0),
        (999_995, 100),
        (9_999_995, 1000),
        just_under_half,
    ]
    pairs += [(rng.randint(-(10**6), 10**6), rng.randint(1, 4000)) for _ in range(300)]

    def compute_expected(dividend, divisor):
        cents = int(abs(Fraction(dividend, divisor)) * 100 + Fraction(1, 2))
        return (
            Decimal(cents if dividend > 0 else -cents) / 100 if cents < 10**6 else None
        )

    result_df = spark.createDataFrame(pairs, "n bigint, d bigint").select(
        divide_and_round(col("n"), col("d"), 6, 2)
    )
    assert [value for (value,) in result_df.collect()] == [
        compute_expected(n, d) if d else None for n, d in pairs
    ]


def test_sum_of_products_preserves_sixteen_decimal_places(spark):
    raw_pairs = [
        ("9999999999.99999999", "9999999999.99999999"),
        ("-0.00000001", "0.00000003"),
        ("-7.25", "0.33333333"),
    ]
    pairs = [(Decimal(left), Decimal(right)) for left, right in raw_pairs]
    df = spark.createDataFrame(pairs, "a decimal(28,8), b decimal(28,8)")
    (total,) = df.agg(sum_of_products(col("a"), col("b"))).first()
    assert Fraction(total) == sum(
        Fraction(left) * Fraction(right) for left, right in pairs
    )
