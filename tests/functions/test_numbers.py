"""Tests for exact arithmetic, using Python's decimal module as the reference."""

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import col

from freshet.functions import numbers


def reference_round_half_up(value: Decimal) -> int:
    return int(value.to_integral_value(ROUND_HALF_UP))


def test_quotient_rounding_modes(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(-7, 8)
        for denominator in (-4, -2, 0, 2, 3)
    ]
    numerator = col("top")
    denominator = col("bottom")
    result_df = spark.createDataFrame(pairs, "top bigint, bottom bigint").select(
        numbers.truncated_quotient(numerator, denominator),
        numbers.rounded_quotient(numerator, denominator),
        numbers.floor_quotient(numerator, 3),
    )
    assert result_df.collect() == [
        (
            int(a / b) if b else None,
            reference_round_half_up(Decimal(a) / b) if b else None,
            a // 3,
        )
        for a, b in pairs
    ]


def test_mean_just_below_half_a_cent_rounds_down(spark):
    cases = {
        ("0.01", 2): Decimal("0.01"),
        ("-0.01", 2): Decimal("-0.01"),
        ("5000000.00", 1_000_000_001): Decimal("0.00"),
        ("19999999999999999.97", 2): Decimal("9999999999999999.99"),
        ("0.00", 0): None,
    }
    rows = [(Decimal(total), count) for total, count in cases]
    means_df = spark.createDataFrame(rows, "total decimal(38,2), count bigint").select(
        numbers.rounded_mean_price(col("total"), col("count"))
    )
    assert [mean for (mean,) in means_df.collect()] == list(cases.values())


def test_stddev_is_exact_for_large_values_and_rounding_ties(spark):
    rng = random.Random(1)
    samples = [[0, 0, 0, 1], [0, 0, 0, 3], [10**15] * 3 + [10**15 + 1], [5, 5]]
    samples += [
        [rng.randrange(20) for _ in range(rng.randint(2, 6))] for _ in range(200)
    ]
    aggregates = [
        (len(s), Decimal(sum(s)), Decimal(sum(v * v for v in s)))
        for s in [[4], *samples]
    ]
    result_df = spark.createDataFrame(
        aggregates, "n bigint, s decimal(38,0), q decimal(38,0)"
    ).select(numbers.rounded_sample_stddev(col("n"), col("s"), col("q")))

    def reference_stddev(sample: list[int]) -> int:
        n = len(sample)
        variance_numerator = n * sum(v * v for v in sample) - sum(sample) ** 2
        return reference_round_half_up(
            (Decimal(variance_numerator) / (n * (n - 1))).sqrt()
        )

    assert [value for (value,) in result_df.collect()] == [
        None,
        *map(reference_stddev, samples),
    ]
