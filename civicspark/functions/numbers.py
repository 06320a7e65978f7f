"""Numeric predicates and formulas, as SQL fragments that also work inside lambdas and rules."""

from __future__ import annotations

from decimal import Decimal


def finite(value: str) -> str:
    """Return SQL that is true unless the value is null, NaN or infinite. Spark orders NaN above infinity."""
    return f"coalesce(abs(double({value})) < double('inf'), false)"


def wide_decimal_sql(value: str) -> str:
    """Return SQL that casts an integer to a 38-digit decimal, for comparisons that must be free of rounding error."""
    return f"CAST({value} AS decimal(38, 0))"


def to_exact_ratio(threshold: float) -> tuple[int, int]:
    """Return the exact numerator and denominator of a threshold's decimal representation."""
    return Decimal(str(threshold)).as_integer_ratio()


def ratio_sort_key_sql(numerator: str, denominator: str) -> str:
    """Return SQL for an exact sort key of a ratio of positive integers, since doubles can tie or misorder close ratios.

    The key is the quotient to 54 decimals, by long division. Distinct ratios of 64-bit integers differ within 38.
    """
    digit_groups = []
    dividend = wide_decimal_sql(numerator)
    for _ in range(4):
        digit_groups.append(f"{dividend} DIV {denominator}")
        dividend = f"(({dividend} % {denominator}) * {10**18})"
    return f"array({', '.join(digit_groups)})"


def percent_change_sql(value: str, previous: str) -> str:
    """Return SQL for the percent change from ``previous``, or null if ``previous`` is null or zero."""
    return f"try_divide(({value} - {previous}) * 100D, {previous})"


def exact_square_sql(value: str) -> str:
    """Return SQL for the exact square of an integer."""
    return f"({wide_decimal_sql(value)} * {wide_decimal_sql(value)})"


def is_outlier_sql(
    value: str, count: str, total: str, sum_squares: str, z_threshold: float
) -> str:
    """Return SQL for whether an integer is over ``z_threshold`` population standard deviations from its group's mean.

    The group is described by its count, sum and sum of squares. Exact ties occur: with nine equal values and one
    other, the latter has a z-score of exactly three. The test therefore uses integer arithmetic unless it overflows.
    """
    numerator, denominator = to_exact_ratio(z_threshold)
    scaled_deviation = (
        f"(({wide_decimal_sql(count)} * {value} - {total}) * {denominator})"
    )
    scaled_variance = f"try_subtract(try_multiply({sum_squares}, {count}), try_multiply({wide_decimal_sql(total)}, {total}))"
    exact_check = f"try_multiply({scaled_deviation}, {scaled_deviation}) > try_multiply({scaled_variance}, {numerator * numerator})"
    approx_check = f"pow({scaled_deviation}, 2) > {numerator * numerator} * greatest(double({sum_squares}) * {count} - pow({total}, 2), 0D)"
    return f"coalesce({exact_check}, {approx_check})"
