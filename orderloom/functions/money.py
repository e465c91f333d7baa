"""Exact arithmetic on amounts that are stored as doubles.

Floating-point sums depend on row order, and the error is enough to push a customer across a tier
threshold or change a result by a cent. Amounts are therefore treated as their original decimal
values, and only the result is converted back to a double.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide, try_sum, when

_MILLION = 1e6

# Amounts below this limit are exactly representable as doubles once scaled to whole millionths.
_EXACT_MILLIONTHS = 1e9


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def exact(amount: Column | str) -> Column:
    """Cast the amount to decimal, returning null if it has more than 20 integer digits."""
    return _to_column(amount).try_cast("decimal(38,18)")


def exact_sum(amount: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum amounts to the double nearest their decimal total, optionally ``over`` a window.

    Integer-valued doubles add without error, so whole units and millionths are summed separately.
    This is several times cheaper than summing high-precision decimals. Only amounts with more than
    six decimal places fall back to a decimal cast, which preserves the fraction to 16 places.
    """
    amount = _to_column(amount)
    whole_units = rint(amount)
    scaled = rint(amount * _MILLION)
    scales_exactly = (scaled / _MILLION == amount) & (F.abs(amount) < _EXACT_MILLIONTHS)
    decimal_fraction = coalesce(
        (exact(amount) - exact(whole_units)).cast("double"), lit(0.0)
    )
    millionths = when(scales_exactly, scaled - whole_units * _MILLION).otherwise(
        decimal_fraction * _MILLION
    )

    total_units = F.sum(whole_units)
    total_millionths = F.sum(millionths)
    if over is not None:
        total_units = total_units.over(over)
        total_millionths = total_millionths.over(over)
    total_scales_exactly = (rint(total_millionths) == total_millionths) & (
        F.abs(total_units) < _EXACT_MILLIONTHS
    )
    return when(
        total_scales_exactly, (total_units * _MILLION + total_millionths) / _MILLION
    ).otherwise(total_units + total_millionths / _MILLION)


def round_to_cents(amount: Column | str) -> Column:
    """Round the decimal value half up to two places, e.g. 1.005 to 1.01."""
    return F.round(amount, 2)


def rounded_ratio(total: Column | str, count: Column | str) -> Column:
    """Compute ``total / count`` in decimal, rounded half up to two places; null if count is 0."""
    decimal_ratio = F.round(try_divide(exact(total), count), 2).cast("double")
    return coalesce(decimal_ratio, try_divide(total, count))


def rounded_mean_of_ratios(total_col: str, divisor_col: str, count_col: str) -> Column:
    """Compute the mean of pre-aggregated ratios, rounded half up to two places.

    Each row represents ``count_col`` ratios that share the denominator ``divisor_col`` and whose
    numerators sum to ``total_col``. Pre-aggregating avoids most of the expensive decimal divisions.
    """
    quotient = try_divide(exact(total_col), divisor_col)
    # Repeating decimals stop at 18 places; rounding to 15 first restores exact half-cent ties.
    decimal_mean = F.round(
        F.round(try_divide(try_sum(quotient), F.sum(count_col)), 15), 2
    )
    double_mean = try_divide(
        F.sum(try_divide(total_col, divisor_col)), F.sum(count_col)
    )
    all_fit_decimal = F.count(quotient) == F.count(total_col)
    return coalesce(when(all_fit_decimal, decimal_mean.cast("double")), double_mean)


def percentage(count: Column | str, total: Column | str) -> Column:
    """Compute ``100 * count / total``, rounded half up to two places; null if total is 0."""
    return rounded_ratio(_to_column(count) * 100, total)
