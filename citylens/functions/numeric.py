"""Exact rounding and order-independent means.

A floating-point mean depends on summation order, so a repartitioned input can
move a mean across a half-cent and change which cities fall below it.  Means are
therefore summed in decimal, and every rounding of a ratio is done in integer
arithmetic: ``round(p / q, d)`` half away from zero is
``sign(p) * ((2*|p|*10^d + q) div (2*q)) / 10^d``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale used to sum prices exactly.  Prices are decimal text with a few decimals;
# six keeps every one of them exact.
PRICE_SCALE = 6
PRICE_DECIMAL = f"decimal(38,{PRICE_SCALE})"

# From here on a double has no decimals left, so such prices are summed as doubles;
# below it a decimal sum has room for more rows than any table holds.
LARGE_PRICE = 1e16


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def int_div(a: Column, b: Column) -> Column:
    """SQL integral division ``a div b``: exact on long and decimal operands, bigint result."""
    return F.call_function("div", a, b)


def finite(col: Column | str) -> Column:
    """The value when it is a finite number, else NULL (NaN and infinities count as NULL)."""
    c = _col(col)
    return F.when(F.abs(c) < F.lit(float("inf")), c)


def as_decimal(col: Column | str) -> Column:
    """A double below ``LARGE_PRICE`` as the exact value of its shortest decimal text; else NULL."""
    c = _col(col)
    return F.when(F.abs(c) < LARGE_PRICE, c).try_cast(PRICE_DECIMAL)


def price_total(col: Column | str) -> Column:
    """Aggregate of finite prices for :func:`exact_mean`: their exact sum, and what large ones need."""
    exact = as_decimal(col)
    return F.struct(F.sum(exact).alias("exact"), F.count(exact).alias("exact_cnt"), F.sum(_col(col)).alias("approx"))


def round_ratio(num: Column, den: Column, digits: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` decimals, as a double.

    ``num`` and ``den`` are integral (long, or decimal with scale 0) and ``den`` is
    a count.  NULL when ``den`` is 0 or NULL, whatever the ANSI setting.
    """
    scale = 10 ** digits
    q = int_div(F.abs(num) * F.lit(2 * scale) + den, den * F.lit(2))
    value = F.signum(num) * q / F.lit(float(scale))
    return F.when(den > 0, value.cast("double"))


def decimal_units(dec_sum: Column) -> Column:
    """A ``decimal(38,6)`` sum as an integral count of millionths."""
    return (dec_sum * F.lit(10 ** PRICE_SCALE)).cast("decimal(38,0)")


def exact_mean(total: Column, count: Column, digits: int = 2) -> Column:
    """Exact mean of ``count`` prices summed with :func:`price_total`, rounded half away from zero.

    The sum holds millionths, so the mean is ``units / (count * 10^6)``; rounding it
    to ``digits`` decimals stays in integer arithmetic and never depends on the
    order in which partial sums were combined.  With a price of ``LARGE_PRICE`` or
    more among them the mean is that of doubles.
    """
    shift = 10 ** (PRICE_SCALE - digits)
    scale = 10 ** digits
    units = decimal_units(total["exact"])
    den = count * F.lit(shift)
    q = int_div(F.abs(units) * F.lit(2) + den, den * F.lit(2))
    exact = (F.signum(units) * q / F.lit(float(scale))).cast("double")
    return F.when(count > 0, F.when(total["exact_cnt"] == count, exact).otherwise(F.round(total["approx"] / count, digits)))


def mean_of(total: Column, count: Column) -> Column:
    """Mean of ``count`` prices summed with :func:`price_total`, not rounded to places."""
    exact = F.when(total["exact_cnt"] == count, total["exact"].cast("double"))
    return F.when(count > 0, F.coalesce(exact, total["approx"]) / count)


def round_money(col: Column | str, digits: int = 2) -> Column:
    """A finite double rounded half away from zero on its decimal text (``2.675`` -> ``2.68``)."""
    return F.round(_col(col), digits)


def decimal_difference(high: Column | str, low: Column | str, digits: int = 2) -> Column:
    """``high - low`` computed on the prices' decimal values, rounded half away from zero."""
    diff = as_decimal(high) - as_decimal(low)
    return F.coalesce(F.round(diff, digits).cast("double"), F.round(_col(high) - _col(low), digits))
