"""Money arithmetic on ``decimal(18,2)`` amounts.

Amounts stay decimal end to end, so sums are exact and independent of the
order rows arrive in.  Rounded means are computed in integer cents, which
rounds half up exactly instead of rounding an already rounded quotient.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schema import MONEY, MONEY_SUM

# Cents are summed in two parts, multiples of this and the rest, so neither sum can leave a 64-bit integer.
PART = 10**9


def money_sum(amount: Column) -> Column:
    """Exact sum of ``decimal(18,2)`` amounts, NULL when none is known: the same as ``sum``, for less memory and shuffle.

    ``sum`` keeps a decimal of 28 digits per group, which a task stores and
    shuffles at variable length; two integers take half of that.
    """
    cents = (amount * 100).cast("bigint")
    parts = F.sum(F.call_function("div", cents, F.lit(PART))).cast("decimal(19,0)")
    return ((parts * PART + F.sum(cents % PART)) / 100).cast(MONEY_SUM)


def rounded_mean(total: Column, n: Column) -> Column:
    """Mean ``total / n`` rounded half up (away from zero) to 2 places.

    ``total`` is an exact decimal sum of 2-place amounts and ``n`` the number of
    amounts in it; the result is NULL when ``n`` is 0 or NULL.
    """
    cents = (F.abs(total) * 100).cast("decimal(38,0)")
    n_dec = n.cast("decimal(38,0)")
    numerator = cents * 2 + n_dec
    denominator = n_dec * 2
    # Integer division done exactly: subtracting the remainder first leaves a
    # multiple of the denominator, so the decimal quotient needs no rounding
    # however many amounts the group holds.
    quotient = (numerator - F.pmod(numerator, denominator)) / denominator
    value = F.signum(total).cast("decimal(38,0)") * quotient / 100
    return F.when(n > 0, value.cast(MONEY))


def exact_mean(total: Column, n: Column) -> Column:
    """Unrounded mean as a double: the exact decimal sum divided by ``n``."""
    return F.when(n > 0, total.cast("double") / n.cast("double"))


def money_or_zero(value: Column) -> Column:
    """A money sum with NULL (no priced rows) shown as 0.00."""
    return F.coalesce(value, F.lit(0).cast("decimal(28,2)"))


def line_amount(quantity: Column, unit_price: Column) -> Column:
    """Line total: quantity times unit price, rounded half up to 2 places."""
    return F.round(quantity.cast("decimal(10,0)") * unit_price, 2).cast(MONEY)
