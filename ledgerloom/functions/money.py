"""Exact money arithmetic on Spark columns.

Amounts are stored as doubles rounded to cents, but every sum and mean is computed on
whole cents: integer addition is exact and associative, so the result does not depend on
partitioning or summation order.  Usual amounts add up in a ``long``, much cheaper than wide
decimals, which take over for very large ones.
A cent count converts back to the nearest double with one IEEE division, which is
correctly rounded, so ``cents_to_amount(cents(x)) == x`` for every cent-rounded double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for 18 integer digits and 10 fractional digits of a unit price.
PRICE_DECIMAL = "decimal(28,10)"
# Sums of cents beyond what a long holds.
CENTS_DECIMAL = "decimal(38,0)"


def revenue_from_price(unit_price: Column, quantity: Column) -> Column:
    """Unit price times quantity, rounded half away from zero to cents, as a double.

    The price enters as its shortest decimal form (Spark's double-to-decimal cast goes
    through that form), so 1.005 counts as 1.005 rather than the binary 1.00499999...
    A price of more than 18 integer digits is multiplied as a double, which has no cents at
    that size.  Null only when either input is null or the price is no number.
    """
    exact = F.round(unit_price.try_cast(PRICE_DECIMAL) * quantity, 2).cast("double")
    return F.coalesce(exact, F.when(~F.isnan(unit_price), unit_price * quantity))


def cents(amount: Column) -> Column:
    """Whole cents of a cent-rounded double amount, as a long (null stays null).

    Amounts beyond 40 quadrillion count as that much, which keeps their order; sums come
    from ``sum_cents``.
    """
    scaled = amount * F.lit(100.0)
    return F.rint(F.when(F.abs(scaled) > F.lit(4e18), F.signum(scaled) * F.lit(4e18)).otherwise(scaled)).cast("long")


def exact_cents(amount: Column) -> Column:
    """Whole cents as a wide decimal; null for a null amount and from 1e36 on."""
    return F.rint(amount * F.lit(100.0)).try_cast(CENTS_DECIMAL)


def sum_cents(amount: Column) -> Column:
    """Aggregate: the exact sum of cents as a wide decimal, null without any amount.

    Usual amounts are added as longs, which is fast; those from a billion on, and with them
    any sum that a long could not hold, as decimals.  One amount of 1e36 or more, or a sum
    beyond 38 digits, makes the result null.
    """
    usual = F.abs(amount) < F.lit(1e9)
    small = F.sum(F.when(usual, F.rint(amount * F.lit(100.0)).cast("long"))).cast(CENTS_DECIMAL)
    large = F.try_sum(F.when(~usual, exact_cents(amount)))
    none_large = F.coalesce(F.max(F.abs(amount)) < F.lit(1e9), F.lit(True))
    without_cents = F.max(F.abs(amount)) >= F.lit(1e36)
    return F.when(none_large, small).when(~without_cents, F.coalesce(small, F.lit(0).cast(CENTS_DECIMAL)) + large).cast(CENTS_DECIMAL)


def cents_to_amount(cent_count: Column) -> Column:
    """The double nearest to ``cent_count / 100``."""
    return cent_count.cast("double") / F.lit(100.0)


def half_up_div(numerator: Column, denominator: Column) -> Column:
    """Whole quotient rounded half away from zero, as a wide decimal; null when the denominator is 0 or null."""
    num, den = numerator.cast(CENTS_DECIMAL), F.nullif(denominator.cast(CENTS_DECIMAL), F.lit(0).cast(CENTS_DECIMAL))
    top, bottom = F.abs(num), F.abs(den)
    exact = F.call_function("div", top * 2 + bottom, bottom * 2).cast(CENTS_DECIMAL)
    # A quotient beyond 18 digits doesn't fit the whole-number division.
    magnitude = F.when(top < bottom * F.lit(10**18).cast("decimal(19,0)"), exact).otherwise(F.round(top / bottom).cast(CENTS_DECIMAL))
    return F.when((num < 0) != (den < 0), -magnitude).otherwise(magnitude)


def sum_amount(sum_of_cents: Column) -> Column:
    """Exact sum expressed in cents, as a double amount."""
    return cents_to_amount(sum_of_cents)


def mean_amount(sum_of_cents: Column, count: Column) -> Column:
    """Exact mean of cent amounts rounded half-up to cents, as a double; null on count 0."""
    return cents_to_amount(half_up_div(sum_of_cents, count))
