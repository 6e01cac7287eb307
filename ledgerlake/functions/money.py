"""Money arithmetic: line revenue in both profiles and exactly rounded ratios."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.schemas import MONEY, PRICE


def decimal_price(price: Column, dtype: T.DecimalType = PRICE) -> Column:
    """Unit price as a decimal (default decimal(17,9)). NaN, and a price too large for
    the type, have no value and become NULL, which the not-null checks report."""
    return F.when(~F.isnan(price), price.try_cast(dtype))


def decimal_line_revenue(quantity: Column, unit_price: Column) -> Column:
    """quantity x decimal price, rounded to cents with halves away from zero; NULL
    when it does not fit decimal(18,2)."""
    exact = quantity.cast(T.DecimalType(20, 0)) * unit_price
    return F.round(exact, 2).try_cast(MONEY)


def float_line_revenue(quantity: Column, price: Column) -> Column:
    """quantity x price in doubles, rounded to cents with halves to even."""
    return F.rint(quantity.cast("double") * price * F.lit(100.0)) / F.lit(100.0)


def cents_to_decimal(value: Column, precision: int = 18) -> Column:
    """A double holding whole cents (such as a float line revenue) as an exact decimal."""
    return value.cast(T.DecimalType(precision, 2))


def _as_integer(value: Column, scale: int) -> Column:
    """A decimal of the given scale times 10**scale, as an integral decimal(38,0)."""
    return (value * F.lit(10**scale)).cast(T.DecimalType(38, 0))


def rounded_ratio(
    numerator: Column,
    denominator: Column,
    digits: int,
    *,
    factor: int = 1,
    operand_scale: int = 2,
    result_type: T.DecimalType | None = None,
) -> Column:
    """``numerator * factor / denominator`` rounded to ``digits`` decimals, halves away
    from zero, computed exactly in integers; NULL when the denominator is 0 or NULL.

    Spark's decimal division keeps only six decimals on wide operands, which can round
    twice; integer division with the remainder compared to half the divisor cannot.
    ``operand_scale`` is the number of decimals both operands carry (0 for counts).
    """
    n = _as_integer(numerator, operand_scale) * F.lit(factor * 10**digits)
    d = _as_integer(denominator, operand_scale)
    an = F.abs(n)
    ad = F.abs(d)
    q = (an / ad).cast(T.DecimalType(38, 0))
    # q above may be rounded up by the division; correct it to the floor.
    q = F.when(q * ad > an, q - F.lit(1)).otherwise(q)
    rem = an - q * ad
    magnitude = F.when(rem * F.lit(2) >= ad, q + F.lit(1)).otherwise(q)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    scaled = signed.cast(T.DecimalType(38, 0)) * F.lit(Decimal(1).scaleb(-digits))
    rtype = result_type or T.DecimalType(38, digits)
    return F.when(d != 0, scaled.cast(rtype))
