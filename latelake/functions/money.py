"""Exact money arithmetic.

Amounts are summed as ``DECIMAL`` cents so totals do not depend on the order
in which partial sums meet, and ratios are rounded on exact integers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CENTS = T.DecimalType(18, 2)


def to_cents(amount: Column) -> Column:
    return amount.cast(CENTS)


def exact_sum(amount: Column) -> Column:
    """Sum of amounts on cents; NULL when every amount is NULL."""
    return F.sum(to_cents(amount))


def ratio_half_away(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals.

    Both operands must hold whole numbers (counts, or amounts in cents).  The
    rounding is done by integer division, so no binary fraction is involved:
    ``q = (2|n| * 10^p + |d|) div (2|d|)``, then the sign.  NULL when ``den``
    is 0 or either side is NULL.
    """
    scale = 10 ** places
    n = F.abs(num).cast("decimal(38,0)")
    d = F.abs(den).cast("decimal(38,0)")
    x = n * F.lit(2 * scale).cast("decimal(38,0)") + d
    y = d * F.lit(2).cast("decimal(38,0)")
    q = ((x - F.pmod(x, y)) / y).cast("decimal(38,0)")
    signed = q * F.signum(num).cast("decimal(38,0)") * F.signum(den).cast("decimal(38,0)")
    return F.when(den == 0, F.lit(None)).otherwise(
        (signed.cast("double") / F.lit(float(scale))))
