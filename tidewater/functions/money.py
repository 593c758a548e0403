"""Exact decimal money arithmetic.

Rounding a product divided by 100 to cents equals rounding the product to a whole
number and moving the point, which avoids the double rounding a decimal division
with limited scale would introduce (1 x 0.01 at 49.999% is 0.00, not 0.01).
Spark rounds decimals half up, away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def net_amount(quantity, unit_price) -> Column:
    """``round(quantity * unit_price, 2)``."""
    return F.round(_c(quantity).cast("decimal(10,0)") * _c(unit_price), 2).cast(MONEY)


def tax_amount(quantity, unit_price, rate_percent) -> Column:
    """``round(quantity * unit_price * rate / 100, 2)``, exact, half away from zero."""
    product = _c(quantity).cast("decimal(10,0)") * _c(unit_price) * _c(rate_percent)
    return (F.round(product, 0) / F.lit(100)).cast(MONEY)


def line_amounts(quantity, unit_price, rate_percent) -> list[Column]:
    """Net, tax and gross, gross being the sum of the two rounded values."""
    net = net_amount(quantity, unit_price)
    tax = tax_amount(quantity, unit_price, rate_percent)
    return [
        net.alias("total_excluding_tax"),
        tax.alias("tax_amount"),
        (net + tax).cast(MONEY).alias("total_including_tax"),
    ]
