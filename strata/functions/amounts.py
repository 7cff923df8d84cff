"""Repairs of order-line amounts and unit prices.

The order matters: the price is derived from the *repaired* amount, while the
amount is repaired from the price *as read*.  Apply them in two projections
(``repaired_sales`` first), never in one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import col_


def repaired_sales(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """quantity * abs(price) when sales is NULL, <= 0 or differs from it.

    A comparison with a NULL product is not true, so a positive amount
    survives when quantity or price is unknown.  The product is computed and
    compared in 64 bits; a repaired amount that does not fit an int is NULL.
    """
    s, q, p = col_(sales), col_(quantity), col_(price)
    product = q.cast("bigint") * F.abs(p.cast("bigint"))
    needs_fix = s.isNull() | (s <= 0) | (s != product)
    return F.when(needs_fix, product.try_cast("int")).otherwise(s)


def derived_price(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """sales / quantity, truncated toward zero, when price is NULL or <= 0.

    ``sales`` must already be repaired.  A zero or NULL quantity gives NULL.
    """
    s, q, p = col_(sales), col_(quantity), col_(price)
    quotient = F.when(q != 0, (s.cast("bigint") / q.cast("bigint")).cast("bigint").try_cast("int"))
    return F.when(p.isNull() | (p <= 0), quotient).otherwise(p)
