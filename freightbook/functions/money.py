"""Brazilian money text: '1.234.567,89'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from freightbook.functions.common import as_col


def format_brl(col) -> Column:
    """Render a number as Brazilian money text with two decimals.

    The value is taken as the nearest double and rounded to two decimals on its
    exact binary value, ties to even (2.675 -> '2,67', 0.125 -> '0,12',
    -0.001 -> '-0,00').  NULL, NaN and text that does not parse give '0,00'.

    The double is split into its whole part and its fraction, both exact
    below 2**53; the fraction's decimal form is then within 1e-17 of its
    binary value, so rounding it half to even in decimal rounds the exact
    value.  The sum is formatted as a decimal (grouping ',' and point '.'),
    and the two marks are swapped.  Amounts from 10**18 up have no fraction and
    may have at most 36 digits.
    """
    x = as_col(col).try_cast("double")
    x = F.coalesce(F.nanvl(x, F.lit(0.0)), F.lit(0.0))
    a = F.abs(x)
    large = a >= 1e18  # beyond what floor gives as a long
    whole = F.floor(F.when(large, F.lit(0.0)).otherwise(a))
    cents = F.bround((F.when(large, F.lit(0.0)).otherwise(a) - whole).cast("decimal(38,20)"), 2)
    total = F.when(large, a.cast("decimal(38,2)")).otherwise((whole.cast("decimal(38,0)") + cents).cast("decimal(38,2)"))
    negative = (x < 0) | ((x == 0) & x.cast("string").startswith("-"))
    text = F.format_number(total, 2)
    return F.translate(F.when(negative, F.concat(F.lit("-"), text)).otherwise(text), ",.", ".,")
