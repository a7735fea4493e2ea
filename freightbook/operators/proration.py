"""Charge proration: each leg carries ``amount * leg_total / amount_receivable``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from freightbook.functions.common import as_col
from freightbook.operators.columns import is_zero_or_null

SHARE_TYPE = "decimal(38,9)"
ON_ZERO_MODES = ("zero", "error")


def prorate(amount, part, whole, on_zero: str = "error") -> Column:
    """Share of ``amount`` carried by ``part`` out of ``whole``.

    First rule wins:
      * ``part`` NULL or 0 -> 0
      * ``amount`` or ``whole`` NULL -> 0
      * ``whole`` 0 -> an error (``on_zero='error'``) or 0 (``on_zero='zero'``)
      * otherwise ``amount * part / whole`` as decimal(38,9), the exact quotient
        rounded half away from zero.
    No remainder is redistributed.  The error does not depend on ANSI mode.
    """
    if on_zero not in ON_ZERO_MODES:
        raise ValueError(f"on_zero must be one of {ON_ZERO_MODES}, not {on_zero!r}")
    a, p, w = as_col(amount), as_col(part), as_col(whole)
    zero = F.lit(0).cast(SHARE_TYPE)
    quotient = (a * p / w).cast(SHARE_TYPE)
    if on_zero == "error":
        at_zero = F.raise_error(F.lit("charge proration divides by a zero amount_receivable")).cast(SHARE_TYPE)
    else:
        at_zero = zero
    return (
        F.when(is_zero_or_null(p), zero)
        .when(a.isNull() | w.isNull(), zero)
        .when(w == 0, at_zero)
        .otherwise(quotient)
    )
