"""Customer label: trade name, a space and the tax id, cut to a width."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from freightbook.functions.common import as_col

LABEL_WIDTH = 100


def full_label(name, tax_id) -> Column:
    """Name + ' ' + tax id as stored; NULL when either part is NULL."""
    return F.concat(as_col(name), F.lit(" "), as_col(tax_id))


def customer_label(name, tax_id, width: int = LABEL_WIDTH) -> Column:
    """Label cut to its first ``width`` characters (code points).

    ``concat`` keeps NULL when a part is missing, so no partial label appears;
    a varchar cast would not truncate and ``concat_ws`` would skip NULLs.
    """
    return F.substring(full_label(name, tax_id), 1, width)
