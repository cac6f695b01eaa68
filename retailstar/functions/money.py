"""Money as integer cents, so sums do not depend on the order of addition."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(c) -> Column:
    """``round(x * 100)`` as a BIGINT; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col * 100).cast("bigint")
