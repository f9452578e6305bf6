"""Share arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def share_of(part: Column | str, total: Column | str) -> Column:
    """part / total in double precision; null when total is 0 or null."""
    part = F.col(part) if isinstance(part, str) else part
    total = F.col(total) if isinstance(total, str) else total
    return F.try_divide(part.cast("double"), total.cast("double"))


def round_share(share: Column) -> Column:
    """Round to two places half-to-even on the binary value (rint(100 x) / 100).

    ``round`` and ``bround`` decide ties on the decimal value and disagree
    with this on shares such as 1/8 and 23/40.
    """
    return F.rint(share * 100) / 100
