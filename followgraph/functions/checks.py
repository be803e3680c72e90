"""Size checks that guard broadcasts and driver-side reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold before a job falls back to a shuffle join.
DEFAULT_BROADCAST_ROWS = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Counting stops early: only ``max_rows + 1`` rows are ever requested.
    """
    return df.limit(max_rows + 1).count() <= max_rows
