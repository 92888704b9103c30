"""Size-checked broadcasts.

A side is broadcast only when its row count is known and under a limit;
otherwise the join falls back to a shuffle (with AQE splitting skewed
partitions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest table (rows) that is broadcast; above it a shuffle join is used.
BROADCAST_ROWS = 2_000_000


def sized_broadcast(df: DataFrame, rows: int, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` when its known row count is within ``limit``."""
    return F.broadcast(df) if rows <= limit else df
