"""Size check for joins that broadcast one side on purpose.

Joins leave the choice to Spark, which broadcasts a side at run time when its
measured size is under the session's threshold, and splits skewed partitions
otherwise. A job that forces a broadcast checks the size first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest table that a job may broadcast by itself, in rows.
BROADCAST_ROW_LIMIT = 2_000_000


def checked_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` if it has at most ``limit`` rows, else ``df``; counts in parallel."""
    return F.broadcast(df) if df.count() <= limit else df
