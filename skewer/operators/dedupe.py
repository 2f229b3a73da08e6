"""Keeping one copy of repeated rows.

Feeds may deliver the same row twice; a key names the copies, and copies are
identical, so any one serves. Deduplication is a shuffle on the key, whose
values are spread evenly (purchase ids, not buyer ids), so it does not suffer
from a skewed business key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def once_per_key(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """One row per distinct value of ``keys``.

    Project to the needed columns before calling: only those are shuffled.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.dropDuplicates(keys)
