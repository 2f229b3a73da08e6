"""Idempotent loads into keyed Parquet tables.

A feed can be delivered again or overlap an earlier delivery. Loading
inserts only rows whose key the target does not hold yet, so rerunning a load
leaves the target unchanged. Parquet has no transactional merge; an
anti-join against the committed keys followed by an append gives the same
effect, and a failed append leaves nothing committed, so a rerun is safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skewer.operators.dedupe import once_per_key
from skewer.sources.fs import has_files


def merge_new_keys(spark: SparkSession, incoming: DataFrame, target_path: str,
                   keys: str | Sequence[str]) -> int:
    """Append to ``target_path`` the rows of ``incoming`` whose key is new.

    ``incoming`` may hold repeated rows (identical per key); one copy is
    kept. Returns the number of rows appended.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    fresh = once_per_key(incoming, keys)
    if has_files(spark, target_path):
        held = spark.read.schema(incoming.schema).parquet(target_path).select(*keys)
        fresh = fresh.join(held, keys, "left_anti")
    counted = Observation()
    fresh.observe(counted, F.count(F.lit(1)).alias("n")).write.mode("append").parquet(target_path)
    return counted.get["n"]


def merge_latest(target: DataFrame, changes: DataFrame, key: str, order: str) -> DataFrame:
    """``target`` with each changed or new key's values from its last row in ``changes``.

    Values are taken with their nulls; changes without a key do nothing, and
    merging the same changes again gives the same table.
    """
    values = [name for name in target.columns if name != key]
    latest = (changes.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.max_by(F.struct(*values), order).alias("latest")).select(key, "latest.*"))
    return (target.dropDuplicates([key]).join(latest.select(key), key, "left_anti")
            .unionByName(latest))
