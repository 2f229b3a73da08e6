"""Streaming sources and an idempotent changelog sink.

Sources read a Parquet table as a stream of its files. The sink writes each
micro-batch to its own folder named by the batch id, overwriting it on a
replay, so together with the query's checkpoint a restart neither loses nor
repeats a batch. Aggregates run in update mode: each batch holds the keys
that changed, and the current result is the latest row per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skewer.schemas import TABLES
from skewer.sources.fs import completed_steps, is_dir

#: State that outgrows memory is kept on local disk and checkpointed with the query.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Batches after which the current result is written out as a whole.
MERGE_EVERY = 20


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` under ``data_dir`` with its declared schema.

    A table stored as a folder is streamed file by file; a table stored as a
    single file is streamed from its parent folder through a file-name filter.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def epoch_path(out_dir: str, epoch_id: int) -> str:
    return f"{out_dir.rstrip('/')}/epoch={epoch_id:012d}"


def epoch_writer(out_dir: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing batch ``n`` to ``out_dir/epoch=n`` (overwrite)."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(epoch_path(out_dir, epoch_id))
    return write


def run_until_caught_up(df: DataFrame, sink: Callable[[DataFrame, int], None],
                        checkpoint_dir: str, output_mode: str = "update",
                        name: str | None = None) -> StreamingQuery:
    """Process everything available now, then stop; resumes from ``checkpoint_dir``."""
    writer = (df.writeStream.outputMode(output_mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    conf = df.sparkSession.conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        query = writer.start()
        query.awaitTermination()
    finally:
        if before is None:
            conf.unset(STATE_STORE)
        else:
            conf.set(STATE_STORE, before)
    return query


def _merged_dir(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}-merged"


def _changes(spark: SparkSession, out_dir: str) -> tuple[DataFrame, list[int]]:
    """The last merged result with all later batches, and the numbers of these."""
    merged = completed_steps(spark, _merged_dir(out_dir), "upto=")
    last = merged[-1] if merged else -1
    later = [n for n in completed_steps(spark, out_dir, "epoch=") if n > last]
    parts = [spark.read.parquet(epoch_path(out_dir, n)).withColumn("epoch", F.lit(n).cast("long"))
             for n in later]
    if merged:
        parts.insert(0, spark.read.parquet(f"{_merged_dir(out_dir)}/upto={last}"))
    if not parts:
        raise ValueError(f"no complete batch in {out_dir}")
    changes = parts[0]
    for part in parts[1:]:
        changes = changes.unionByName(part)
    return changes, later


def _latest(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in changes.columns if c not in keys and c != "epoch"]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values), "epoch").alias("_v"), F.max("epoch").alias("epoch"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values], "epoch")


def read_latest(spark: SparkSession, out_dir: str, keys: Sequence[str],
                merge_every: int = MERGE_EVERY) -> DataFrame:
    """The latest row per key of an update-mode changelog.

    Once ``merge_every`` batches have come since the last merge, the result is
    written beside the changelog, and later reads start from there.
    """
    changes, later = _changes(spark, out_dir)
    if len(later) >= merge_every:
        path = f"{_merged_dir(out_dir)}/upto={later[-1]}"
        _latest(changes, keys).write.mode("overwrite").parquet(path)
        changes = spark.read.parquet(path)
        return changes.drop("epoch")
    return _latest(changes, keys).drop("epoch")
