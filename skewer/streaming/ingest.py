"""Incremental ingest of raw JSON airfield lines.

Each micro-batch frames and parses the line files it receives and writes the
typed records and the quarantined ones to batch folders of two tables; the
checkpoint records which files are done. A batch must hold whole source
files, which holds when each source file's lines sit in one file of the line
table (a stream never splits a file across batches).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from skewer.schemas import AIRFIELD
from skewer.sources import json_records
from skewer.streaming.io import epoch_path


def airfield_batch_writer(table_dir: str, quarantine_dir: str):
    """``foreachBatch`` function: parse a batch of lines into the two tables."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        records = json_records.frame_records(batch).persist()
        try:
            good, bad = json_records.parse_records(records, AIRFIELD)
            good.write.mode("overwrite").parquet(epoch_path(table_dir, epoch_id))
            bad.write.mode("overwrite").parquet(epoch_path(quarantine_dir, epoch_id))
        finally:
            records.unpersist()
    return write
