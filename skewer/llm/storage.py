"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skewer.session import new_work_dir


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate table and read it again.

    Later steps start from the files, which outlive lost executors.
    """
    spark = table.sparkSession
    path = f"{new_work_dir(spark, purpose)}/table"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
