"""Parquet tables read with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skewer.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` under ``data_dir`` with its declared schema.

    The schema is applied on read, so column pruning and filter pushdown reach
    the Parquet scan and no file footer is used to infer types.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
