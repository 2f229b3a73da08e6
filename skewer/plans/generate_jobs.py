"""Synthetic purchase feeds drawn from the customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewer.operators import generate
from skewer.sources.sinks import write_delimited
from skewer.sources.tables import read_table

#: Rows of the uniform and of the skewed feed.
PURCHASES = 5_000_000
SKEWED_PURCHASES = 13_000_000


def _customers(spark, data_dir):
    return read_table(spark, data_dir, "customers")


def gen_purchases(spark: SparkSession, data_dir: str, n: int = PURCHASES,
                  seed: int = 0) -> DataFrame:
    """``n`` uniform synthetic purchases of existing customers."""
    return generate.gen_purchases(_customers(spark, data_dir), n, seed)


def gen_skewed_purchases(spark: SparkSession, data_dir: str, n: int = SKEWED_PURCHASES,
                         seed: int = 0) -> DataFrame:
    """``n`` synthetic purchases, six planted hot buyers holding 46.6% of them."""
    return generate.gen_skewed_purchases(_customers(spark, data_dir), n, seed=seed)


def run_gen_purchases(spark: SparkSession, data_dir: str, out_dir: str, n: int,
                      skewed: bool = False, seed: int = 0, header: bool = True) -> DataFrame:
    """Write ``n`` generated purchases as CSV text (with a header by default)."""
    customers = _customers(spark, data_dir)
    df = (generate.gen_skewed_purchases(customers, n, seed=seed) if skewed
          else generate.gen_purchases(customers, n, seed))
    write_delimited(df, out_dir, header=header)
    return df
