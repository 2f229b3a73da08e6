"""Running aggregates over the purchase and link streams.

Purchases can arrive twice, and late by any time. A repeat is dropped by
streaming deduplication on ``trans_id`` before it reaches an aggregate, and
every id stays in the state store, so no row is ever dropped for being late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def utc_day(ts: str):
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400 * 1_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / micros_per_day).cast("int"))


def distinct_purchases(purchases: DataFrame, cols: list[str]) -> DataFrame:
    """Streaming purchases once per ``trans_id``, however late a repeat comes."""
    return purchases.select("trans_id", *cols).dropDuplicates(["trans_id"])


def customer_totals(purchases: DataFrame) -> DataFrame:
    """Running ``cust_id, n_trans, total`` over distinct purchases."""
    p = distinct_purchases(purchases.where(F.col("cust_id").isNotNull()),
                           ["cust_id", "trans_total"])
    return p.groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("n_trans"),
        F.coalesce(F.sum("trans_total"), F.lit(0.0)).alias("total"))


def basket_stats(purchases: DataFrame, threshold: float = 200) -> DataFrame:
    """Running sum, mean, min and max total per basket size, totals >= threshold."""
    p = distinct_purchases(purchases.where(F.col("trans_total") >= threshold),
                           ["num_items", "trans_total"])
    return p.groupBy("num_items").agg(
        F.sum("trans_total").alias("sum_total"),
        F.avg("trans_total").alias("avg_total"),
        F.min("trans_total").alias("min_total"),
        F.max("trans_total").alias("max_total"))


def daily_totals(purchases: DataFrame) -> DataFrame:
    """Running purchases and spend per UTC day of ``trans_time``, late rows included."""
    p = distinct_purchases(purchases.where(F.col("trans_time").isNotNull()),
                           ["trans_time", "trans_total"])
    return p.groupBy(utc_day("trans_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_trans"),
        F.coalesce(F.sum("trans_total"), F.lit(0.0)).alias("total"))


def out_degrees(links: DataFrame) -> DataFrame:
    """Running ``node, out_degree`` over links with both endpoints."""
    return (links.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
            .groupBy(F.col("src").alias("node"))
            .agg(F.count(F.lit(1)).alias("out_degree")))
