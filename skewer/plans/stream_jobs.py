"""Streaming jobs over the purchase, link and airfield-line tables.

Each job reads its table as a stream, processes everything available, and
stops; rerunning it with the same folders resumes from the checkpoint. The
``(spark, data_dir)`` query functions run a job in a fresh folder under the
session's checkpoint root and return its current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skewer.plans.ingest_jobs import AIRFIELD_INGEST_SQL
from skewer.session import new_work_dir
from skewer.streaming import aggregates
from skewer.streaming.ingest import airfield_batch_writer
from skewer.streaming.io import epoch_writer, read_latest, run_until_caught_up, table_stream


def run_purchase_aggregate(spark: SparkSession, data_dir: str, work_dir: str, kind: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Run one purchase stream aggregate in ``work_dir`` and return its current result.

    ``kind`` is ``customer_totals``, ``basket_stats`` or ``daily_totals``.
    """
    build, keys = {
        "customer_totals": (aggregates.customer_totals, ["cust_id"]),
        "basket_stats": (aggregates.basket_stats, ["num_items"]),
        "daily_totals": (aggregates.daily_totals, ["day"]),
    }[kind]
    stream = table_stream(spark, data_dir, "purchases", max_files_per_trigger)
    out = f"{work_dir}/out"
    run_until_caught_up(build(stream), epoch_writer(out), f"{work_dir}/checkpoint")
    return read_latest(spark, out, keys)


def run_link_out_degrees(spark: SparkSession, data_dir: str, work_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain out-degrees over the link stream in ``work_dir``; return the result."""
    stream = table_stream(spark, data_dir, "links", max_files_per_trigger)
    out = f"{work_dir}/out"
    run_until_caught_up(aggregates.out_degrees(stream), epoch_writer(out),
                        f"{work_dir}/checkpoint")
    return read_latest(spark, out, ["node"])


def run_airfield_stream(spark: SparkSession, data_dir: str, work_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Append newly arrived airfield files to ``work_dir/table``; quarantine bad records."""
    stream = table_stream(spark, data_dir, "airfield_lines", max_files_per_trigger)
    sink = airfield_batch_writer(f"{work_dir}/table", f"{work_dir}/quarantine")
    run_until_caught_up(stream, sink, f"{work_dir}/checkpoint", output_mode="append")
    return spark.read.parquet(f"{work_dir}/table").drop("epoch")


def purchase_stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running purchase count and spend per buyer id, from the purchase stream."""
    return run_purchase_aggregate(spark, data_dir, new_work_dir(spark, "stream-totals"),
                                  "customer_totals").select("cust_id", "n_trans", "total")


def purchase_stream_basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming basket-size report over purchases of at least 200."""
    return run_purchase_aggregate(spark, data_dir, new_work_dir(spark, "stream-baskets"),
                                  "basket_stats").select(
        "num_items", "sum_total", "avg_total", "min_total", "max_total")


def purchase_stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and spend per UTC day, late rows included, from the purchase stream."""
    return run_purchase_aggregate(spark, data_dir, new_work_dir(spark, "stream-daily"),
                                  "daily_totals").select("day", "n_trans", "total")


def link_stream_out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-degree per node maintained over the link stream."""
    return run_link_out_degrees(spark, data_dir, new_work_dir(spark, "stream-links")).select(
        "node", "out_degree")


def airfield_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airfield records ingested incrementally from the raw line stream."""
    return run_airfield_stream(spark, data_dir, new_work_dir(spark, "stream-airfields"))


# ------------------------------------------------------- the results in SQL

_P = "(SELECT DISTINCT trans_id, cust_id, trans_total, num_items, trans_time FROM purchases)"

PURCHASE_STREAM_CUSTOMER_TOTALS_SQL = f"""
SELECT cust_id, count(*) AS n_trans, coalesce(sum(trans_total), 0.0) AS total
FROM {_P} WHERE cust_id IS NOT NULL GROUP BY cust_id"""

PURCHASE_STREAM_BASKET_STATS_SQL = f"""
SELECT num_items, sum(trans_total) AS sum_total, avg(trans_total) AS avg_total,
       min(trans_total) AS min_total, max(trans_total) AS max_total
FROM {_P} WHERE trans_total >= 200 GROUP BY num_items"""

PURCHASE_STREAM_DAILY_TOTALS_SQL = f"""
SELECT CAST(trans_time AS DATE) AS day, count(*) AS n_trans,
       coalesce(sum(trans_total), 0.0) AS total
FROM {_P} WHERE trans_time IS NOT NULL GROUP BY 1"""

#: Once all input is consumed, the stream holds the same rows as the batch ingest.
AIRFIELD_STREAM_INGEST_SQL = AIRFIELD_INGEST_SQL

LINK_STREAM_OUT_DEGREES_SQL = """
SELECT src AS node, count(*) AS out_degree FROM links
WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src"""
