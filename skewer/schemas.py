"""Declared schemas of the input tables. Nothing is inferred on read."""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMERS = T.StructType([
    T.StructField("cust_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("country_code", T.IntegerType()),
    T.StructField("salary", T.DecimalType(12, 2)),
])

# Totals are floating point: the feed carries unrounded amounts, and an
# integer type would turn every fractional total into a null.
PURCHASES = T.StructType([
    T.StructField("trans_id", T.LongType()),
    T.StructField("cust_id", T.LongType()),
    T.StructField("trans_total", T.DoubleType()),
    T.StructField("num_items", T.IntegerType()),
    T.StructField("trans_desc", T.StringType()),
    T.StructField("trans_time", T.TimestampType()),
])

RAW_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

POINTS = T.StructType([
    T.StructField("x", T.LongType()),
    T.StructField("y", T.LongType()),
])

# Height comes before width, as in the original rectangle files.
RECTS = T.StructType([
    T.StructField("rect_id", T.StringType()),
    T.StructField("x", T.LongType()),
    T.StructField("y", T.LongType()),
    T.StructField("h", T.LongType()),
    T.StructField("w", T.LongType()),
])

CENTROIDS = T.StructType([
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("cx", T.DoubleType()),
    T.StructField("cy", T.DoubleType()),
])

LINKS = T.StructType([
    T.StructField("src", T.LongType()),
    T.StructField("dst", T.LongType()),
])

AIRFIELD = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("ident", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("flags", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("elevation", T.IntegerType()),
    T.StructField("municipality", T.StringType()),
])

TABLES = {
    "customers": CUSTOMERS,
    "purchases": PURCHASES,
    "customer_csv": RAW_LINES,
    "airfield_lines": RAW_LINES,
    "geo_points": POINTS,
    "rects": RECTS,
    "kmeans_seeds": CENTROIDS,
    "links": LINKS,
}
