"""Distributed synthetic-data generators.

Every generated value is a hash of the row id, a seed and a field tag, so the
same arguments give the same rows for any partitioning, and generation is a
``range`` plus column expressions with no driver-side loop. Buyers are drawn
from an existing customer table through a dense index of its ids, joined on
that index (a uniform key, so the join cannot be skewed).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skewer.functions.hashing import bounded_int, lowercase_text, uniform

#: Planted hot buyers and their shares of all rows in the skewed purchase feed.
DEFAULT_HOT = {17: 0.115, 42: 0.077, 3: 0.058, 58: 0.077, 29: 0.069, 11: 0.069}

#: Ids per bucket of the dense index.
INDEX_BUCKET = 200_000

# Field tags keep the hashes of different columns independent.
_T_BUYER, _T_TOTAL_INT, _T_TOTAL_FRAC, _T_ITEMS, _T_DESC = 1, 2, 3, 4, 5
_T_NAME, _T_AGE, _T_GENDER, _T_COUNTRY, _T_SAL_INT, _T_SAL_FRAC = 11, 12, 13, 14, 15, 16
_T_X, _T_Y, _T_H, _T_W = 21, 22, 23, 24


def dense_index(keys: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Number distinct non-null ``key`` values 0..m-1; return ``(key, idx)`` and m.

    Keys are hashed into buckets of about ``INDEX_BUCKET`` ids; each bucket is
    numbered by a window over that bucket only, and bucket offsets come from
    a window over the bucket sizes (one row per bucket). The numbering
    depends only on the key values.
    """
    ids = keys.where(F.col(key).isNotNull()).select(key).distinct()
    m = ids.count()
    if m == 0:
        return ids.withColumn("idx", F.lit(0).cast("long")).limit(0), 0
    n_buckets = max(1, math.ceil(m / INDEX_BUCKET))
    bucketed = ids.withColumn("_b", F.pmod(F.xxhash64(F.col(key)), F.lit(n_buckets)))
    ranked = bucketed.withColumn(
        "_r", F.row_number().over(Window.partitionBy("_b").orderBy(key)) - 1)
    sizes = bucketed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_b", (F.sum("_n").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    indexed = ranked.join(F.broadcast(offsets), "_b").select(
        key, (F.coalesce("_off", F.lit(0)) + F.col("_r")).cast("long").alias("idx"))
    return indexed, m


def _purchase_columns(seed: int) -> dict:
    total = (bounded_int(seed, 10, 1000, "trans_id", tag=_T_TOTAL_INT).cast("double")
             * uniform(seed, "trans_id", tag=_T_TOTAL_FRAC))
    return {
        "trans_total": total,
        "num_items": bounded_int(seed, 1, 10, "trans_id", tag=_T_ITEMS).cast("int"),
        "trans_desc": lowercase_text(seed, 20, 50, "trans_id", tag=_T_DESC),
    }


def _attach_buyers(rows: DataFrame, buyers: DataFrame, m: int, seed: int) -> DataFrame:
    pick = F.pmod(F.xxhash64(F.lit(seed), F.lit(_T_BUYER), F.col("trans_id")), F.lit(m))
    rows = rows.withColumn("idx", pick)
    return rows.join(buyers, "idx").drop("idx")


def gen_purchases(customers: DataFrame, n: int = 5_000_000, seed: int = 0) -> DataFrame:
    """``n`` purchases (ids 1..n) of buyers drawn uniformly from ``customers``.

    Totals are an integer 10..1000 times a uniform fraction in [0, 1),
    unrounded; 1..10 items; a description of 20..50 lowercase letters.
    """
    if n < 0:
        raise ValueError("n must be non-negative")
    spark = customers.sparkSession
    buyers, m = dense_index(customers, "cust_id")
    if m == 0:
        raise ValueError("customers holds no cust_id to buy")
    rows = spark.range(1, n + 1).withColumnRenamed("id", "trans_id")
    rows = _attach_buyers(rows, buyers, m, seed).withColumns(_purchase_columns(seed))
    return rows.select("trans_id", "cust_id", "trans_total", "num_items", "trans_desc")


def _coprime_step(n: int) -> int:
    for p in (1_000_003, 1_000_033, 1_000_037, 1_000_039):
        if math.gcd(p, max(n, 1)) == 1:
            return p
    return 1


def gen_skewed_purchases(customers: DataFrame, n: int = 13_000_000,
                         hot: dict | None = None, seed: int = 0) -> DataFrame:
    """Purchases where each hot buyer receives its share of the ``n`` rows.

    Row positions are permuted by a step coprime with ``n``, and each hot
    buyer takes a range of positions of exactly ``round(share * n)`` rows,
    so hot rows are spread over all purchase ids. All other rows go to the
    remaining buyers uniformly. Hot ids must exist in ``customers``.
    """
    hot = dict(DEFAULT_HOT if hot is None else hot)
    if sum(hot.values()) > 1 or any(s < 0 for s in hot.values()):
        raise ValueError("hot shares must be non-negative and sum to at most 1")
    spark = customers.sparkSession
    known = {r.cust_id for r in customers.where(F.col("cust_id").isin(list(hot)))
             .select("cust_id").distinct().collect()}
    missing = sorted(set(hot) - known)
    if missing:
        raise ValueError(f"hot ids not in customers: {missing}")
    rest = customers.where(~F.col("cust_id").isin(list(hot)))
    buyers, m = dense_index(rest, "cust_id")
    rows = spark.range(1, n + 1).withColumnRenamed("id", "trans_id")
    pos = F.pmod((F.col("trans_id") - 1) * F.lit(_coprime_step(n)), F.lit(max(n, 1)))
    rows = rows.withColumn("_pos", pos)
    assign = None
    upper = 0.0
    for key, share in hot.items():
        upper += share
        bound = F.lit(int(round(upper * n)))
        assign = (F.when(F.col("_pos") < bound, F.lit(key)) if assign is None
                  else assign.when(F.col("_pos") < bound, F.lit(key)))
    hot_col = assign.otherwise(F.lit(None)) if assign is not None else F.lit(None)
    rows = rows.withColumn("_hot", hot_col.cast("long"))
    hot_rows = rows.where(F.col("_hot").isNotNull()).withColumn("cust_id", F.col("_hot"))
    cold = rows.where(F.col("_hot").isNull())
    if m == 0:
        cold_rows = cold.withColumn("cust_id", F.lit(None).cast("long")).limit(0)
    else:
        cold_rows = _attach_buyers(cold, buyers, m, seed)
    out = hot_rows.unionByName(cold_rows.select(*hot_rows.columns))
    return out.withColumns(_purchase_columns(seed)).select(
        "trans_id", "cust_id", "trans_total", "num_items", "trans_desc")


def gen_customers(spark: SparkSession, n: int = 50_000, seed: int = 0) -> DataFrame:
    """Customers 1..n: 10-20 letter names, age 10..70, two genders, country 1..10,
    salary an integer 100..10000 times a uniform fraction, two decimals."""
    rows = spark.range(1, n + 1).withColumnRenamed("id", "cust_id")
    salary = (bounded_int(seed, 100, 10000, "cust_id", tag=_T_SAL_INT).cast("double")
              * uniform(seed, "cust_id", tag=_T_SAL_FRAC))
    return rows.select(
        "cust_id",
        lowercase_text(seed, 10, 20, "cust_id", tag=_T_NAME).alias("name"),
        bounded_int(seed, 10, 70, "cust_id", tag=_T_AGE).cast("int").alias("age"),
        F.when(bounded_int(seed, 0, 1, "cust_id", tag=_T_GENDER) == 0, "male")
        .otherwise("female").alias("gender"),
        bounded_int(seed, 1, 10, "cust_id", tag=_T_COUNTRY).cast("int").alias("country_code"),
        salary.cast("decimal(12,2)").alias("salary"))


def gen_points(spark: SparkSession, n: int = 7_000_000, lo: int = 1, hi: int = 10000,
               seed: int = 0) -> DataFrame:
    """``n`` uniform integer points ``x, y`` in lo..hi (``n=10`` makes k-means seeds)."""
    rows = spark.range(n)
    return rows.select(bounded_int(seed, lo, hi, "id", tag=_T_X).alias("x"),
                       bounded_int(seed, lo, hi, "id", tag=_T_Y).alias("y"))


def gen_rectangles(spark: SparkSession, n: int = 4_000_001, max_h: int = 20, max_w: int = 5,
                   hi: int = 10000, seed: int = 0) -> DataFrame:
    """Rectangles ``r0``.. with height 1..max_h and width 1..max_w fitting 1..hi."""
    rows = spark.range(n)
    h = bounded_int(seed, 1, max_h, "id", tag=_T_H)
    w = bounded_int(seed, 1, max_w, "id", tag=_T_W)
    x = bounded_int(seed, 1, hi - max_w, "id", tag=_T_X)
    y = bounded_int(seed, 1, hi - max_h, "id", tag=_T_Y)
    return rows.select(F.concat(F.lit("r"), F.col("id").cast("string")).alias("rect_id"),
                       x.alias("x"), y.alias("y"), h.alias("h"), w.alias("w"))
