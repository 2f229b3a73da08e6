"""Customer and purchase reports.

Every report aggregates purchases per buyer *before* joining customers: the
partial (map-side) aggregation collapses a hot buyer to one row per task, so
the join that follows sees one row per buyer on both sides and cannot be
skewed. Purchases are deduplicated on ``trans_id`` first wherever a count or
a sum would otherwise see a repeated row twice; minima and maxima are
insensitive to repeats and skip that shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewer.functions.bands import age_band, clean_gender
from skewer.operators.dedupe import once_per_key


def distinct_customers(customers: DataFrame, *cols: str) -> DataFrame:
    """Customers once per ``cust_id`` (repeats are identical copies)."""
    df = customers.where(F.col("cust_id").isNotNull())
    if cols:
        df = df.select("cust_id", *[c for c in cols if c != "cust_id"])
    return once_per_key(df, "cust_id")


def distinct_purchases(purchases: DataFrame, *cols: str) -> DataFrame:
    """Purchases once per ``trans_id``, projected to ``cols`` before the shuffle."""
    df = purchases
    if cols:
        df = df.select("trans_id", *[c for c in cols if c != "trans_id"])
    return once_per_key(df, "trans_id")


# ---------------------------------------------------------------- selections

def filter_age_range(customers: DataFrame, lo: int = 20, hi: int = 50) -> DataFrame:
    """Whole customer rows with ``lo <= age <= hi``, once per ``cust_id``."""
    return once_per_key(customers.where(F.col("age").between(lo, hi)), "cust_id")


def filter_min_total(purchases: DataFrame, min_total: float = 200) -> DataFrame:
    """Whole purchase rows with ``trans_total >= min_total``, once per ``trans_id``.

    The filter runs before the deduplicating shuffle and reaches the scan.
    """
    return once_per_key(purchases.where(F.col("trans_total") >= min_total), "trans_id")


def with_age_bands(customers: DataFrame, style: str = "interval") -> DataFrame:
    """Each distinct customer with an ``age_band`` label."""
    return once_per_key(customers, "cust_id").withColumn(
        "age_band", age_band("age", style=style))


# ------------------------------------------------------- per-buyer aggregates

def buyer_totals(purchases: DataFrame) -> DataFrame:
    """Per non-null ``cust_id``: distinct purchases, their total and extremes.

    Columns: cust_id, n_trans, sum_total (null when every total is null),
    n_totals (non-null totals), min_total, max_total, min_items.
    """
    p = distinct_purchases(purchases.where(F.col("cust_id").isNotNull()),
                           "cust_id", "trans_total", "num_items")
    return p.groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("n_trans"),
        F.sum("trans_total").alias("sum_total"),
        F.count("trans_total").alias("n_totals"),
        F.min("trans_total").alias("min_total"),
        F.max("trans_total").alias("max_total"),
        F.min("num_items").alias("min_items"),
    )


def customer_spend_totals(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per customer with purchases: name, number of purchases and summed total.

    Purchases with a null or unknown buyer are dropped; a total of all-null
    amounts is 0.
    """
    per_buyer = buyer_totals(purchases).select(
        "cust_id", "n_trans", F.coalesce("sum_total", F.lit(0.0)).alias("total"))
    names = distinct_customers(customers, "name")
    return per_buyer.join(names, "cust_id").select("cust_id", "name", "n_trans", "total")


def spend_lines(totals: DataFrame) -> DataFrame:
    """Keyed text lines ``cust_id<TAB>name,n_trans,total`` from spend totals.

    The total is written with exactly two decimals, rounded half to even; a
    null name is written as the empty string.
    """
    total_text = F.format_string("%.2f", F.bround("total", 2))
    return totals.select(F.concat(
        F.col("cust_id").cast("string"), F.lit("\t"),
        F.coalesce("name", F.lit("")), F.lit(","),
        F.col("n_trans").cast("string"), F.lit(","), total_text).alias("value"))


def customer_summary(customers: DataFrame, purchases: DataFrame, how: str = "full") -> DataFrame:
    """Count, total and smallest basket per customer id.

    ``how="full"`` keeps idle customers (count and total 0) and buyer ids
    unknown to ``customers`` (null name and salary); ``how="inner"`` keeps
    only known customers with a purchase.
    """
    if how not in ("full", "inner"):
        raise ValueError("how must be 'full' or 'inner'")
    per_buyer = buyer_totals(purchases).select(
        "cust_id", "n_trans", "sum_total", "min_items")
    known = distinct_customers(customers, "name", "salary")
    joined = known.join(per_buyer, "cust_id", how)
    return joined.select(
        "cust_id", "name", "salary",
        F.coalesce("n_trans", F.lit(0)).cast("long").alias("n_trans"),
        F.coalesce("sum_total", F.lit(0.0)).alias("total"),
        "min_items",
    )


def country_stats(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per country: distinct buying customers and the extremes of their totals.

    Extremes need no deduplication, so purchases go straight into a
    per-buyer partial aggregate.
    """
    per_buyer = (purchases.where(F.col("cust_id").isNotNull())
                 .groupBy("cust_id")
                 .agg(F.min("trans_total").alias("min_total"),
                      F.max("trans_total").alias("max_total")))
    countries = distinct_customers(
        customers.where(F.col("country_code").isNotNull()), "country_code")
    return (per_buyer.join(countries, "cust_id")
            .groupBy("country_code")
            .agg(F.count(F.lit(1)).alias("n_customers"),
                 F.min("min_total").alias("min_total"),
                 F.max("max_total").alias("max_total")))


def age_gender_stats(customers: DataFrame, purchases: DataFrame,
                     style: str = "interval") -> DataFrame:
    """Minimum, maximum and mean purchase total per age band and gender.

    The mean is over purchases, not customers: per-buyer sums and counts are
    added up per group. Gender is trimmed and lower-cased and only ``male``
    and ``female`` are kept. ``style="underscore"`` gives ``10_20`` labels
    and the column order mean, minimum, maximum.
    """
    per_buyer = buyer_totals(purchases)
    people = (distinct_customers(customers, "age", "gender")
              .select("cust_id", age_band("age", style=style).alias("age_band"),
                      clean_gender("gender").alias("gender"))
              .where(F.col("gender").isin("male", "female")))
    grouped = (per_buyer.join(people, "cust_id")
               .groupBy("age_band", "gender")
               .agg(F.min("min_total").alias("min_total"),
                    F.max("max_total").alias("max_total"),
                    F.try_divide(F.sum("sum_total"), F.sum("n_totals")).alias("avg_total")))
    if style == "underscore":
        return grouped.select("age_band", "gender", "avg_total", "min_total", "max_total")
    return grouped.select("age_band", "gender", "min_total", "max_total", "avg_total")


def customers_by_activity(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every customer with a purchase and their purchase count, fewest first.

    Ties are broken by ascending ``cust_id``; the global sort is a range
    shuffle, so it has no single-task bottleneck.
    """
    per_buyer = buyer_totals(purchases).select("cust_id", "n_trans")
    names = distinct_customers(customers, "name")
    return (per_buyer.join(names, "cust_id")
            .select("cust_id", "name", "n_trans")
            .orderBy("n_trans", "cust_id"))


def countries_outside_band(customers: DataFrame, lo: int = 2000, hi: int = 5000) -> DataFrame:
    """Countries whose distinct customer count is ``> hi`` or ``< lo``."""
    counts = (distinct_customers(customers.where(F.col("country_code").isNotNull()),
                                 "country_code")
              .groupBy("country_code").agg(F.count(F.lit(1)).alias("n_customers")))
    return counts.where((F.col("n_customers") > hi) | (F.col("n_customers") < lo))


def item_count_stats(purchases: DataFrame, min_total: float = 200) -> DataFrame:
    """Sum, mean, minimum and maximum total per basket size, totals >= min_total."""
    p = distinct_purchases(purchases.where(F.col("trans_total") >= min_total),
                           "num_items", "trans_total")
    return p.groupBy("num_items").agg(
        F.sum("trans_total").alias("sum_total"),
        F.avg("trans_total").alias("avg_total"),
        F.min("trans_total").alias("min_total"),
        F.max("trans_total").alias("max_total"))


def customer_counts_above(purchases: DataFrame, min_total: float = 200) -> DataFrame:
    """Per buyer id, distinct purchases with ``trans_total >= min_total``."""
    p = distinct_purchases(
        purchases.where(F.col("cust_id").isNotNull() & (F.col("trans_total") >= min_total)),
        "cust_id")
    return p.groupBy("cust_id").agg(F.count(F.lit(1)).alias("n_trans"))


def low_ratio_customers(purchases: DataFrame, lo: float = 200, hi: float = 600,
                        factor: int = 5) -> DataFrame:
    """Buyers with ``n_hi > 0`` and ``n_hi * factor < n_lo``.

    One scan with two conditional counts replaces two separate aggregates and
    their join; buyers with no purchase at ``hi`` are excluded.
    """
    if hi < lo:
        raise ValueError("hi must be at least lo")
    p = distinct_purchases(
        purchases.where(F.col("cust_id").isNotNull() & (F.col("trans_total") >= lo)),
        "cust_id", "trans_total")
    counts = p.groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("n_lo"),
        F.count_if(F.col("trans_total") >= hi).alias("n_hi"))
    return counts.where((F.col("n_hi") > 0) & (F.col("n_hi") * factor < F.col("n_lo")))
