"""Sampling, key-frequency reports and the skew-aware join.

A few buyer ids can hold a large share of all purchases. A shuffle join sends
every row of one key to one task, so the hot keys are found from a sample and
joined apart: their dimension rows (at most ``1 / min_share`` of them, a
proven bound) are broadcast, so hot fact rows are never shuffled, and the
remaining rows use an ordinary shuffle join. The two parts are unioned; the
result is the same multiset of rows as a plain join for any choice of hot keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skewer.functions.hashing import uniform


def sample_rows(df: DataFrame, fraction: float = 0.1, seed: int = 0,
                id_col: str | None = None) -> DataFrame:
    """Bernoulli sample of about ``fraction`` of the rows.

    Given ``id_col``, the decision is a hash of the id and the seed: all rows
    with the same id are kept or dropped together, and the sample does not
    depend on partitioning. Without it, Spark's ``sample`` is used.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    if id_col is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    return df.where(uniform(seed, id_col) < F.lit(fraction))


def hot_keys(df: DataFrame, key: str, fraction: float = 0.1, top: int = 50,
             seed: int = 0, id_col: str | None = None) -> DataFrame:
    """Most frequent non-null keys estimated from a sample, largest first.

    Columns: the key and ``est_rows`` = sample count / fraction, ordered by
    ``est_rows`` descending then key ascending, at most ``top`` rows.
    """
    if fraction <= 0:
        raise ValueError("fraction must be positive")
    sampled = sample_rows(df.where(F.col(key).isNotNull()), fraction, seed, id_col)
    return (sampled.groupBy(key).agg(F.count(F.lit(1)).alias("n_sampled"))
            .select(key, (F.col("n_sampled") / F.lit(float(fraction))).alias("est_rows"))
            .orderBy(F.desc("est_rows"), F.asc(key))
            .limit(top))


def key_shares(df: DataFrame, key: str, top: int = 20) -> DataFrame:
    """Exact skew report: the ``top`` keys by row count and their share of all rows.

    Null keys count in the denominator but are not listed. The denominator is
    a scalar subquery, so no join is needed.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = (df.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias("n_rows")))
    return (counts.orderBy(F.desc("n_rows"), F.asc(key)).limit(top)
            .select(key, "n_rows", (F.col("n_rows") / total).alias("share")))


def detect_hot_keys(df: DataFrame, key: str, fraction: float = 0.1,
                    min_share: float = 0.01, seed: int = 0,
                    id_col: str | None = None) -> list:
    """Keys holding at least ``min_share`` of a sample, as a Python list.

    At most ``1 / min_share`` keys can qualify, so the list is bounded
    whatever the size of ``df``.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must lie in (0, 1]")
    sampled = sample_rows(df.select(key, *([id_col] if id_col else [])),
                          fraction, seed, id_col)
    counts = sampled.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = sampled.select(F.count(F.lit(1))).scalar()
    limit = int(1 / min_share) + 1
    rows = (counts.where(F.col(key).isNotNull() & (F.col("n") >= F.lit(min_share) * total))
            .orderBy(F.desc("n"), F.asc(key)).limit(limit).collect())
    return [r[key] for r in rows]


def key_in(key: str, keys: Iterable) -> Column:
    """``key IN keys`` with null treated as false."""
    keys = list(keys)
    if not keys:
        return F.lit(False)
    return F.coalesce(F.col(key).isin(keys), F.lit(False))


def split_by_keys(df: DataFrame, key: str, keys: Iterable | DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key is in ``keys`` and all other rows.

    Null keys go to the second part, so the two parts together hold every row.
    ``keys`` may be a list of literals or a one-column DataFrame of keys.
    """
    if isinstance(keys, DataFrame):
        key_df = keys.select(F.col(keys.columns[0]).alias(key)).distinct()
        return (df.join(key_df, key, "left_semi"), df.join(key_df, key, "left_anti"))
    cond = key_in(key, keys)
    return df.where(cond), df.where(~cond)


def skew_join(fact: DataFrame, dim: DataFrame, on: str, how: str = "inner",
              hot: Sequence | None = None, fraction: float = 0.1,
              min_share: float = 0.01, seed: int = 0, id_col: str | None = None,
              sample_from: DataFrame | None = None) -> DataFrame:
    """Join ``fact`` to a dimension with unique keys, hot keys handled apart.

    ``hot`` lists hot keys, or they are found from a ``fraction`` sample of
    ``sample_from`` (default ``fact``; pass the raw table when ``fact`` is
    itself the result of a shuffle) as keys with at least ``min_share`` of the
    sample. Hot rows join a broadcast of the (bounded) hot dimension rows
    without a shuffle of the fact. How the rest is joined is left to Spark.
    ``how`` is ``inner`` or ``left`` (unmatched fact rows kept with null
    dimension columns).
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_join supports inner and left joins")
    if hot is None:
        source = fact if sample_from is None else sample_from
        hot = detect_hot_keys(source, on, fraction, min_share, seed, id_col)
    hot = [k for k in hot if k is not None]
    if not hot:
        return fact.join(dim, on, how)
    fact_hot, fact_cold = split_by_keys(fact, on, hot)
    dim_hot, dim_cold = split_by_keys(dim, on, hot)
    bound = max(1000, 10 * len(hot))
    if dim_hot.count() > bound:
        raise ValueError(f"dimension holds more than {bound} rows for {len(hot)} hot keys; "
                         "deduplicate it on the join key first")
    return (fact_hot.join(F.broadcast(dim_hot), on, how)
            .unionByName(fact_cold.join(dim_cold, on, how)))


def country_spend_skew_join(customers: DataFrame, purchases: DataFrame,
                            min_share: float = 0.01, fraction: float = 0.1,
                            seed: int = 0) -> DataFrame:
    """Purchases, spend and buyers per country, joined with hot buyers apart.

    Buyers holding at least ``min_share`` of a sample of purchases are joined
    through a broadcast of their customer rows; the rest by a shuffle join.
    """
    from skewer.operators.reports import distinct_customers, distinct_purchases

    facts = distinct_purchases(purchases.where(F.col("cust_id").isNotNull()),
                               "cust_id", "trans_total")
    dim = distinct_customers(customers.where(F.col("country_code").isNotNull()),
                             "country_code")
    joined = skew_join(facts, dim, "cust_id", "inner", fraction=fraction, min_share=min_share,
                       seed=seed, id_col="trans_id", sample_from=purchases)
    return joined.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("n_trans"),
        F.coalesce(F.sum("trans_total"), F.lit(0.0)).alias("total"),
        F.countDistinct("cust_id").alias("n_customers"))


def approx_country_buyers(customers: DataFrame, purchases: DataFrame,
                          rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per country (HyperLogLog++).

    Each buyer reaches the join as one row, and sketches merge map-side.
    """
    from skewer.operators.reports import distinct_customers

    buyers = purchases.where(F.col("cust_id").isNotNull()).select("cust_id").distinct()
    dim = distinct_customers(customers.where(F.col("country_code").isNotNull()),
                             "country_code")
    return buyers.join(dim, "cust_id").groupBy("country_code").agg(
        F.approx_count_distinct("cust_id", rsd).alias("est_customers"))
