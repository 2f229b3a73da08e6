"""Purchase enrichment, quarantine, sampling and skew-join jobs.

Query functions take ``(spark, data_dir)`` and return lazy DataFrames; the
``run_*`` jobs also write their outputs. ``*_SQL`` constants state results in
plain SQL over tables of the same names.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewer.operators import purchases as pur
from skewer.operators import skew
from skewer.operators.dedupe import once_per_key
from skewer.operators.joins import checked_broadcast
from skewer.operators.loads import merge_new_keys
from skewer.operators.reports import distinct_customers
from skewer.sources.sinks import write_table
from skewer.sources.tables import read_table

#: Buyer ids of the planted hot customers in the purchase feed.
DEFAULT_SPLIT_KEYS = (17, 42, 3, 58, 29, 11)


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "customers"), read_table(spark, data_dir, "purchases")


def purchases_with_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct purchase with its known customer's attributes."""
    customers, purchases = _inputs(spark, data_dir)
    return pur.purchases_with_customer(purchases, customers).select(
        *purchases.columns, *pur.CUSTOMER_ATTRS)


def purchases_customers_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of purchases and customers, unmatched rows of both kept."""
    customers, purchases = _inputs(spark, data_dir)
    return pur.purchases_customers_full_join(purchases, customers).select(
        "trans_id", "cust_id", "trans_total", "num_items", "name", "age", "gender",
        "country_code", "salary")


def unknown_customer_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases whose buyer is null or unknown, with the reason."""
    customers, purchases = _inputs(spark, data_dir)
    return pur.unknown_customer_purchases(purchases, customers)


def purchase_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity, failed checks and copy count of every distinct purchase."""
    customers, purchases = _inputs(spark, data_dir)
    return pur.validate_purchases(purchases, customers).select(
        "trans_id", "valid", "reasons", "n_copies")


def idle_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who never bought anything."""
    customers, purchases = _inputs(spark, data_dir)
    return pur.idle_customers(customers, purchases)


def purchases_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase feed once per purchase id: the rows a load into an empty table adds."""
    return once_per_key(read_table(spark, data_dir, "purchases"), "trans_id")


def skewed_customer_join(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Every purchase row joined to its customer, hot buyers found by sampling."""
    customers, purchases = _inputs(spark, data_dir)
    facts = purchases.where(F.col("cust_id").isNotNull()).select(
        "trans_id", "cust_id", "trans_total", "num_items", "trans_desc")
    dim = distinct_customers(customers, *pur.CUSTOMER_ATTRS)
    joined = skew.skew_join(facts, dim, "cust_id", "inner", fraction=0.1, min_share=0.01,
                            seed=seed, id_col="trans_id")
    return joined.select(*facts.columns, *pur.CUSTOMER_ATTRS)


def hot_customer_keys(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """The 50 buyer ids most frequent in a 10% sample, with estimated row counts."""
    purchases = read_table(spark, data_dir, "purchases")
    return skew.hot_keys(purchases, "cust_id", fraction=0.1, top=50, seed=seed,
                         id_col="trans_id")


def purchase_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Repeatable Bernoulli sample of a tenth of purchase ids, all their rows."""
    return skew.sample_rows(read_table(spark, data_dir, "purchases"), 0.1, seed, "trans_id")


def split_purchases_by_keys(spark: SparkSession, data_dir: str,
                            keys=DEFAULT_SPLIT_KEYS) -> DataFrame:
    """Every purchase row flagged ``hot`` when its buyer is one of ``keys``."""
    p = read_table(spark, data_dir, "purchases")
    return p.select("trans_id", "cust_id", skew.key_in("cust_id", keys).alias("hot"))


def customer_key_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty buyer ids with most purchase rows and their share of all rows."""
    return skew.key_shares(read_table(spark, data_dir, "purchases"), "cust_id", top=20)


def skewed_join_country_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, spend and buyers per country after a hot-key-aware join."""
    customers, purchases = _inputs(spark, data_dir)
    return skew.country_spend_skew_join(customers, purchases).select(
        "country_code", "n_trans", "total", "n_customers")


def approx_country_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct buying customers per country."""
    customers, purchases = _inputs(spark, data_dir)
    return skew.approx_country_buyers(customers, purchases)


def _timed_noop(df: DataFrame) -> float:
    start = time.perf_counter()
    df.write.format("noop").mode("overwrite").save()
    return time.perf_counter() - start


def join_times(facts: DataFrame, dim: DataFrame) -> list[tuple[str, float]]:
    """Seconds that joining purchases ``facts`` to customers ``dim`` takes, each of four ways.

    Ways: a sort-merge join with adaptive execution off, the same with
    adaptive skew splitting on, the hot-key split join (hot-key detection
    included), and a plain broadcast of the customers. Automatic broadcast
    is off for the first three, and the last falls back to a shuffle when the
    customers are too many. Both tables are read once before. Each result is written to the ``noop`` sink.
    """
    conf = facts.sparkSession.conf
    saved = {k: conf.get(k, None) for k in (
        "spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.autoBroadcastJoinThreshold")}
    results = []
    try:
        conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
        for table in (facts, dim):
            _timed_noop(table)  # pays for the first read
        conf.set("spark.sql.adaptive.enabled", "false")
        results.append(("shuffle_join", _timed_noop(facts.join(dim.hint("merge"), "cust_id"))))
        conf.set("spark.sql.adaptive.enabled", "true")
        results.append(("adaptive_skew_join",
                        _timed_noop(facts.join(dim.hint("merge"), "cust_id"))))
        start = time.perf_counter()
        split = skew.skew_join(facts, dim, "cust_id", id_col="trans_id")
        split.write.format("noop").mode("overwrite").save()
        results.append(("hot_key_split_join", time.perf_counter() - start))
        results.append(("broadcast_join",
                        _timed_noop(facts.join(checked_broadcast(dim), "cust_id"))))
    finally:
        for k, v in saved.items():
            if v is None:
                conf.unset(k)
            else:
                conf.set(k, v)
    return results


def skew_join_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time the customer-purchase join four ways (:func:`join_times`); one row per way."""
    customers, purchases = _inputs(spark, data_dir)
    facts = purchases.select("trans_id", "cust_id", "trans_total", "num_items", "trans_desc")
    dim = distinct_customers(customers, *pur.CUSTOMER_ATTRS)
    results = join_times(facts, dim)
    n_rows = facts.join(dim, "cust_id").count()
    return spark.createDataFrame(
        [(name, float(sec), n_rows) for name, sec in results],
        "method string, seconds double, n_rows long")


# --------------------------------------------------------------------- jobs

def run_skewed_customer_join(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Join purchases to customers with hot buyers apart; write the rows."""
    df = skewed_customer_join(spark, data_dir)
    write_table(df, out_dir)
    return df


def run_split_purchases(spark: SparkSession, data_dir: str, hot_dir: str, rest_dir: str,
                        keys=DEFAULT_SPLIT_KEYS) -> tuple[DataFrame, DataFrame]:
    """Write purchases of ``keys`` and all other purchases to two folders."""
    p = read_table(spark, data_dir, "purchases")
    hot, rest = skew.split_by_keys(p, "cust_id", keys)
    write_table(hot, hot_dir)
    write_table(rest, rest_dir)
    return hot, rest


def run_unknown_customer_purchases(spark: SparkSession, data_dir: str,
                                   out_dir: str) -> DataFrame:
    """Write the quarantined purchases (null or unknown buyer) to their own table."""
    df = unknown_customer_purchases(spark, data_dir)
    write_table(df, out_dir)
    return df


def run_purchase_validation(spark: SparkSession, data_dir: str, clean_dir: str,
                            quarantine_dir: str) -> DataFrame:
    """Write valid purchases (one per id) to a clean table, invalid ones with reasons."""
    customers, purchases = _inputs(spark, data_dir)
    checked = pur.validate_purchases(purchases, customers).persist()
    try:
        write_table(checked.where("valid").select(*purchases.columns), clean_dir)
        write_table(checked.where("NOT valid").select(*purchases.columns, "reasons",
                                                      "n_copies"), quarantine_dir)
    finally:
        checked.unpersist()
    return spark.read.parquet(clean_dir)


def run_purchases_load(spark: SparkSession, data_dir: str, target_dir: str) -> int:
    """Merge the purchase feed into ``target_dir`` by ``trans_id``, inserting new ids."""
    return merge_new_keys(spark, read_table(spark, data_dir, "purchases"), target_dir,
                          "trans_id")


# ------------------------------------------------------- the results in SQL

_C = "(SELECT DISTINCT * FROM customers)"

PURCHASES_WITH_CUSTOMER_SQL = f"""
SELECT p.trans_id, p.cust_id, p.trans_total, p.num_items, p.trans_desc, p.trans_time,
       c.name, c.age, c.gender, c.country_code, c.salary
FROM (SELECT DISTINCT * FROM purchases) p JOIN {_C} c ON p.cust_id = c.cust_id"""

PURCHASES_CUSTOMERS_FULL_JOIN_SQL = f"""
SELECT p.trans_id, coalesce(p.cust_id, c.cust_id) AS cust_id, p.trans_total, p.num_items,
       c.name, c.age, c.gender, c.country_code, c.salary
FROM (SELECT DISTINCT trans_id, cust_id, trans_total, num_items FROM purchases) p
FULL OUTER JOIN {_C} c ON p.cust_id = c.cust_id"""

UNKNOWN_CUSTOMER_PURCHASES_SQL = """
SELECT trans_id, cust_id, trans_total,
       CASE WHEN cust_id IS NULL THEN 'null_customer' ELSE 'unknown_customer' END AS reason
FROM (SELECT DISTINCT trans_id, cust_id, trans_total FROM purchases) p
WHERE cust_id IS NULL OR cust_id NOT IN (SELECT cust_id FROM customers)"""

PURCHASE_VALIDATION_SQL = """
WITH p AS (SELECT trans_id, any_value(cust_id) AS cust_id, any_value(trans_total) AS trans_total,
                  any_value(num_items) AS num_items, any_value(trans_time) AS trans_time,
                  count(*) AS n_copies
           FROM purchases GROUP BY trans_id),
r AS (
  SELECT trans_id, n_copies, list_filter([
    CASE WHEN cust_id IS NULL THEN 'null_customer' END,
    CASE WHEN cust_id IS NOT NULL AND cust_id NOT IN (SELECT cust_id FROM customers)
         THEN 'unknown_customer' END,
    CASE WHEN trans_total IS NULL THEN 'null_total' END,
    CASE WHEN trans_total < 0 THEN 'negative_total' END,
    CASE WHEN num_items IS NULL THEN 'null_items' END,
    CASE WHEN num_items NOT BETWEEN 1 AND 10 THEN 'items_out_of_range' END,
    CASE WHEN trans_time IS NULL THEN 'null_time' END], lambda x: x IS NOT NULL) AS reasons
  FROM p)
SELECT trans_id, len(reasons) = 0 AS valid, reasons, n_copies FROM r"""

IDLE_CUSTOMERS_SQL = f"""
SELECT cust_id, name, country_code FROM {_C}
WHERE cust_id NOT IN (SELECT cust_id FROM purchases WHERE cust_id IS NOT NULL)"""

PURCHASES_LOAD_SQL = "SELECT DISTINCT * FROM purchases"

SKEWED_CUSTOMER_JOIN_SQL = f"""
SELECT p.trans_id, p.cust_id, p.trans_total, p.num_items, p.trans_desc,
       c.name, c.age, c.gender, c.country_code, c.salary
FROM purchases p JOIN {_C} c ON p.cust_id = c.cust_id"""

SPLIT_PURCHASES_BY_KEYS_SQL = """
SELECT trans_id, cust_id, coalesce(cust_id IN (17, 42, 3, 58, 29, 11), false) AS hot
FROM purchases"""

CUSTOMER_KEY_SHARES_SQL = """
SELECT cust_id, count(*) AS n_rows, count(*) / (SELECT count(*) FROM purchases) AS share
FROM purchases WHERE cust_id IS NOT NULL
GROUP BY cust_id ORDER BY n_rows DESC, cust_id LIMIT 20"""

SKEWED_JOIN_COUNTRY_SPEND_SQL = f"""
SELECT c.country_code, count(*) AS n_trans, coalesce(sum(p.trans_total), 0.0) AS total,
       count(DISTINCT c.cust_id) AS n_customers
FROM (SELECT DISTINCT trans_id, cust_id, trans_total FROM purchases) p
JOIN {_C} c ON p.cust_id = c.cust_id
WHERE c.country_code IS NOT NULL
GROUP BY c.country_code"""
