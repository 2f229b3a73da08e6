"""Enrichment, quarantine and validation of purchases against customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewer.operators.dedupe import once_per_key
from skewer.operators.reports import distinct_customers
from skewer.operators.skew import skew_join

CUSTOMER_ATTRS = ("name", "age", "gender", "country_code", "salary")


def purchases_with_customer(purchases: DataFrame, customers: DataFrame,
                            hot=None, seed: int = 0) -> DataFrame:
    """Each distinct purchase with its customer's attributes; unknown buyers dropped.

    The fact side is skewed on the buyer id, so the join keeps hot buyers
    apart (see :func:`skewer.operators.skew.skew_join`).
    """
    facts = once_per_key(purchases.where(F.col("cust_id").isNotNull()), "trans_id")
    dim = distinct_customers(customers, *CUSTOMER_ATTRS)
    return skew_join(facts, dim, "cust_id", "inner", hot=hot, seed=seed, id_col="trans_id",
                     sample_from=purchases)


def buyer_ids(purchases: DataFrame) -> DataFrame:
    """Distinct non-null buyer ids named by purchases (partial aggregation first)."""
    return purchases.where(F.col("cust_id").isNotNull()).select("cust_id").distinct()


def idle_customers(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Customers that no purchase names, once per ``cust_id``."""
    return (distinct_customers(customers, "name", "country_code")
            .join(buyer_ids(purchases), "cust_id", "left_anti"))


def purchases_customers_full_join(purchases: DataFrame, customers: DataFrame,
                                  purchase_cols=("trans_id", "cust_id", "trans_total", "num_items"),
                                  hot=None, seed: int = 0) -> DataFrame:
    """Full outer join of distinct purchases and customers on ``cust_id``.

    Built as a skew-aware left join of purchases to customers plus the
    customers no purchase names. A plain full outer join would shuffle the
    skewed purchases by buyer and cannot be split by adaptive execution; this
    form keeps hot buyers broadcast and returns the same rows.
    """
    facts = once_per_key(purchases.select(*purchase_cols), "trans_id")
    dim = distinct_customers(customers, *CUSTOMER_ATTRS)
    matched = skew_join(facts, dim, "cust_id", "left", hot=hot, seed=seed, id_col="trans_id",
                        sample_from=purchases)
    idle = dim.join(buyer_ids(purchases), "cust_id", "left_anti")
    for c in purchase_cols:
        if c != "cust_id":
            idle = idle.withColumn(c, F.lit(None).cast(facts.schema[c].dataType))
    return matched.unionByName(idle)


def known_flag(purchases: DataFrame, customers: DataFrame,
               sample_from: DataFrame | None = None) -> DataFrame:
    """``purchases`` plus ``known``: whether the buyer id exists in customers.

    The distinct customer ids are joined with a left join; a null buyer id is
    never known.
    """
    ids = distinct_customers(customers).select("cust_id", F.lit(True).alias("known"))
    flagged = skew_join(purchases, ids, "cust_id", "left", id_col="trans_id",
                        sample_from=sample_from)
    return flagged.withColumn("known", F.coalesce("known", F.lit(False)))


def unknown_customer_purchases(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct purchases whose buyer is null or unknown, with the reason.

    One pass: every distinct purchase is flagged by a skew-aware left join
    to the customer ids, and the unflagged ones are kept.
    """
    facts = once_per_key(purchases.select("trans_id", "cust_id", "trans_total"), "trans_id")
    flagged = known_flag(facts, customers, sample_from=purchases)
    reason = F.when(F.col("cust_id").isNull(), "null_customer").otherwise("unknown_customer")
    return (flagged.where(~F.col("known"))
            .select("trans_id", "cust_id", "trans_total", reason.alias("reason")))


#: Validation checks in the order their reasons are listed.
CHECKS = (
    ("null_customer", "cust_id IS NULL"),
    ("unknown_customer", "cust_id IS NOT NULL AND NOT known"),
    ("null_total", "trans_total IS NULL"),
    ("negative_total", "trans_total < 0"),
    ("null_items", "num_items IS NULL"),
    ("items_out_of_range", "num_items NOT BETWEEN 1 AND 10"),
    ("null_time", "trans_time IS NULL"),
)


#: Purchases that one task groups by id, on average.
ROWS_PER_TASK = 500_000


def spread_by_id(purchases: DataFrame) -> DataFrame:
    """``purchases`` dealt by ``trans_id`` to as many tasks as their number asks for.

    Nearly every id is a group of its own, so the memory of a task grows with its rows.
    """
    least = int(purchases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return purchases.repartition(max(least, -(-purchases.count() // ROWS_PER_TASK)), "trans_id")


def validate_purchases(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Every distinct purchase with its failed checks and number of copies.

    Columns: all purchase columns, ``n_copies``, ``reasons`` (array in check
    order, empty when valid) and ``valid``.
    """
    cols = [c for c in purchases.columns if c != "trans_id"]
    grouped = spread_by_id(purchases).groupBy("trans_id").agg(
        F.count(F.lit(1)).alias("n_copies"), *[F.first(c).alias(c) for c in cols])
    flagged = known_flag(grouped, customers, sample_from=purchases)
    reasons = F.filter(
        F.array(*[F.when(F.expr(cond), F.lit(name)) for name, cond in CHECKS]),
        lambda r: r.isNotNull())
    return (flagged.withColumn("reasons", reasons)
            .withColumn("valid", F.size("reasons") == 0)
            .drop("known"))
