"""Customer and purchase report jobs.

Each ``name(spark, data_dir)`` function reads the ``customers`` and
``purchases`` tables under ``data_dir`` and returns the report as a lazy
DataFrame. ``run_*`` functions are the whole jobs: they compute a report and
write it to an output folder. ``*_SQL`` constants state each report in plain
SQL over tables of the same names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skewer.operators import reports
from skewer.sources.sinks import write_delimited, write_keyed_lines, write_lines, write_table
from skewer.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "customers"), read_table(spark, data_dir, "purchases")


# ------------------------------------------------------------------ queries

def customers_age_20_50(spark: SparkSession, data_dir: str, lo: int = 20, hi: int = 50) -> DataFrame:
    """Customers aged ``lo`` to ``hi`` inclusive, once per id, columns unchanged."""
    return reports.filter_age_range(read_table(spark, data_dir, "customers"), lo, hi)


def customer_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct customer with its ten-year age band label."""
    return reports.with_age_bands(read_table(spark, data_dir, "customers"))


def customer_spend_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buying customer: name, distinct purchases and summed total."""
    return reports.customer_spend_totals(*_inputs(spark, data_dir))


def customer_spend_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spend report as ``cust_id<TAB>name,n_trans,total`` text lines."""
    return reports.spend_lines(reports.customer_spend_totals(*_inputs(spark, data_dir)))


def customer_summary_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer customer summary: idle customers and unknown buyers included."""
    return reports.customer_summary(*_inputs(spark, data_dir), how="full")


def customer_summary_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer summary for known customers with at least one purchase."""
    return reports.customer_summary(*_inputs(spark, data_dir), how="inner")


def country_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: distinct buying customers, smallest and largest total."""
    return reports.country_stats(*_inputs(spark, data_dir))


def age_gender_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max and mean purchase total per age band and gender."""
    return reports.age_gender_stats(*_inputs(spark, data_dir))


def age_gender_spend_pig(spark: SparkSession, data_dir: str) -> DataFrame:
    """The age/gender report with ``10_20`` labels and columns mean, min, max."""
    return reports.age_gender_stats(*_inputs(spark, data_dir), style="underscore")


def customers_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buying customer and their purchase count, fewest first."""
    return reports.customers_by_activity(*_inputs(spark, data_dir))


def countries_outside_band(spark: SparkSession, data_dir: str, lo: int = 2000,
                           hi: int = 5000) -> DataFrame:
    """Countries with more than ``hi`` or fewer than ``lo`` customers."""
    return reports.countries_outside_band(read_table(spark, data_dir, "customers"), lo, hi)


def basket_size_stats(spark: SparkSession, data_dir: str, threshold: float = 200) -> DataFrame:
    """Sum, mean, min and max total per basket size for totals >= threshold."""
    return reports.item_count_stats(read_table(spark, data_dir, "purchases"), threshold)


def customer_counts_above(spark: SparkSession, data_dir: str, min_total: float = 200) -> DataFrame:
    """Per buyer id, the number of purchases with total >= min_total."""
    return reports.customer_counts_above(read_table(spark, data_dir, "purchases"), min_total)


def low_ratio_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers whose purchases of 600+ are over five times rarer than of 200+."""
    return reports.low_ratio_customers(read_table(spark, data_dir, "purchases"))


def purchases_min_total(spark: SparkSession, data_dir: str, min_total: float = 200) -> DataFrame:
    """Whole purchase rows with total >= min_total, once per purchase id."""
    return reports.filter_min_total(read_table(spark, data_dir, "purchases"), min_total)


# --------------------------------------------------------------------- jobs

def run_customers_age_20_50(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Select customers aged 20..50 and write them as header-less CSV."""
    df = customers_age_20_50(spark, data_dir)
    write_delimited(df, out_dir)
    return df


def run_customer_spend_totals(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write one ``cust_id<TAB>name,n_trans,total`` line per buying customer."""
    df = customer_spend_totals(spark, data_dir)
    write_keyed_lines(df, out_dir, key="cust_id")
    return df


def run_customer_spend_export(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the per-customer spend lines as a text folder."""
    df = customer_spend_export(spark, data_dir)
    write_lines(df, out_dir)
    return df


def run_report(spark: SparkSession, data_dir: str, out_dir: str, report) -> DataFrame:
    """Compute ``report(spark, data_dir)`` and write it as a Parquet folder."""
    df = report(spark, data_dir)
    write_table(df, out_dir)
    return df


# ------------------------------------------------------- the results in SQL

_P = "(SELECT DISTINCT trans_id, cust_id, trans_total, num_items FROM purchases)"
_C = "(SELECT DISTINCT * FROM customers)"
_BAND = ("CASE WHEN age >= 10 AND age < 20 THEN '{a}' WHEN age >= 20 AND age < 30 THEN '{b}' "
         "WHEN age >= 30 AND age < 40 THEN '{c}' WHEN age >= 40 AND age < 50 THEN '{d}' "
         "WHEN age >= 50 AND age < 60 THEN '{e}' WHEN age >= 60 AND age <= 70 THEN '{f}' "
         "ELSE '' END")
_INTERVAL_BAND = _BAND.format(a="[10,20)", b="[20,30)", c="[30,40)", d="[40,50)",
                              e="[50,60)", f="[60,70]")
_UNDERSCORE_BAND = _BAND.format(a="10_20", b="20_30", c="30_40", d="40_50",
                                e="50_60", f="60_70")

CUSTOMERS_AGE_20_50_SQL = f"SELECT * FROM {_C} WHERE age BETWEEN 20 AND 50"

CUSTOMER_AGE_BANDS_SQL = f"SELECT *, {_INTERVAL_BAND} AS age_band FROM {_C}"

CUSTOMER_SPEND_TOTALS_SQL = f"""
SELECT c.cust_id, c.name, count(*) AS n_trans, coalesce(sum(p.trans_total), 0.0) AS total
FROM {_P} p JOIN {_C} c ON p.cust_id = c.cust_id
GROUP BY c.cust_id, c.name"""

CUSTOMER_SUMMARY_OUTER_SQL = f"""
WITH agg AS (
  SELECT cust_id, count(*) AS n_trans, sum(trans_total) AS total, min(num_items) AS min_items
  FROM {_P} WHERE cust_id IS NOT NULL GROUP BY cust_id)
SELECT coalesce(c.cust_id, a.cust_id) AS cust_id, c.name, c.salary,
       coalesce(a.n_trans, 0) AS n_trans, coalesce(a.total, 0.0) AS total, a.min_items
FROM {_C} c FULL OUTER JOIN agg a ON c.cust_id = a.cust_id"""

CUSTOMER_SUMMARY_INNER_SQL = f"""
SELECT c.cust_id, c.name, c.salary, count(*) AS n_trans,
       coalesce(sum(p.trans_total), 0.0) AS total, min(p.num_items) AS min_items
FROM {_P} p JOIN {_C} c ON p.cust_id = c.cust_id
GROUP BY c.cust_id, c.name, c.salary"""

COUNTRY_CUSTOMER_TOTALS_SQL = f"""
SELECT c.country_code, count(DISTINCT c.cust_id) AS n_customers,
       min(p.trans_total) AS min_total, max(p.trans_total) AS max_total
FROM {_P} p JOIN {_C} c ON p.cust_id = c.cust_id
WHERE c.country_code IS NOT NULL
GROUP BY c.country_code"""

_AGE_GENDER = """
SELECT {band} AS age_band, lower(trim(c.gender)) AS gender,
       min(p.trans_total) AS min_total, max(p.trans_total) AS max_total,
       avg(p.trans_total) AS avg_total
FROM {p} p JOIN {c} c ON p.cust_id = c.cust_id
WHERE lower(trim(c.gender)) IN ('male', 'female')
GROUP BY 1, 2"""

AGE_GENDER_SPEND_SQL = _AGE_GENDER.format(band=_INTERVAL_BAND, p=_P, c=_C)

AGE_GENDER_SPEND_PIG_SQL = (
    "SELECT age_band, gender, avg_total, min_total, max_total FROM ("
    + _AGE_GENDER.format(band=_UNDERSCORE_BAND, p=_P, c=_C) + ")")

CUSTOMERS_BY_ACTIVITY_SQL = f"""
SELECT c.cust_id, c.name, count(*) AS n_trans
FROM {_P} p JOIN {_C} c ON p.cust_id = c.cust_id
GROUP BY c.cust_id, c.name
ORDER BY n_trans, c.cust_id"""

COUNTRIES_OUTSIDE_BAND_SQL = f"""
SELECT country_code, count(DISTINCT cust_id) AS n_customers
FROM {_C} WHERE country_code IS NOT NULL
GROUP BY country_code
HAVING count(DISTINCT cust_id) > 5000 OR count(DISTINCT cust_id) < 2000"""

BASKET_SIZE_STATS_SQL = f"""
SELECT num_items, sum(trans_total) AS sum_total, avg(trans_total) AS avg_total,
       min(trans_total) AS min_total, max(trans_total) AS max_total
FROM {_P} WHERE trans_total >= 200
GROUP BY num_items"""

CUSTOMER_COUNTS_ABOVE_SQL = f"""
SELECT cust_id, count(*) AS n_trans
FROM {_P} WHERE cust_id IS NOT NULL AND trans_total >= 200
GROUP BY cust_id"""

LOW_RATIO_CUSTOMERS_SQL = f"""
SELECT cust_id, n_lo, n_hi FROM (
  SELECT cust_id, count(*) FILTER (WHERE trans_total >= 200) AS n_lo,
         count(*) FILTER (WHERE trans_total >= 600) AS n_hi
  FROM {_P} WHERE cust_id IS NOT NULL GROUP BY cust_id)
WHERE n_hi > 0 AND n_hi * 5 < n_lo"""

PURCHASES_MIN_TOTAL_SQL = """
SELECT DISTINCT * FROM purchases WHERE trans_total >= 200"""

CUSTOMER_SPEND_EXPORT_SQL = f"""
SELECT CAST(c.cust_id AS VARCHAR) || chr(9) || coalesce(c.name, '') || ',' ||
       CAST(count(*) AS VARCHAR) || ',' ||
       printf('%.2f', round_even(coalesce(sum(p.trans_total), 0.0), 2)) AS value
FROM {_P} p JOIN {_C} c ON p.cust_id = c.cust_id
GROUP BY c.cust_id, c.name"""
