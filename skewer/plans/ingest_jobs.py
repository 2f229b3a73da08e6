"""Raw customer CSV and multi-line JSON airfield ingestion jobs.

Query functions take ``(spark, data_dir)`` and return lazy DataFrames built
from the raw line tables ``customer_csv`` and ``airfield_lines``; ``run_*``
jobs write typed rows and quarantine tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewer.schemas import AIRFIELD
from skewer.sources import delimited, json_records
from skewer.sources.sinks import write_lines, write_table
from skewer.sources.tables import read_table


def _customer_lines(spark, data_dir):
    return read_table(spark, data_dir, "customer_csv")


def _airfield_records(spark, data_dir):
    return json_records.frame_records(read_table(spark, data_dir, "airfield_lines"))


def customer_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed customer rows from every good line of the raw CSV delivery."""
    good, _ = delimited.parse_customer_lines(_customer_lines(spark, data_dir))
    return good


def customer_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bad data line of the CSV delivery with the first reason it fails."""
    _, rejects = delimited.parse_customer_lines(_customer_lines(spark, data_dir))
    return rejects


def airfield_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed airfield records framed from multi-line JSON files."""
    good, _ = json_records.parse_records(_airfield_records(spark, data_dir), AIRFIELD)
    return good


def airfield_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Framed airfield records that are not valid JSON objects, with their text."""
    _, bad = json_records.parse_records(_airfield_records(spark, data_dir), AIRFIELD)
    return bad


def airfield_flag_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parsable airfield record as one ``key:value,...`` line."""
    return json_records.record_lines(_airfield_records(spark, data_dir), AIRFIELD)


def elevation_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest airfield elevation per flag value."""
    parsed = airfield_ingest(spark, data_dir)
    return (parsed.where(F.col("flags").isNotNull()).groupBy("flags")
            .agg(F.max("elevation").alias("max_elevation"),
                 F.min("elevation").alias("min_elevation")))


# --------------------------------------------------------------------- jobs

def run_customer_csv_ingest(spark: SparkSession, data_dir: str, table_dir: str,
                            quarantine_dir: str) -> DataFrame:
    """Write typed customers to ``table_dir`` and bad lines to ``quarantine_dir``."""
    checked = delimited.check_customer_lines(_customer_lines(spark, data_dir)).persist()
    try:
        write_table(checked.where(F.col("reason").isNull())
                    .select("file_name", "line_no", *delimited.CUSTOMER_FIELDS), table_dir)
        write_table(checked.where(F.col("reason").isNotNull())
                    .select("file_name", "line_no", "line", "reason"), quarantine_dir)
    finally:
        checked.unpersist()
    return spark.read.parquet(table_dir)


def run_airfield_ingest(spark: SparkSession, data_dir: str, table_dir: str,
                        quarantine_dir: str, lines_dir: str | None = None,
                        report_dir: str | None = None) -> DataFrame:
    """Write typed airfields, quarantined records, and optionally the text lines and report."""
    records = _airfield_records(spark, data_dir).persist()
    try:
        good, bad = json_records.parse_records(records, AIRFIELD)
        write_table(good, table_dir)
        write_table(bad, quarantine_dir)
        if lines_dir:
            write_lines(json_records.record_lines(records, AIRFIELD), lines_dir)
    finally:
        records.unpersist()
    table = spark.read.parquet(table_dir)
    if report_dir:
        (table.where(F.col("flags").isNotNull()).groupBy("flags")
         .agg(F.max("elevation").alias("max_elevation"),
              F.min("elevation").alias("min_elevation"))
         .write.parquet(report_dir))
    return table


# ------------------------------------------------------- the results in SQL

_CSV_FIELDS = """
WITH l AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS t
  FROM customer_csv),
f AS (
  SELECT file_name, line_no, line, string_split(t, ',') AS parts FROM l
  WHERE trim(t) <> '' AND t <> 'ID,Name,Age,Gender,CountryCode,Salary'),
v AS (
  SELECT file_name, line_no, line, len(parts) AS nf,
         nullif(trim(parts[1]), 'NA') AS id, nullif(trim(parts[2]), 'NA') AS name,
         nullif(trim(parts[3]), 'NA') AS age, nullif(trim(parts[4]), 'NA') AS gender,
         nullif(trim(parts[5]), 'NA') AS cc, nullif(trim(parts[6]), 'NA') AS sal
  FROM f),
c AS (
  SELECT *,
    CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS t_id,
    CASE WHEN regexp_full_match(age, '[+-]?[0-9]+') THEN TRY_CAST(age AS INTEGER) END AS t_age,
    CASE WHEN regexp_full_match(cc, '[+-]?[0-9]+') THEN TRY_CAST(cc AS INTEGER) END AS t_cc,
    CASE WHEN regexp_full_match(sal, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
         THEN TRY_CAST(sal AS DECIMAL(12,2)) END AS t_sal
  FROM v),
r AS (
  SELECT *, CASE WHEN nf <> 6 THEN 'field_count'
                 WHEN t_id IS NULL THEN 'bad_id'
                 WHEN age IS NOT NULL AND t_age IS NULL THEN 'bad_age'
                 WHEN cc IS NOT NULL AND t_cc IS NULL THEN 'bad_country_code'
                 WHEN sal IS NOT NULL AND t_sal IS NULL THEN 'bad_salary' END AS reason
  FROM c)"""

CUSTOMER_CSV_INGEST_SQL = _CSV_FIELDS + """
SELECT file_name, line_no, t_id AS cust_id, name, t_age AS age, gender,
       t_cc AS country_code, t_sal AS salary
FROM r WHERE reason IS NULL"""

CUSTOMER_CSV_REJECTS_SQL = _CSV_FIELDS + """
SELECT file_name, line_no, line, reason FROM r WHERE reason IS NOT NULL"""

# A record runs from a line's "{" to the first "}" after it, possibly on a
# later line; the lines in between are joined with newlines.
_AIRFIELD_RECORDS = """
WITH l AS (SELECT file_name, line_no, line FROM airfield_lines),
starts AS (SELECT file_name, line_no AS s, strpos(line, '{') AS p FROM l
           WHERE strpos(line, '{') > 0),
ends AS (SELECT file_name, line_no AS e, strpos(line, '}') AS q FROM l
         WHERE strpos(line, '}') > 0),
span AS (SELECT st.file_name, st.s, st.p, min(en.e) AS e
         FROM starts st JOIN ends en ON en.file_name = st.file_name
          AND (en.e > st.s OR (en.e = st.s AND en.q > st.p))
         GROUP BY st.file_name, st.s, st.p),
rec AS (
  SELECT sp.file_name, sp.s AS line_no,
         string_agg(CASE WHEN l.line_no = sp.s AND l.line_no = sp.e
                           THEN substr(l.line, sp.p, strpos(l.line, '}') - sp.p + 1)
                         WHEN l.line_no = sp.s THEN substr(l.line, sp.p)
                         WHEN l.line_no = sp.e THEN substr(l.line, 1, strpos(l.line, '}'))
                         ELSE l.line END, chr(10) ORDER BY l.line_no) AS text
  FROM span sp JOIN l ON l.file_name = sp.file_name AND l.line_no BETWEEN sp.s AND sp.e
  GROUP BY sp.file_name, sp.s),
parsed AS (
  SELECT *, CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' ELSE false END AS ok
  FROM rec)"""

AIRFIELD_INGEST_SQL = _AIRFIELD_RECORDS + """
SELECT file_name, line_no,
       CAST(json_extract(text, '$.id') AS BIGINT) AS id,
       json_extract_string(text, '$.ident') AS ident,
       json_extract_string(text, '$.kind') AS kind,
       json_extract_string(text, '$.name') AS name,
       json_extract_string(text, '$.country') AS country,
       json_extract_string(text, '$.flags') AS flags,
       CAST(json_extract(text, '$.latitude') AS DOUBLE) AS latitude,
       CAST(json_extract(text, '$.longitude') AS DOUBLE) AS longitude,
       CAST(json_extract(text, '$.elevation') AS INTEGER) AS elevation,
       json_extract_string(text, '$.municipality') AS municipality
FROM parsed WHERE ok"""

AIRFIELD_REJECTS_SQL = _AIRFIELD_RECORDS + """
SELECT file_name, line_no, text FROM parsed WHERE NOT ok"""

ELEVATION_BY_FLAG_SQL = _AIRFIELD_RECORDS + """
SELECT json_extract_string(text, '$.flags') AS flags,
       max(CAST(json_extract(text, '$.elevation') AS INTEGER)) AS max_elevation,
       min(CAST(json_extract(text, '$.elevation') AS INTEGER)) AS min_elevation
FROM parsed WHERE ok AND json_extract_string(text, '$.flags') IS NOT NULL
GROUP BY 1"""
