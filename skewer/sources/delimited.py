"""Delimited text: typed reads of CSV files and validation of raw CSV lines.

Files are read with a declared schema (nothing inferred). Raw deliveries kept
as lines (``file_name, line_no, line``) are split and typed with column
expressions, and every bad line is kept with the first reason it fails, so a
dirty delivery never fails the job and no line is silently lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   header: bool = False, null_value: str = "NA",
                   mode: str = "PERMISSIVE") -> DataFrame:
    """Typed scan of delimited text with a declared schema.

    A schema shorter than the lines reads their leading fields. Values that
    do not fit the schema become null in ``PERMISSIVE`` mode and fail the
    read in ``FAILFAST`` mode.
    """
    return (spark.read.schema(schema)
            .option("sep", sep).option("header", header).option("nullValue", null_value)
            .option("mode", mode).option("enforceSchema", True)
            .csv(path))


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """Links ``src, dst`` from tab-separated text files.

    Comments (``#``), title lines and lines without two readable nodes are left
    out; spaces around a node and further fields do not matter.
    """
    df = (spark.read.schema("src long, dst long").option("sep", "\t").option("comment", "#")
          .option("quote", "").option("ignoreLeadingWhiteSpace", True)
          .option("ignoreTrailingWhiteSpace", True).option("mode", "PERMISSIVE")
          .option("recursiveFileLookup", True).csv(path))
    return df.dropna()


def read_customer_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed customers from comma-separated files with a title line, and each row's ``place``.

    Fields may stand in double quotes. ``NA``, empty and unreadable values are
    null, as are missing last fields; surplus fields are ignored. ``place`` sorts
    rows by file name (of two, the one that begins like the other comes first) and
    then by their order in the file.
    """
    names = CUSTOMER_FIELDS
    text = (spark.read.schema(", ".join(f"{name} string" for name in names))
            .option("header", True).option("enforceSchema", True).option("escape", '"')
            .option("nullValue", "NA").option("mode", "PERMISSIVE")
            .option("recursiveFileLookup", True).csv(path))
    place = F.struct(F.split("_metadata.file_path", "/").alias("file_path"), "_metadata.file_block_start",
                     F.monotonically_increasing_id().alias("row"))
    number = lambda name: F.trim(F.col(name))
    filled = lambda name: F.when(F.col(name) != "", F.col(name))
    return text.select("*", place.alias("place")).select(
        _typed_int(number("cust_id"), "bigint").alias("cust_id"), filled("name").alias("name"),
        _typed_int(number("age"), "int").alias("age"), filled("gender").alias("gender"),
        _typed_int(number("country_code"), "int").alias("country_code"),
        _typed_decimal(number("salary")).alias("salary"), "place")


# ------------------------------------------------------------- raw CSV lines

#: Header line of a customer file.
CUSTOMER_HEADER = "ID,Name,Age,Gender,CountryCode,Salary"
CUSTOMER_FIELDS = ("cust_id", "name", "age", "gender", "country_code", "salary")

_INT_RE = r"\A[+-]?[0-9]+\z"
_DEC_RE = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _field(i: int) -> Column:
    v = F.trim(F.get(F.col("_fields"), i))
    return F.when(v == "NA", F.lit(None)).otherwise(v)


def _typed_int(v: Column, type_name: str) -> Column:
    return F.when(v.rlike(_INT_RE), v.try_cast(type_name))


def _typed_decimal(v: Column) -> Column:
    return F.when(v.rlike(_DEC_RE), v.try_cast("decimal(12,2)"))


def check_customer_lines(lines: DataFrame) -> DataFrame:
    """Split and type raw customer lines; add ``reason`` (null for a good line).

    One trailing carriage return is dropped; lines blank after trimming and
    header lines are skipped. Each line is split on every comma and each
    field trimmed; exactly six fields are required; ``NA`` is null. The first
    failing check gives the reason: ``field_count``, ``bad_id`` (missing or
    not an integer), ``bad_age``, ``bad_country_code``, ``bad_salary``.
    Salaries are rounded half up to two places.
    """
    text = F.regexp_replace(F.col("line"), "\r\\z", "")
    df = lines.withColumn("_text", text).where(
        (F.trim("_text") != "") & (F.col("_text") != CUSTOMER_HEADER))
    df = df.withColumn("_fields", F.split("_text", ",", -1))
    raw = {name: _field(i) for i, name in enumerate(CUSTOMER_FIELDS)}
    typed = {
        "cust_id": _typed_int(raw["cust_id"], "bigint"),
        "name": raw["name"],
        "age": _typed_int(raw["age"], "int"),
        "gender": raw["gender"],
        "country_code": _typed_int(raw["country_code"], "int"),
        "salary": _typed_decimal(raw["salary"]),
    }
    def bad(name: str) -> Column:
        return raw[name].isNotNull() & typed[name].isNull()

    reason = (F.when(F.size("_fields") != 6, "field_count")
              .when(typed["cust_id"].isNull(), "bad_id")
              .when(bad("age"), "bad_age")
              .when(bad("country_code"), "bad_country_code")
              .when(bad("salary"), "bad_salary"))
    return df.select("file_name", "line_no", "line",
                     *[F.when(F.size("_fields") == 6, c).alias(n) for n, c in typed.items()],
                     reason.alias("reason"))


def parse_customer_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good, rejects)`` from raw customer lines.

    good: ``file_name, line_no`` and the six typed customer columns;
    rejects: ``file_name, line_no, line, reason``.
    """
    checked = check_customer_lines(lines)
    good = checked.where(F.col("reason").isNull()).select(
        "file_name", "line_no", *CUSTOMER_FIELDS)
    rejects = checked.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason")
    return good, rejects
