"""Output writers: delimited text, keyed text lines and Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = False,
                    mode: str = "errorifexists", null_value: str = "") -> None:
    """Write ``df`` as delimited text, one file per task; values keep their spaces."""
    (df.write.mode(mode)
     .option("sep", sep).option("header", header).option("nullValue", null_value)
     .option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def plain_decimal(number: Column) -> Column:
    """A number's shortest text without an exponent; ``12.0`` stays ``12.0``."""
    text = number.cast("string")
    plain = F.regexp_replace(number.try_cast("decimal(38,12)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)


def write_keyed_lines(df: DataFrame, path: str, key: str, sep: str = ",",
                      mode: str = "errorifexists") -> None:
    """Write ``key<TAB>v1,v2,...`` lines; nulls are empty fields, numbers plain decimals."""
    types = dict(df.dtypes)
    text = lambda c: plain_decimal(F.col(c)) if types[c] in ("double", "float") else F.col(c).cast("string")
    values = [F.coalesce(text(c), F.lit("")) for c in df.columns if c != key]
    line = F.concat(F.col(key).cast("string"), F.lit("\t"), F.concat_ws(sep, *values))
    df.select(line.alias("value")).write.mode(mode).text(path)


def write_lines(df: DataFrame, path: str, column: str = "value",
                mode: str = "errorifexists") -> None:
    """Write one string column as a text folder, one line per row."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table folder."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
