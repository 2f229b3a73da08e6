import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from skewer.schemas import CUSTOMERS
from skewer.sources import delimited, sinks
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, rows_of_spark


def test_delimited_round_trip_with_header(spark, tmp_out):
    data_dir = sf_dir("odd")
    customers = spark.read.schema(CUSTOMERS).parquet(os.path.join(data_dir, "customers.parquet"))
    clean = customers.where(~F.col("name").contains(",") | F.col("name").isNull())
    sinks.write_delimited(clean, tmp_out + "/c", header=True, null_value="NA")
    back = delimited.read_delimited(spark, tmp_out + "/c", CUSTOMERS, header=True)
    assert_same_rows(rows_of_spark(back), rows_of_spark(clean))


def test_short_schema_reads_leading_fields(spark, tmp_out):
    path = tmp_out + "/t.csv"
    with open(path, "w") as f:
        f.write("1,17,250.5,3,abc\n2,NA,99.25,1,def\n")
    schema = T.StructType([T.StructField("trans_id", T.LongType()),
                           T.StructField("cust_id", T.LongType()),
                           T.StructField("trans_total", T.DoubleType())])
    rows = rows_of_spark(delimited.read_delimited(spark, path, schema))
    assert sorted(rows, key=repr) == [(1, 17, 250.5), (2, None, 99.25)]


def test_read_edges_skips_title_and_comments(spark, tmp_out):
    path = tmp_out + "/edges.txt"
    # Made-up edge list: a title line, comment lines and a malformed line.
    with open(path, "w") as f:
        f.write("FromNode\tToNode\n# a comment\n1\t2\n2\t3\n# another\nx\t4\n3\t1\n")
    rows = sorted(rows_of_spark(delimited.read_edges(spark, path)))
    assert rows == [(1, 2), (2, 3), (3, 1)]


def test_keyed_lines(spark, tmp_out):
    df = spark.createDataFrame([(1, "a", 2), (2, None, 3)], "k long, name string, n long")
    sinks.write_keyed_lines(df, tmp_out + "/k", key="k")
    got = sorted(r.value for r in spark.read.text(tmp_out + "/k").collect())
    assert got == ["1\ta,2", "2\t,3"]
