import os

import pytest
from pyspark.sql import functions as F

from skewer.plans import ingest_jobs as ij
from skewer.plans import stream_jobs as st
from skewer.sources.tables import read_table
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, check_against_sql, rows_of_spark

CASES = [
    (st.purchase_stream_customer_totals, st.PURCHASE_STREAM_CUSTOMER_TOTALS_SQL),
    (st.purchase_stream_basket_stats, st.PURCHASE_STREAM_BASKET_STATS_SQL),
    (st.purchase_stream_daily_totals, st.PURCHASE_STREAM_DAILY_TOTALS_SQL),
    (st.link_stream_out_degrees, st.LINK_STREAM_OUT_DEGREES_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_result_equals_batch_sql(spark, sf, query, sql):
    data_dir = sf_dir(sf)
    check_against_sql(query(spark, data_dir), data_dir, sql)


def _split_feed(spark, data_dir, name, out_root, order_col, parts):
    """Write table ``name`` as ``parts`` files in arrival order; return their folders."""
    df = read_table(spark, data_dir, name)
    staged = []
    bounds = df.select(F.min(order_col), F.max(order_col)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    for i in range(parts):
        part = df.where((F.col(order_col) >= lo + i * step) & (F.col(order_col) < lo + (i + 1) * step))
        path = os.path.join(out_root, f"staged-{i}")
        part.coalesce(1).write.parquet(path)
        staged.append(path)
    return staged


def _deliver(spark, staged_path, feed_dir, name, i):
    target = os.path.join(feed_dir, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    for f in os.listdir(staged_path):
        if f.endswith(".parquet"):
            os.link(os.path.join(staged_path, f), os.path.join(target, f"part-{i:03d}.parquet"))


@pytest.mark.parametrize("kind,sql", [
    ("customer_totals", st.PURCHASE_STREAM_CUSTOMER_TOTALS_SQL),
    ("basket_stats", st.PURCHASE_STREAM_BASKET_STATS_SQL),
    ("daily_totals", st.PURCHASE_STREAM_DAILY_TOTALS_SQL)])
def test_purchase_stream_survives_restart(spark, tmp_out, kind, sql):
    data_dir = sf_dir("sf0.01")
    feed = os.path.join(tmp_out, "feed")
    staged = _split_feed(spark, data_dir, "purchases", tmp_out, "trans_id", 4)
    work = os.path.join(tmp_out, "work")
    for i, path in enumerate(staged):
        _deliver(spark, path, feed, "purchases", i)
        result = st.run_purchase_aggregate(spark, feed, work, kind, max_files_per_trigger=1)
    again = st.run_purchase_aggregate(spark, feed, work, kind)
    check_against_sql(result, data_dir, sql)
    assert_same_rows(rows_of_spark(again), rows_of_spark(result))


def test_airfield_stream_matches_batch_and_restarts(spark, tmp_out):
    data_dir = sf_dir("sf0.01")
    lines = read_table(spark, data_dir, "airfield_lines")
    files = [r.file_name for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    feed = os.path.join(tmp_out, "feed")
    work = os.path.join(tmp_out, "work")
    for i, name in enumerate(files):
        staged = os.path.join(tmp_out, f"staged-{i}")
        lines.where(F.col("file_name") == name).coalesce(1).write.parquet(staged)
        _deliver(spark, staged, feed, "airfield_lines", i)
        got = st.run_airfield_stream(spark, feed, work, max_files_per_trigger=1)
    got = st.run_airfield_stream(spark, feed, work)
    want = ij.airfield_ingest(spark, data_dir)
    assert_same_rows(rows_of_spark(got.select(*want.columns)), rows_of_spark(want))
    assert spark.read.parquet(os.path.join(work, "quarantine")).count() == \
        ij.airfield_rejects(spark, data_dir).count()


def test_airfield_stream_query_equals_batch(spark):
    data_dir = sf_dir("odd")
    got = st.airfield_stream_ingest(spark, data_dir)
    want = ij.airfield_ingest(spark, data_dir)
    assert_same_rows(rows_of_spark(got.select(*want.columns)), rows_of_spark(want))
    check_against_sql(got.select(*want.columns), data_dir, st.AIRFIELD_STREAM_INGEST_SQL)


def test_utc_day_ignores_session_time_zone(spark):
    from skewer.streaming.aggregates import utc_day
    df = spark.createDataFrame([("2026-01-01 23:30:00",), ("2026-01-02 00:30:00",)], "t string")
    df = df.select(F.to_timestamp("t").alias("ts"))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        want = [str(r[0]) for r in df.select(utc_day("ts")).collect()]
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [str(r[0]) for r in df.select(utc_day("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert want == got == ["2026-01-01", "2026-01-02"]


def test_daily_totals_count_every_purchase_when_newest_files_come_first(spark, tmp_out):
    data_dir = sf_dir("sf0.01")
    feed, work = os.path.join(tmp_out, "feed"), os.path.join(tmp_out, "work")
    purchases = read_table(spark, data_dir, "purchases")
    month = F.coalesce(F.month("trans_time"), F.lit(1))
    for i, part in enumerate((3, 2, 1)):
        staged = os.path.join(tmp_out, f"staged-{i}")
        purchases.where(month == part).coalesce(1).write.parquet(staged)
        _deliver(spark, staged, feed, "purchases", i)
        got = st.run_purchase_aggregate(spark, feed, work, "daily_totals")
    check_against_sql(got, data_dir, st.PURCHASE_STREAM_DAILY_TOTALS_SQL)


def test_merged_changelog_gives_the_latest_rows(spark, tmp_out):
    from skewer.streaming.io import epoch_writer, read_latest
    out = os.path.join(tmp_out, "out")
    write = epoch_writer(out)
    want = {}
    for n in range(7):
        want |= {n: n, 0: n}
        write(spark.createDataFrame([(k, n) for k in {0, n}], "k long, v long"), n)
        got = dict(rows_of_spark(read_latest(spark, out, ["k"], merge_every=3)))
        assert got == want
    assert sorted(x for x in os.listdir(out + "-merged") if "upto" in x) == ["upto=2", "upto=5"]
