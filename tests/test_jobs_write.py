"""Whole jobs write their outputs, and what they write equals their query."""

import os

from skewer.plans import customer_reports as cr
from skewer.plans import generate_jobs as gj
from skewer.plans import skew_jobs as sj
from skewer.plans import spatial_jobs as sp
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, rows_of_spark


def test_report_jobs_write(spark, tmp_out):
    data_dir = sf_dir("odd")
    cr.run_customers_age_20_50(spark, data_dir, os.path.join(tmp_out, "age"))
    written = spark.read.schema(cr.customers_age_20_50(spark, data_dir).schema).csv(
        os.path.join(tmp_out, "age"))
    assert_same_rows(rows_of_spark(written), rows_of_spark(cr.customers_age_20_50(spark, data_dir)))

    cr.run_customer_spend_totals(spark, data_dir, os.path.join(tmp_out, "totals"))
    lines = spark.read.text(os.path.join(tmp_out, "totals")).count()
    assert lines == cr.customer_spend_totals(spark, data_dir).count()

    cr.run_customer_spend_export(spark, data_dir, os.path.join(tmp_out, "export"))
    got = sorted(r.value for r in spark.read.text(os.path.join(tmp_out, "export")).collect())
    want = sorted(r.value for r in cr.customer_spend_export(spark, data_dir).collect())
    assert got == want

    cr.run_report(spark, data_dir, os.path.join(tmp_out, "agegender"), cr.age_gender_spend)
    assert_same_rows(rows_of_spark(spark.read.parquet(os.path.join(tmp_out, "agegender"))),
                     rows_of_spark(cr.age_gender_spend(spark, data_dir)))


def test_skew_and_spatial_jobs_write(spark, tmp_out):
    data_dir = sf_dir("odd")
    sj.run_skewed_customer_join(spark, data_dir, os.path.join(tmp_out, "join"))
    assert spark.read.parquet(os.path.join(tmp_out, "join")).count() == \
        sj.skewed_customer_join(spark, data_dir).count()
    sj.run_unknown_customer_purchases(spark, data_dir, os.path.join(tmp_out, "unknown"))
    assert spark.read.parquet(os.path.join(tmp_out, "unknown")).count() == \
        sj.unknown_customer_purchases(spark, data_dir).count()

    sp.run_point_rect_join(spark, data_dir, os.path.join(tmp_out, "pairs"))
    assert spark.read.text(os.path.join(tmp_out, "pairs")).count() == \
        sp.point_rect_join(spark, data_dir).count()
    sp.run_point_rect_join(spark, data_dir, os.path.join(tmp_out, "wpairs"), window=sp.WINDOW)
    assert spark.read.text(os.path.join(tmp_out, "wpairs")).count() == \
        sp.point_rect_join_window(spark, data_dir).count()
    sp.run_distance_outliers(spark, data_dir, os.path.join(tmp_out, "outliers"))
    assert spark.read.csv(os.path.join(tmp_out, "outliers")).count() == \
        sp.distance_outliers(spark, data_dir).count()
    top, nbrs = sp.run_density(spark, data_dir, os.path.join(tmp_out, "top"),
                               os.path.join(tmp_out, "nbrs"))
    assert spark.read.csv(os.path.join(tmp_out, "top")).count() == 50
    assert spark.read.parquet(os.path.join(tmp_out, "nbrs")).count() == nbrs.count()


def test_generator_job_writes_csv(spark, tmp_out):
    data_dir = sf_dir("sf0.001")
    gj.run_gen_purchases(spark, data_dir, os.path.join(tmp_out, "gen"), 5000, skewed=True)
    back = spark.read.option("header", True).csv(os.path.join(tmp_out, "gen"))
    assert back.count() == 5000
    assert back.columns == ["trans_id", "cust_id", "trans_total", "num_items", "trans_desc"]
