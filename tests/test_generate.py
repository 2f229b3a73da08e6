import pytest
from pyspark.sql import functions as F

from skewer.operators import generate
from skewer.plans import generate_jobs as gj
from skewer.sources.tables import read_table
from tests.conftest import sf_dir
from tests.oracle import rows_of_spark


def test_dense_index_is_a_bijection(spark):
    keys = spark.createDataFrame([(k,) for k in [5, 3, 3, None, 900, 12, 7]], "k long")
    idx, m = generate.dense_index(keys, "k")
    rows = rows_of_spark(idx)
    assert m == 5 and sorted(r[1] for r in rows) == list(range(5))
    old = generate.INDEX_BUCKET
    try:
        generate.INDEX_BUCKET = 2
        idx2, _ = generate.dense_index(keys.repartition(3), "k")
        assert sorted(r[1] for r in rows_of_spark(idx2)) == list(range(5))
    finally:
        generate.INDEX_BUCKET = old


def test_gen_purchases_ranges_and_repeatability(spark):
    data_dir = sf_dir("sf0.01")
    customers = read_table(spark, data_dir, "customers")
    df = generate.gen_purchases(customers, 20_000, seed=3)
    stats = df.agg(F.count("*"), F.countDistinct("trans_id"), F.min("trans_id"),
                   F.max("trans_id"), F.min("trans_total"), F.max("trans_total"),
                   F.min("num_items"), F.max("num_items"),
                   F.min(F.length("trans_desc")), F.max(F.length("trans_desc"))).first()
    assert tuple(stats)[:4] == (20_000, 20_000, 1, 20_000)
    assert 0 <= stats[4] and stats[5] < 1000
    assert (stats[6], stats[7]) == (1, 10)
    assert 20 <= stats[8] and stats[9] <= 50
    assert df.where(~F.col("trans_desc").rlike("^[a-z]+$")).count() == 0
    known = customers.select("cust_id").distinct()
    assert df.join(known, "cust_id", "left_anti").count() == 0
    again = generate.gen_purchases(customers.repartition(5), 20_000, seed=3)
    assert sorted(rows_of_spark(df)) == sorted(rows_of_spark(again))
    per_buyer = df.groupBy("cust_id").count().agg(F.max("count"), F.min("count")).first()
    mean = 20_000 / known.count()
    assert per_buyer[0] < 3 * mean


def test_gen_skewed_purchases_hot_shares(spark):
    data_dir = sf_dir("sf0.01")
    customers = read_table(spark, data_dir, "customers")
    n = 50_000
    df = generate.gen_skewed_purchases(customers, n, seed=1)
    counts = dict(df.groupBy("cust_id").count().collect())
    for key, share in generate.DEFAULT_HOT.items():
        assert abs(counts[key] - share * n) <= 0.001 * n
    assert df.count() == n and df.select("trans_id").distinct().count() == n


def test_gen_skewed_rejects_unknown_hot_ids(spark):
    customers = spark.createDataFrame([(1,), (2,)], "cust_id long")
    with pytest.raises(ValueError):
        generate.gen_skewed_purchases(customers, 10, hot={99: 0.5})


def test_other_generators_bounds(spark):
    c = generate.gen_customers(spark, 1000, seed=2)
    s = c.agg(F.min("age"), F.max("age"), F.min("country_code"), F.max("country_code"),
              F.countDistinct("gender")).first()
    assert (s[0] >= 10, s[1] <= 70, s[2] >= 1, s[3] <= 10, s[4]) == (True, True, True, True, 2)
    p = generate.gen_points(spark, 1000)
    assert p.where(~F.col("x").between(1, 10000) | ~F.col("y").between(1, 10000)).count() == 0
    r = generate.gen_rectangles(spark, 1000)
    fits = (F.col("x") + F.col("w") <= 10000) & (F.col("y") + F.col("h") <= 10000)
    assert r.where(~fits).count() == 0


def test_registered_feeds_have_their_full_size(spark):
    import inspect
    size = lambda job: inspect.signature(job).parameters["n"].default
    assert size(gj.gen_purchases) == 5_000_000 and size(gj.gen_skewed_purchases) == 13_000_000
    assert gj.gen_purchases(spark, sf_dir("sf0.001"), n=1234).count() == 1234
