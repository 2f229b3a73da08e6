import math

import pytest
from pyspark.sql import functions as F

from skewer.operators import purchases as pur
from skewer.operators import skew
from skewer.plans import skew_jobs as sj
from skewer.sources.tables import read_table
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, check_against_sql, duck, rows_of_spark

CASES = [
    (sj.purchases_with_customer, sj.PURCHASES_WITH_CUSTOMER_SQL, False),
    (sj.purchases_customers_full_join, sj.PURCHASES_CUSTOMERS_FULL_JOIN_SQL, False),
    (sj.unknown_customer_purchases, sj.UNKNOWN_CUSTOMER_PURCHASES_SQL, False),
    (sj.purchase_validation, sj.PURCHASE_VALIDATION_SQL, False),
    (sj.idle_customers, sj.IDLE_CUSTOMERS_SQL, False),
    (sj.purchases_load, sj.PURCHASES_LOAD_SQL, False),
    (sj.skewed_customer_join, sj.SKEWED_CUSTOMER_JOIN_SQL, False),
    (sj.split_purchases_by_keys, sj.SPLIT_PURCHASES_BY_KEYS_SQL, False),
    (sj.customer_key_shares, sj.CUSTOMER_KEY_SHARES_SQL, True),
    (sj.skewed_join_country_spend, sj.SKEWED_JOIN_COUNTRY_SPEND_SQL, False),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, query, sql, ordered):
    data_dir = sf_dir(sf)
    check_against_sql(query(spark, data_dir), data_dir, sql, ordered)


@pytest.mark.parametrize("hot", [[], [17], [17, 42, 3, 999999], None])
def test_skew_join_equals_plain_join_for_any_hot_set(spark, hot):
    rows = [(1, 17, 1.0), (2, 17, 2.0), (3, 42, 3.0), (4, None, 4.0), (5, 5, 5.0),
            (6, 999999, 6.0), (6, 999999, 6.0), (7, 8, 7.0)]
    fact = spark.createDataFrame(rows, "trans_id long, cust_id long, trans_total double")
    dim = spark.createDataFrame([(17, "a"), (42, "b"), (5, "c"), (8, None)],
                                "cust_id long, name string")
    for how in ("inner", "left"):
        want = fact.join(dim, "cust_id", how)
        got = skew.skew_join(fact, dim, "cust_id", how, hot=hot, id_col="trans_id")
        assert_same_rows(rows_of_spark(got.select(*want.columns)), rows_of_spark(want))


def test_hot_half_is_broadcast_and_the_rest_shuffled(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = sj.skewed_customer_join(spark, sf_dir("sf0.01"))
        plan = df._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert plan.count("BroadcastHashJoin") == 1 and plan.count("SortMergeJoin") == 1


def test_skew_jobs_on_hand_written_rows(spark, tmp_out):
    # made up for the test: buyer 17 twice, one repeated purchase, one unknown and one null buyer
    time = "timestamp'2026-01-05 10:00:00'"
    spark.sql(f"""select * from values
        (1L, 17L, 10.5D, 2, 'a', {time}), (2L, 17L, 20D, 1, 'b', {time}), (2L, 17L, 20D, 1, 'b', {time}),
        (3L, 5L, 30D, 3, 'c', {time}), (4L, 99L, 40D, 4, 'd', {time}), (5L, null, 50D, 5, 'e', {time})
        as t(trans_id, cust_id, trans_total, num_items, trans_desc, trans_time)
        """).write.parquet(f"{tmp_out}/purchases.parquet")
    spark.sql("""select * from values (17L, 'ann', 30, 'female', 1, 5.00BD), (5L, 'bo', 40, 'male', 2, 6.00BD),
        (7L, 'cy', 50, 'male', 2, 7.00BD) as t(cust_id, name, age, gender, country_code, salary)
        """).selectExpr("cust_id", "name", "age", "gender", "country_code",
                        "cast(salary as decimal(12,2)) salary").write.parquet(f"{tmp_out}/customers.parquet")
    ids = lambda df: sorted(r.trans_id for r in df.collect())
    assert ids(sj.purchases_with_customer(spark, tmp_out)) == [1, 2, 3]
    assert ids(sj.skewed_customer_join(spark, tmp_out)) == [1, 2, 2, 3]
    assert sorted(rows_of_spark(sj.unknown_customer_purchases(spark, tmp_out).select("trans_id", "reason"))) == [
        (4, "unknown_customer"), (5, "null_customer")]
    assert [r.cust_id for r in sj.idle_customers(spark, tmp_out).collect()] == [7]
    assert sorted(rows_of_spark(sj.skewed_join_country_spend(spark, tmp_out))) == [(1, 2, 30.5, 1), (2, 1, 30.0, 1)]
    assert sorted(rows_of_spark(sj.approx_country_buyers(spark, tmp_out))) == [(1, 1), (2, 1)]
    from skewer.plans import customer_reports as cr
    assert sorted(rows_of_spark(cr.customer_spend_totals(spark, tmp_out).select("cust_id", "n_trans", "total"))) == [
        (5, 1, 30.0), (17, 2, 30.5)]
    assert sorted(rows_of_spark(cr.country_customer_totals(spark, tmp_out))) == [
        (1, 1, 10.5, 20.0), (2, 1, 30.0, 30.0)]
    assert rows_of_spark(cr.customers_by_activity(spark, tmp_out).select("cust_id")) == [(5,), (17,)]
    bands = {r.cust_id: r.age_band for r in cr.customer_age_bands(spark, tmp_out).collect()}
    assert len(set(bands.values())) == 3 and "30" in bands[17]


def test_hot_customer_keys_finds_heavy_buyers(spark):
    data_dir = sf_dir("sf0.1")
    got = {r.cust_id: r.est_rows for r in sj.hot_customer_keys(spark, data_dir).collect()}
    con = duck(data_dir)
    truth = dict(con.execute(
        "SELECT cust_id, count(*) FROM purchases WHERE cust_id IS NOT NULL GROUP BY 1").fetchall())
    total = con.execute("SELECT count(*) FROM purchases").fetchall()[0][0]
    for key, n in truth.items():
        if n >= 0.02 * total:
            assert key in got
    for key, est in got.items():
        if truth.get(key, 0) >= 10_000:
            assert abs(est - truth[key]) <= 0.1 * truth[key]
    again = {r.cust_id: r.est_rows for r in sj.hot_customer_keys(spark, data_dir).collect()}
    assert again == got


def test_purchase_sample_repeatable_and_in_bounds(spark):
    data_dir = sf_dir("sf0.01")
    a = sj.purchase_sample(spark, data_dir, seed=7)
    b = skew.sample_rows(read_table(spark, data_dir, "purchases").repartition(3), 0.1, 7,
                         "trans_id")
    assert sorted(rows_of_spark(a), key=repr) == sorted(rows_of_spark(b), key=repr)
    n = read_table(spark, data_dir, "purchases").select("trans_id").distinct().count()
    k = a.select("trans_id").distinct().count()
    assert abs(k - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9)


def test_approx_country_buyers_within_five_percent(spark):
    data_dir = sf_dir("sf0.1")
    got = {r.country_code: r.est_customers
           for r in sj.approx_country_buyers(spark, data_dir).collect()}
    con = duck(data_dir)
    exact = dict(con.execute("""
        SELECT c.country_code, count(DISTINCT c.cust_id) FROM purchases p
        JOIN customers c ON p.cust_id = c.cust_id
        WHERE c.country_code IS NOT NULL GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_split_outputs_hold_every_row(spark, tmp_out):
    data_dir = sf_dir("odd")
    hot, rest = sj.run_split_purchases(spark, data_dir, tmp_out + "/hot", tmp_out + "/rest")
    total = read_table(spark, data_dir, "purchases").count()
    n_hot = spark.read.parquet(tmp_out + "/hot").count()
    n_rest = spark.read.parquet(tmp_out + "/rest").count()
    assert n_hot + n_rest == total
    assert spark.read.parquet(tmp_out + "/hot").where(~F.col("cust_id").isin(
        list(sj.DEFAULT_SPLIT_KEYS))).count() == 0


def test_purchases_load_is_idempotent(spark, tmp_out):
    data_dir = sf_dir("odd")
    target = tmp_out + "/clean"
    first = sj.run_purchases_load(spark, data_dir, target)
    second = sj.run_purchases_load(spark, data_dir, target)
    assert second == 0
    table = spark.read.parquet(target)
    assert table.count() == first == table.select("trans_id").distinct().count()
    check_against_sql(table, data_dir, sj.PURCHASES_LOAD_SQL)


def test_validation_job_writes_clean_and_quarantine(spark, tmp_out):
    data_dir = sf_dir("odd")
    clean = sj.run_purchase_validation(spark, data_dir, tmp_out + "/ok", tmp_out + "/bad")
    bad = spark.read.parquet(tmp_out + "/bad")
    n_ids = read_table(spark, data_dir, "purchases").select("trans_id").distinct().count()
    assert clean.count() + bad.count() == n_ids
    assert bad.where(F.size("reasons") == 0).count() == 0


def test_benchmark_reports_four_ways(spark):
    df = sj.skew_join_benchmark(spark, sf_dir("sf0.001"))
    rows = df.collect()
    assert [r.method for r in rows] == ["shuffle_join", "adaptive_skew_join",
                                        "hot_key_split_join", "broadcast_join"]
    assert all(r.seconds >= 0 for r in rows)


def test_more_purchases_are_validated_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(pur, "ROWS_PER_TASK", 50)
    bought = spark.range(2000).selectExpr(
        "id AS trans_id", "id % 7 AS cust_id", "1.0D AS trans_total", "1 AS num_items", "current_timestamp() AS trans_time")
    customers = spark.range(5).selectExpr("id AS cust_id")
    checked = pur.validate_purchases(bought, customers)
    per_task = [r["count"] for r in checked.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 2000 and max(per_task) < 200
    assert checked.where("valid").count() == sum(i % 7 < 5 for i in range(2000))


def test_join_times_joins_once_for_each_way(spark, monkeypatch):
    joins = []

    def timed(df):
        joins.append("Join" in df._jdf.queryExecution().optimizedPlan().toString())
        return 1.0

    monkeypatch.setattr(sj, "_timed_noop", timed)
    facts = spark.createDataFrame([(i, i % 3) for i in range(9)], "trans_id long, cust_id long")
    dim = spark.createDataFrame([(0, "a"), (1, "b")], "cust_id long, name string")
    assert len(sj.join_times(facts, dim)) == 4
    assert joins.count(True) == 3  # the join with hot keys apart is timed with the search for them
