from skewer.operators import joins


def test_broadcast_only_under_the_limit(spark):
    hinted = lambda df: "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()
    assert hinted(joins.checked_broadcast(spark.range(10), 10))
    assert not hinted(joins.checked_broadcast(spark.range(11), 10))


def test_scaled_conf_sizes_partitions():
    from skewer.session import scaled_conf
    small = scaled_conf(10 * 1024 * 1024, 8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = scaled_conf(100 * 1024 ** 4, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 409600


def test_work_folder_lies_where_the_session_says(spark):
    from skewer.session import new_work_dir
    root = spark.sparkContext.getCheckpointDir()
    assert new_work_dir(spark, "x").startswith(root.rstrip("/") + "/x-")
