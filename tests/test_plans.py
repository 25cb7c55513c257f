"""Plan checks: pruning and pushdown reach the scan, counts pre-aggregate
before the shuffle, top-n runs before the shuffle, no Python evaluation in
the JVM-only jobs, and no cached data is left behind."""

from __future__ import annotations


from larder.plans import clustering, exports, words


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_pre_aggregates_before_shuffle(spark, sf001):
    plan = _physical(words.word_count(spark, sf001))
    shuffle = plan.find("Exchange hashpartitioning(word")
    assert shuffle >= 0
    assert plan.find("partial_count", shuffle) > shuffle  # the partial aggregate sits below the shuffle


def test_top_words_is_one_top_n(spark, sf001):
    assert "TakeOrderedAndProject" in _physical(words.top_words(spark, sf001))


def test_top_n_per_group_limits_before_shuffle(spark, sf001):
    plan = _physical(words.top_words_per_doc(spark, sf001))
    assert plan.count("WindowGroupLimit") == 2


def test_scan_pushes_header_filter(spark, sf001):
    plan = _physical(exports.export_file_check(spark, sf001))
    assert "EqualTo(line_no,1)" in plan


def test_export_headers_broadcast_when_small(spark, sf001):
    plan = _physical(exports.delimited_scan(spark, sf001))
    assert "BroadcastExchange" in plan or "BroadcastHashJoin" in plan


def test_no_cache_left_after_clustering(spark, sf001):
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    clustering.clustering_run(spark, sf001).collect()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before


def test_training_tables_keep_their_splits_while_cleaned(spark):
    from larder.operators.partitioning import for_iterations

    many = spark.range(0, 1000, 1, 100).selectExpr("id", "id * 2 AS x")
    evened = for_iterations(many, 1000)
    assert many.rdd.getNumPartitions() == 100
    assert sorted(r.id for r in evened.collect()) == list(range(1000))
    # 16 bytes a row, 2 MB a partition, whatever the session's settings.
    assert for_iterations(many, 1000).persist().rdd.getNumPartitions() == 1
    assert for_iterations(many, 1_000_000).rdd.getNumPartitions() == 8


def test_training_rows_are_cached_in_few_partitions(spark, sf001):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        prepared = clustering.prepare_products(spark.read.parquet(f"{sf001}/product_export.parquet"))
        assert prepared.clean_rows.rdd.getNumPartitions() == 1
        prepared.clean_rows.unpersist()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_small_side_broadcast_only_within_bounds(spark):
    from larder.operators.joins import join_small

    big = spark.range(0, 1000).withColumnRenamed("id", "k")
    small = spark.range(0, 10).withColumnRenamed("id", "k")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # only the explicit hint may broadcast
    try:
        assert "BroadcastExchange" in _plan(join_small(big, small, "k"))
        assert "BroadcastExchange" not in _plan(join_small(big, small, "k", row_limit=5))
        assert "BroadcastExchange" not in _plan(join_small(big, small, "k", byte_limit=10))
        assert join_small(big, small, "k", row_limit=5).count() == 10
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_large_training_tables_get_few_partitions():
    from larder.operators.partitioning import training_partitions

    megabyte = 1024 * 1024
    assert [training_partitions(size * megabyte) for size in (0, 3, 96, 3000, 30_000)] == [1, 2, 48, 48, 469]
