"""Test correctness and partition balance of joins and running aggregates under data skew."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from releasewake.operators.joins import (
    BLOOM_FILTER_MIB_SETTING,
    fits_broadcast,
    lookup,
    repeated_lookup,
    bloom_prefilter,
)
from releasewake.operators.ordering import (
    as_of_join,
    magnitude_band,
    max_before,
    sum_before,
)
from releasewake.streaming.discussions import join_early_replies
from tests.comparing import assert_rows_equal
from tests.configuring import settings

FIXED_PARTITIONS_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which a third of the keys are 0 and another third are null."""
    key_expr = "case id % 3 when 0 then 0 when 1 then id end as key"
    return spark.range(6_000, numPartitions=24).selectExpr(key_expr)


@pytest.fixture
def dimension(spark):
    return spark.range(3_000).selectExpr("id div 2 as key", "id as value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(facts, dimension, as_at_scale, how):
    assert_rows_equal(
        lookup(facts, dimension, "key", how),
        facts.join(dimension, "key", how).collect(),
    )


def test_duplicates_and_null_keys_spread_across_partitions(
    spark, facts, dimension, as_at_scale
):
    with settings(spark, FIXED_PARTITIONS_CONF):
        assert get_max_partition_fraction(facts.join(dimension, "key", "left")) > 0.4
        assert get_max_partition_fraction(lookup(facts, dimension, "key", "left")) < 0.1
        with repeated_lookup(facts, "key") as join:
            assert get_max_partition_fraction(join(dimension)) < 0.25
            assert_rows_equal(join(dimension), facts.join(dimension, "key").collect())


def test_hot_key_in_single_input_partition_is_salted(spark, dimension, as_at_scale):
    key_expr = "int(if(id < 2000, 0, id)) key"
    clustered_df = spark.range(6_000, numPartitions=3).selectExpr(key_expr, "id")
    with settings(spark, FIXED_PARTITIONS_CONF):
        joined_df = lookup(clustered_df, dimension, "key", "left")
        assert get_max_partition_fraction(joined_df) < 0.08
        assert_rows_equal(
            joined_df, clustered_df.join(dimension, "key", "left").collect()
        )


def test_early_reply_join_spreads_large_thread_across_partitions(spark, as_at_scale):
    posts_df = spark.range(6_000).selectExpr("string(id) post_id", "7200 post_time")
    replies_df = spark.range(6_000, numPartitions=3).selectExpr(
        "string(if(id < 2000, 0, id)) post_id", "string(id) comment_id", "7201 time"
    )
    with settings(spark, FIXED_PARTITIONS_CONF):
        assert join_early_replies(posts_df, replies_df).distinct().count() == 6_000
        assert (
            get_max_partition_fraction(join_early_replies(posts_df, replies_df)) < 0.06
        )


def test_bloom_prefilter_semi_keeps_matches_and_anti_is_complement(
    facts, dimension, as_at_scale
):
    passed_df, rejected_df = (
        bloom_prefilter(facts, dimension, "key", how)
        for how in ("left_semi", "left_anti")
    )
    assert_rows_equal(passed_df, facts.join(dimension, "key", "left_semi").collect())
    assert_rows_equal(passed_df.union(rejected_df), facts.collect())


def test_larger_bloom_filter_has_fewer_false_positives(spark, as_at_scale):
    keys_df = spark.range(1_800_000)
    facts_df = spark.range(-50_000, 50_000)

    def get_false_positive_rate(size_mib):
        with settings(spark, {BLOOM_FILTER_MIB_SETTING: size_mib}):
            counts = dict(
                bloom_prefilter(facts_df, keys_df, "id")
                .groupBy(F.col("id") >= 0)
                .count()
                .collect()
            )
        assert counts[True] == 50_000
        return counts[False] / 50_000

    assert get_false_positive_rate("3") < 0.015 and get_false_positive_rate("1") > 0.1
    with pytest.raises(ValueError, match="from 1 to"):
        get_false_positive_rate("0")


def test_repeated_lookup_recomputes_after_cache_is_cleared(
    spark, facts, dimension, as_at_scale
):
    with repeated_lookup(facts, "key") as join:
        expected = join(dimension).collect()
        spark.catalog.clearCache()
        assert_rows_equal(join(dimension), expected)


@pytest.mark.parametrize(
    ("limit", "fits"), [("-1", False), ("7k", False), ("8KB", True)]
)
def test_fits_broadcast_respects_session_threshold(spark, limit, fits):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert fits_broadcast(spark.range(1_000)) is fits


def test_lookup_rejects_full_outer_join(facts, dimension):
    with pytest.raises(ValueError, match="full"):
        lookup(facts, dimension, "key", "full")


def test_bucketed_running_aggregates_match_plain_windows(spark):
    df = spark.range(-900, 900).selectExpr(
        "nullif(id % 3, 0) key", "id * 7 x", "hash(id) % 9 n"
    )
    window = (
        Window.partitionBy("key")
        .orderBy("x")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket = magnitude_band(F.col("x"))
    assert_rows_equal(
        sum_before(df, ["key"], ["x"], F.col("n"), "total", bucket),
        df.select("*", F.zeroifnull(F.sum("n").over(window))).collect(),
    )
    assert_rows_equal(
        max_before(df, ["key"], ["x"], F.col("n"), "most", bucket),
        df.select("*", F.max("n").over(window)).collect(),
    )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_finds_nearest_event_across_empty_buckets(spark, forward):
    rng = random.Random(0)
    times = [rng.randrange(60) * 1_296_000 + rng.randrange(2) for _ in range(400)]
    probes = [(rng.choice("abc"), time) for time in times]
    events = sorted({(rng.choice("ab"), time) for time in times[:40]})

    def find_nearest(key, time):
        candidates = [
            ts
            for event_key, ts in events
            if event_key == key and (ts >= time) == forward
        ]
        return (min if forward else max)(candidates, default=None)

    dfs = (
        spark.createDataFrame(rows, "key string, time long")
        for rows in (probes, events)
    )
    assert_rows_equal(
        as_of_join(*dfs, "key", forward),
        [(*probe, find_nearest(*probe)) for probe in probes],
    )
