"""Tests that skew-aware operators return the same rows as their standard equivalents."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from aulastat.operators.proximity import count_pairs_within_interval
from aulastat.operators.ranking import top_n_per_group
from aulastat.operators.skew import find_hot_keys, skew_aware_join
from aulastat.operators.timelines import apply_over_timelines, exact_medians
from aulastat.session import overridden
from tests.comparing import sorted_rows
from tests.tables import create_df

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events where key 0 has about half the rows, most with the same time."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice([0, rng.randint(1, 400)]),
            rng.choice([5, 5, rng.randint(0, 9)]),
            row_id,
        )
        + (rng.choice([None, 1, 2, 3]),)
        for row_id in range(3000)
    ]
    return create_df(spark, "key long, time int, id long, value int", rows)


def get_max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(F.col("task")).count().collect()]
    return max(sizes) / sum(sizes)


def test_hot_keys_include_null(spark, events, as_if_large):
    key = F.when(F.col("id") < 2000, F.col("key"))
    hot_keys = find_hot_keys(events, key)
    assert sorted_rows(events.where(hot_keys.condition).select(key).distinct()) == [
        (None,),
        (0,),
    ]
    assert find_hot_keys(events, F.col("id")) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_standard_join(spark, events, as_if_large, how):
    skewed_df = events.withColumn("key", F.when(F.col("id") < 2000, F.col("key")))
    lookup_df = create_df(
        spark, "key long, name string", [(key, f"n{key}") for key in range(0, 400, 2)]
    )
    assert sorted_rows(
        skew_aware_join(skewed_df, lookup_df, "key", how)
    ) == sorted_rows(skewed_df.join(lookup_df, "key", how))


def test_skew_aware_join_keeps_hot_key_spread_across_partitions(
    spark, events, as_if_large
):
    lookup_df = spark.range(401).toDF("key")
    with overridden(spark, NO_COALESCE_CONF):
        joined_df = skew_aware_join(events.repartition(8), lookup_df, "key")
        assert (
            get_max_partition_fraction(
                joined_df.withColumn("task", F.spark_partition_id())
            )
            < 0.2
        )


def test_timelines_match_standard_window_functions(events, at_either_size):
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("time", "id")

    def annotate(df, timelines):
        return timelines.annotate(
            timelines.distinct(df),
            previous={"before": value},
            following={"after": value},
            running={"total": F.zeroifnull(value)},
        )

    annotated_df = apply_over_timelines(
        events.union(events), ["key"], ["time", "id"], annotate, events
    )
    window_exprs = F.lag(value), F.lead(value), F.sum(F.zeroifnull(value))
    assert sorted_rows(annotated_df) == sorted_rows(
        events.select("*", *(expr.over(window) for expr in window_exprs))
    )


def test_timelines_spread_hot_key_despite_tied_times(spark, events, as_if_large):
    def add_running_count(df, timelines):
        return timelines.annotate(df, running={"n": F.lit(1)})

    with overridden(spark, NO_COALESCE_CONF):
        counted_df = apply_over_timelines(
            events, ["key"], ["time", "id"], add_running_count, events
        )
        with_partition_id_df = counted_df.withColumn(
            "task", F.spark_partition_id()
        ).where("n > 0")
        assert get_max_partition_fraction(with_partition_id_df) < 0.3


def test_medians_are_exact(spark, at_either_size):
    rng = random.Random(2)
    groups = [[4], [1, 8], [2, 2, 2, 9], [1, 1, 6, 6], rng.choices(range(900), k=600)]
    rows = [(key, value) for key, group in enumerate(groups) for value in group]
    df = create_df(spark, "key int, x long", rows)
    expected = list(enumerate(map(statistics.median, groups)))
    assert sorted_rows(exact_medians(df, ["key"], "x")) == expected


def test_count_pairs_within_interval_matches_brute_force(spark, at_either_size):
    rng = random.Random(3)
    rows = [
        (
            rng.choice([0, rng.randint(1, 40)]),
            rng.random() < 0.6,
            row_id,
            rng.randint(0, 60),
        )
        for row_id in range(400)
    ]
    pair_times_by_lead = defaultdict(list)
    for lead_id, is_own, _, time in rows:
        for other_lead_id, other_is_own, _, other_time in rows:
            if (
                lead_id == other_lead_id
                and is_own > other_is_own
                and abs(time - other_time) <= 7
            ):
                pair_times_by_lead[lead_id].append(max(time, other_time))
    schema = "lead_id long, is_own boolean, id long, micros long"
    pair_counts_df = count_pairs_within_interval(
        create_df(spark, schema, rows + rows[::3]), 7
    )
    assert sorted_rows(
        pair_counts_df.withColumn("contested_at", F.unix_micros("contested_at"))
    ) == sorted(
        (lead_id, len(times), min(times))
        for lead_id, times in pair_times_by_lead.items()
    )


def test_sharded_top_n_above_window_group_limit_matches_unsharded(spark, events):
    expected = sorted_rows(top_n_per_group(events, ["key"], ["time", "id"], 5))
    with overridden(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}):
        assert (
            sorted_rows(top_n_per_group(events, ["key"], ["time", "id"], 5)) == expected
        )
