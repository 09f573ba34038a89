"""Hot key detection and skew-aware joins."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulastat.operators.sizes import (
    estimated_bytes,
    fits_broadcast,
    repartition_by_row_count,
)
from aulastat.session import hot_key_rows, shuffle_partitions, task_rows

log = logging.getLogger(__name__)

# Only the most frequent keys get skew handling. Any other key holds under 0.1% of the rows
# and takes the regular path, which gives the same result.
MAX_HOT_KEYS = 1_000
_SAMPLED_ROWS_PER_HOT_KEY = 40
_TYPICAL_ROW_BYTES = 32


@dataclass(frozen=True)
class HotKeys:
    """A non-null predicate matching hot keys (`condition`) and their estimated row count (`rows`)."""

    condition: Column
    rows: int


def find_hot_keys(df: DataFrame, key: Column) -> HotKeys | None:
    """Find values of `key`, including null, that each fill over a quarter of a shuffle partition.

    Detection uses a sample. Hot keys only affect how work is distributed, so sampling error never
    changes a result. Tables small enough for a single task are skipped.
    """
    spark = df.sparkSession
    min_rows = hot_key_rows(spark)
    if estimated_bytes(df) <= min_rows * _TYPICAL_ROW_BYTES:
        return None
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    counts = (
        df.select(key.alias("key"))
        .sample(fraction, seed=1)
        .rollup("key")
        .agg(
            (F.count("*") / fraction).alias("rows"), F.grouping("key").alias("is_total")
        )
        .orderBy(F.desc("is_total"), F.desc("rows"))
        .take(1 + MAX_HOT_KEYS)
    )
    if not counts:
        return None
    total, *top_keys = counts
    min_rows = max(min_rows, total.rows / (4 * shuffle_partitions(spark)))
    hot_counts = {row.key: row.rows for row in top_keys if row.rows >= min_rows}
    if not hot_counts:
        return None
    log.info(
        "%d hot keys hold about %d of %d rows",
        len(hot_counts),
        sum(hot_counts.values()),
        total.rows,
    )
    is_hot = key.isin([value for value in hot_counts if value is not None])
    return HotKeys(
        F.when(key.isNull(), None in hot_counts).otherwise(is_hot),
        int(sum(hot_counts.values())),
    )


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    sample: DataFrame | None = None,
    then: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Join `df` to `lookup_df`, which has at most one row per `key`; both may be large.

    Unless Spark auto-broadcasts `lookup_df`, regular keys use a shuffle join. Hot keys avoid the
    shuffle: their lookup rows, at most `MAX_HOT_KEYS`, are broadcast instead.
    If `df` is streaming or expensive to compute, pass a materialized table with the same key
    distribution as `sample`. `how` is any join type that keeps or drops each row of `df`
    independently.

    `then` is a post-join transform that processes each key independently. It runs before the hot
    and regular rows are unioned, while the regular rows are still partitioned by key. Because it
    may hold a whole partition in memory, passing it scales the partition count with the row count.
    """
    sample = df if sample is None else sample
    buffered_rows = sample.count() if then else 0
    then = then or (lambda joined: joined)
    if how in ("inner", "left_semi"):
        sample = sample.where(F.col(key).isNotNull())
    can_skip_shuffle = fits_broadcast(lookup_df) and buffered_rows <= task_rows(
        df.sparkSession
    )
    hot_keys = None if can_skip_shuffle else find_hot_keys(sample, F.col(key))
    if hot_keys is None:
        return then(
            repartition_by_row_count(df, buffered_rows, key).join(lookup_df, key, how)
        )
    regular_df = repartition_by_row_count(
        df.where(~hot_keys.condition), buffered_rows, key
    ).join(lookup_df, key, how)
    hot_df = df.where(hot_keys.condition).join(
        F.broadcast(lookup_df.where(hot_keys.condition)), key, how
    )
    return then(regular_df).unionByName(then(hot_df))


def with_group_totals(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Join the aggregates of each non-null `key` back onto its rows. Reads `df` more than once.

    Unlike a window function, this never moves a whole group into a single partition.
    """
    return skew_aware_join(df, df.groupBy(key).agg(*aggregates), key)
