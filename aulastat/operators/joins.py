"""Join helpers shared by several jobs."""

from collections.abc import Callable
from functools import reduce
from heapq import nlargest
from itertools import chain, pairwise
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulastat.operators.sizes import fits_broadcast
from aulastat.operators.skew import skew_aware_join

# Limits on the ranges that cover a batch's keys, and on the key buckets used to derive them.
MAX_RANGES = 48
_MAX_CELLS = 10_000


def join_null_safe(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Inner join on `keys` using null-safe equality, so null keys match each other."""
    aliases = {key: f"_{key}" for key in keys}
    condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition).drop(
        *aliases.values()
    )


def make_batch_key_filter(
    batch: DataFrame, key: str, exact: bool = True
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter for large-table rows whose integer `key` is in a smaller materialized `batch`.

    If the table is sorted by that key, the scan skips data outside a few key ranges. As long as
    Spark can broadcast the batch, the large table is not shuffled. Otherwise, if `exact` is false,
    all rows in the ranges are kept, which saves a shuffle when a join on the key follows anyway.
    """
    in_key_ranges = _key_range_predicate(batch, key)
    keys = batch.select(key).distinct()
    if not exact and not fits_broadcast(keys):
        return lambda df: df.where(in_key_ranges)
    return lambda df: skew_aware_join(df.where(in_key_ranges), keys, key, "left_semi")


def _key_range_predicate(batch: DataFrame, key: str) -> Column:
    """Build a pushdown predicate that covers the batch's keys but excludes the widest gaps."""
    # Skip shift 0 for a large batch: it would shuffle every key only to exceed the bucket limit.
    for shift in (0, 10, 20, 35, 52) if fits_broadcast(batch) else (10, 20, 35, 52):
        buckets = (
            batch.select(F.shiftright(key, shift))
            .dropna()
            .distinct()
            .take(_MAX_CELLS + 1)
        )
        if len(buckets) <= _MAX_CELLS:
            break
    buckets = sorted(bucket for (bucket,) in buckets)
    gaps = [(low, high) for low, high in pairwise(buckets) if high - low > 1]
    gaps = sorted(nlargest(MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0]))
    bounds = [*buckets[:1], *chain(*gaps), *buckets[-1:]]
    ranges = [
        f"{key} >= {low << shift} AND {key} <= {(high + 1 << shift) - 1}"
        for low, high in zip(bounds[::2], bounds[1::2])
    ]
    return F.expr(" OR ".join(ranges) or "FALSE")
