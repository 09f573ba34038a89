"""Filter by season and compare the current season with the previous one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_seasons(season: Column, back: int = 0) -> Column:
    """Return whether a row belongs to `season` or one of the `back` seasons before it."""
    return F.col("season").between(season - back, season)


def pair_seasons(df: DataFrame, season: Column, *extra_aggs: Column) -> DataFrame:
    """Return each partner's `status_current` in `season` and `status_prev` in the season before.

    `df` may have any number of rows per `partner_id` and `season`; the best (lowest) `status` is
    used, or null if there are none. `extra_aggs` are additional aggregates per partner. A single
    aggregation replaces a full outer join between the seasons and scans the input once.
    """
    return df.groupBy("partner_id").agg(
        F.min(F.when(F.col("season") == season, F.col("status"))).alias(
            "status_current"
        ),
        F.min(F.when(F.col("season") == season - 1, F.col("status"))).alias(
            "status_prev"
        ),
        *extra_aggs,
    )
