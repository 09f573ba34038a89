"""Global ranking and top-N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulastat.operators.sizes import is_catalogue_sized

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_SHARDS = 256


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, numbered from 1 in `position`.

    `order_by` must be a total order. No single task processes all of a very large group: up to its
    window group limit threshold, Spark applies the limit in every task before the shuffle; above
    it, each group is hashed into shards and the limit is applied to each shard first.
    """
    if limit > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        shard = F.pmod(F.hash(*df.columns), F.lit(_SHARDS))
        df = _top_n_by_row_number(df, [*keys, shard], order_by, limit).drop("position")
    return _top_n_by_row_number(df, keys, order_by, limit)


def _top_n_by_row_number(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= limit)


def rank_by_score(
    df: DataFrame, score: Column, rank_col: str, catalogue: DataFrame
) -> DataFrame:
    """Add `rank_col`: 1 plus the number of rows with a higher `score`, which must not be null.

    `df` has one row per entry of `catalogue`. If that is too large for one task, only the
    distinct scores are ranked in a single partition.
    """
    if is_catalogue_sized(catalogue):
        return df.withColumn(rank_col, F.rank().over(Window.orderBy(score.desc())))
    scored = df.withColumn("_score", score)
    cumulative_count = F.sum("count").over(Window.orderBy(F.desc("_score")))
    rank = (1 + cumulative_count - F.col("count")).cast("int").alias(rank_col)
    ranks = scored.groupBy("_score").count().select("_score", rank)
    return scored.join(ranks, "_score").drop("_score")
