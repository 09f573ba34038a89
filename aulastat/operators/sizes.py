"""Size checks for choosing join strategies and partition counts.

*Catalogues* are the dimension tables: places, users, stages, categories and products. They do not
grow with the number of schools and are normally broadcast, but their size is always checked first.
"""

from math import ceil, prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulastat.session import (
    broadcast_threshold,
    catalogue_limit,
    shuffle_partitions,
    task_rows,
)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and triggers no job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark will broadcast `df` in a join without a hint."""
    return estimated_bytes(df) <= broadcast_threshold(df.sparkSession)


def with_join_hint(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it fits, or a sort-merge hint otherwise.

    Use this when joining to exploded rows. Spark estimates them at their size before the explode,
    and would broadcast them even when they far exceed its threshold.
    """
    return materialized_df.hint(
        "broadcast" if fits_broadcast(materialized_df) else "merge"
    )


def is_catalogue_sized(*catalogues: DataFrame) -> bool:
    """Return whether the Cartesian product of the catalogues is small enough to broadcast."""
    size = prod(estimated_bytes(df) for df in catalogues)
    return size <= catalogue_limit(catalogues[0].sparkSession)


def broadcast_if_small(df: DataFrame, *bounded_by: DataFrame) -> DataFrame:
    """Add a broadcast hint to a catalogue if it fits; otherwise fall back to a shuffle join.

    For a derived table, `bounded_by` lists the catalogues whose Cartesian product bounds its size.
    """
    return F.broadcast(df) if is_catalogue_sized(*(bounded_by or [df])) else df


def repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with `row_count` (an upper bound).

    Spark coalesces partitions by compressed size, but narrow rows grow about 40x once sorted and
    grouped. An explicit partition count prevents coalescing. If the rows fit in a single task,
    `df` is returned unchanged.
    """
    spark = df.sparkSession
    num_tasks = task_count(df, row_count)
    return (
        df.repartition(max(num_tasks, shuffle_partitions(spark)), *keys)
        if num_tasks > 1
        else df
    )


def repartition_and_sort(
    df: DataFrame, row_count: int, order_by: list[Column | str]
) -> DataFrame:
    """Sort globally like `orderBy`, with the same partition count as `repartition_by_row_count`."""
    spark = df.sparkSession
    num_tasks = task_count(df, row_count)
    if num_tasks <= 1:
        return df.orderBy(order_by)
    partitioned = df.repartitionByRange(
        max(num_tasks, shuffle_partitions(spark)), *order_by
    )
    return partitioned.sortWithinPartitions(order_by)


def task_count(df: DataFrame, row_count: int) -> int:
    """Return the minimum number of tasks needed to process `row_count` rows of `df`."""
    return ceil(row_count / task_rows(df.sparkSession))
