"""Build dense grids by cross joining a large table with a catalogue-sized axis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulastat.functions.text import sort_keys, text_order
from aulastat.operators.sizes import (
    is_catalogue_sized,
    repartition_by_row_count,
    repartition_and_sort,
)
from aulastat.session import shuffle_partitions


def cross_join_axis(df: DataFrame, axis: DataFrame) -> DataFrame:
    """Cross join `df` with `axis`.

    The axis is normally collected into one array that each task explodes locally, avoiding a join
    or shuffle. If it is too large for that, it is hashed into buckets and joined on the bucket id.
    """
    if is_catalogue_sized(axis):
        return df.select("*", F.inline(_sorted_entries(axis)))
    num_buckets = shuffle_partitions(df.sparkSession)
    bucketed_axis = axis.withColumn(
        "_page", F.pmod(F.hash(*axis.columns), F.lit(num_buckets))
    )
    replicated = df.withColumn(
        "_page", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
    return replicated.join(bucketed_axis, "_page").drop("_page")


def cross_join_axis_sorted(
    df: DataFrame,
    axis: DataFrame,
    *,
    by: str,
    interleave: Column,
    tiebreak: str,
    collation: str | None = None,
    cells: int = 0,
) -> DataFrame:
    """Cross join `df` with `axis`, sorted in `text_order` by `by`, then the axis's first column.

    Sorting the full grid would shuffle every cell, so a row with a unique `by` value is sorted
    first and then exploded along the sorted axis. `interleave` must be true for rows that share a
    `by` value, as their cells interleave and must be sorted individually. The unique column
    `tiebreak` lets the sort spread a skewed value over many tasks. `cells` is the estimated output
    row count, used to scale the number of partitions so that their size stays bounded.
    """

    def build_sort_order(label: Column) -> list[Column | str]:
        return [
            *text_order(F.col(by), collation),
            *text_order(label, collation),
            tiebreak,
        ]

    if not is_catalogue_sized(axis):
        return repartition_and_sort(
            cross_join_axis(df, axis), cells, build_sort_order(F.col(axis.columns[0]))
        )
    entries = _sorted_entries(axis, collation)
    entry = F.col("_entry")
    df = repartition_by_row_count(df, cells, tiebreak)
    unsorted = df.withColumn("_entry", F.explode_outer(F.when(interleave, entries)))
    return repartition_and_sort(
        unsorted, cells, build_sort_order(entry[axis.columns[0]])
    ).select(
        *df.columns, F.inline(F.when(entry.isNull(), entries).otherwise(F.array(entry)))
    )


def _sorted_entries(axis: DataFrame, collation: str | None = None) -> Column:
    """Collect the axis into one array of structs, sorted by its first column with nulls last."""
    label = F.col(axis.columns[0])
    entry = F.struct(*axis.columns).alias("entry")
    sortable = F.struct(label.isNull(), *sort_keys(label, collation), entry)
    return axis.agg(F.sort_array(F.collect_list(sortable))["entry"]).scalar()
