"""Skew-aware window functions: lag, lead and running aggregates per key."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulastat.operators.skew import find_hot_keys
from aulastat.session import shuffle_partitions
from aulastat.sinks import materialize

NamedColumns = Mapping[str, Column]

_SLICE_COLUMN = "_slice"
_SLICES_PER_PARTITION = 8
# Capping the split points only makes slices larger; every row is still assigned to a slice.
_MAX_SPLIT_POINTS = 20_000


class Timelines:
    """Standard windows over each non-null key. Only duplicate rows may tie in the sort order."""

    def __init__(self, keys: Sequence[str], order_by: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order_by)

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows using the same shuffle and sort as `annotate`."""
        sort_key = F.struct(*self._order)
        df = self.annotate(df, previous={"_earlier": sort_key})
        return df.where(~sort_key.eqNullSafe(F.col("_earlier"))).drop("_earlier")

    def annotate(
        self,
        df: DataFrame,
        *,
        previous: NamedColumns | None = None,
        following: NamedColumns | None = None,
        running: NamedColumns | None = None,
        greatest: NamedColumns | None = None,
    ) -> DataFrame:
        """Add lag (`previous`), lead (`following`), running sum and running maximum columns."""
        column_specs = previous, following, running, greatest
        return self._annotate(df, *(spec or {} for spec in column_specs))

    def _annotate(self, df: DataFrame, *column_specs: NamedColumns) -> DataFrame:
        return df.withColumns(_window_columns(self._keys, self._order, *column_specs))


class SlicedTimelines(Timelines):
    """Timelines too large for one task, split into consecutive slices at `split_points`.

    Each slice is a separate window partition. Values needed from other slices (adjacent rows and
    running aggregates) are broadcast as one row per slice.
    """

    def __init__(
        self, keys: Sequence[str], order_by: Sequence[str], split_points: DataFrame
    ):
        super().__init__(keys, order_by)
        self._cuts = materialize(
            split_points.select(F.struct(*keys, *order_by).alias("cut")).limit(
                _MAX_SPLIT_POINTS
            )
        )

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate before the shuffle, since duplicates cannot be split across slices."""
        return df.distinct()

    def _annotate(
        self,
        df: DataFrame,
        previous: NamedColumns,
        following: NamedColumns,
        running: NamedColumns,
        greatest: NamedColumns,
    ) -> DataFrame:
        # Wrap values in structs to distinguish a null value from a missing adjacent row.
        previous, following = _wrap_in_structs(previous), _wrap_in_structs(following)
        sliced = materialize(self._with_slice(df))
        slice_keys = [*self._keys, _SLICE_COLUMN]
        within_slice = _window_columns(
            slice_keys, self._order, previous, following, running, greatest
        )
        boundary_values = self._beyond_each_slice(
            sliced, previous, following, running, greatest
        )
        lag_lead_cols = [
            F.coalesce(within_slice[name], name)["value"].alias(name)
            for name in (*previous, *following)
        ]
        running_cols = [
            (within_slice[name] + F.zeroifnull(name)).alias(name) for name in running
        ]
        running_cols += [
            F.greatest(within_slice[name], name).alias(name) for name in greatest
        ]
        joined = sliced.join(F.broadcast(boundary_values), slice_keys)
        return joined.select(*df.columns, *lag_lead_cols, *running_cols)

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add each row's slice index: the count of split points at or before it (binary search)."""
        split_points = self._cuts.agg(F.sort_array(F.collect_list("cut"))).scalar()
        sort_key = F.struct(*self._keys, *self._order)
        slice_index = F.col(_SLICE_COLUMN)
        df = df.withColumn(_SLICE_COLUMN, F.lit(0))
        for bit in reversed(range(self._cuts.count().bit_length())):
            next_index = slice_index + 2**bit
            can_advance = F.get(split_points, next_index - 1) <= sort_key
            df = df.withColumn(
                _SLICE_COLUMN, F.when(can_advance, next_index).otherwise(slice_index)
            )
        return df

    def _beyond_each_slice(
        self,
        sliced: DataFrame,
        previous: NamedColumns,
        following: NamedColumns,
        running: NamedColumns,
        greatest: NamedColumns,
    ) -> DataFrame:
        sort_key = F.struct(*self._order)
        slice_summaries = sliced.groupBy(*self._keys, _SLICE_COLUMN).agg(
            *(
                F.max_by(value, sort_key).alias(name)
                for name, value in previous.items()
            ),
            *(
                F.min_by(value, sort_key).alias(name)
                for name, value in following.items()
            ),
            *(F.sum(value).alias(name) for name, value in running.items()),
            *(F.max(value).alias(name) for name, value in greatest.items()),
        )
        slice_window = Window.partitionBy(*self._keys).orderBy(_SLICE_COLUMN)
        preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        return slice_summaries.select(
            *self._keys,
            _SLICE_COLUMN,
            *(F.lag(name).over(slice_window).alias(name) for name in previous),
            *(F.lead(name).over(slice_window).alias(name) for name in following),
            *(F.sum(name).over(preceding_window).alias(name) for name in running),
            *(F.max(name).over(preceding_window).alias(name) for name in greatest),
        )


def apply_over_timelines(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    transform: Callable[[DataFrame, Timelines], DataFrame],
    sample: DataFrame,
) -> DataFrame:
    """Apply `transform`, which handles each key independently, to regular and hot keys separately.

    `sample` is a materialized table with roughly the same keys and sort values as `df`. Split
    points are sampled from it, so slices stay balanced however a key's rows are spread over time.
    """
    timelines = Timelines(keys, order_by)
    hot_keys = find_hot_keys(sample, F.xxhash64(*keys))
    if hot_keys is None:
        return transform(df, timelines)
    num_slices = min(
        _SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession),
        _MAX_SPLIT_POINTS // 2,
    )
    split_points = sample.where(hot_keys.condition).sample(
        min(1.0, num_slices / hot_keys.rows), seed=1
    )
    hot_df = transform(
        df.where(hot_keys.condition), SlicedTimelines(keys, order_by, split_points)
    )
    return transform(df.where(~hot_keys.condition), timelines).unionByName(hot_df)


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact `median` of a non-null numeric column for groups of any size.

    `df` should be materialized. Spark's built-in median collects a group's values in one task;
    this instead counts each distinct value and uses a cumulative count to find the middle ranks.
    """

    def add_cumulative_count(counts: DataFrame, timelines: Timelines) -> DataFrame:
        return timelines.annotate(counts, running={"reached": F.col("count")})

    ranked = apply_over_timelines(
        df.groupBy(*keys, value_col).count(),
        keys,
        [value_col],
        add_cumulative_count,
        df,
    )
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("size"))
    is_middle = F.col("size").between(
        2 * (F.col("reached") - F.col("count")), 2 * F.col("reached")
    )
    middle_values = ranked.join(materialize(group_sizes), list(keys)).where(is_middle)
    return middle_values.groupBy(*keys).agg(F.avg(value_col).alias("median"))


def _window_columns(
    keys: Sequence[str],
    order_by: Sequence[str],
    previous: NamedColumns,
    following: NamedColumns,
    running: NamedColumns,
    greatest: NamedColumns,
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {
        **{name: F.lag(value).over(window) for name, value in previous.items()},
        **{name: F.lead(value).over(window) for name, value in following.items()},
        **{name: F.sum(value).over(running_window) for name, value in running.items()},
        **{name: F.max(value).over(running_window) for name, value in greatest.items()},
    }


def _wrap_in_structs(columns: NamedColumns) -> NamedColumns:
    return {name: F.struct(value.alias("value")) for name, value in columns.items()}
