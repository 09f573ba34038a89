"""Run streaming queries that write to tables with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from aulastat.operators.joins import make_batch_key_filter
from aulastat.session import overridden, shuffle_partitions
from aulastat.sinks import Table, materialize, scratch_scope

# State is never evicted, so store it on disk in RocksDB and use changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_BATCH_BYTES_PER_PARTITION = 128 * 1024 * 1024
# By default, Spark ignores files more than a week older than the newest one it has seen.
_UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings. By default, a job processes all available files and returns.

    With an `interval` such as "1 minute", the job polls for new files until it is stopped.
    `files_per_batch` replaces the default size-based batch limit with a file count.
    """

    interval: str | None = None
    files_per_batch: int | None = None

    def source_options(self, spark: SparkSession) -> dict[str, str]:
        """Return the options for Spark's file source."""
        if self.files_per_batch:
            return {
                "maxFileAge": _UNLIMITED_FILE_AGE,
                "maxFilesPerTrigger": str(self.files_per_batch),
            }
        max_bytes = _BATCH_BYTES_PER_PARTITION * shuffle_partitions(spark)
        return {"maxFileAge": _UNLIMITED_FILE_AGE, "maxBytesPerTrigger": str(max_bytes)}

    def trigger(self) -> dict[str, str | bool]:
        """Return the keyword arguments for `DataStreamWriter.trigger`."""
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


@dataclass(frozen=True)
class MicroBatch:
    """The materialized `rows` of a micro-batch and the table `version` used for its writes.

    A batch reads the table snapshots preceding its version and commits under that version. When
    replayed after a restart, it therefore sees the same input and skips its committed writes.
    """

    rows: DataFrame
    version: int

    def earlier(self, table: Table, among: DataFrame | None = None) -> DataFrame | None:
        """Read a clustered table's prior rows for the keys in this batch or `among`; None if new."""
        if not table.exists(before=self.version):
            return None
        keys = self.rows if among is None else among
        return table.read(
            before=self.version, only=make_batch_key_filter(keys, table.cluster_by)
        )

    def first_deliveries(self, seen_ids: Table) -> DataFrame:
        """Deduplicate an already distinct batch against `seen_ids` and record its new IDs there.

        IDs increase over time, so the lookup skips all but the newest files of that table.
        """
        df, key = self.rows, seen_ids.cluster_by
        if (existing := self.earlier(seen_ids)) is not None:
            df = materialize(df.join(existing, key, "left_anti"))
        seen_ids.append(df.select(key), self.version)
        return df

    def new_totals(
        self,
        table: Table,
        df: DataFrame,
        keys: Sequence[str],
        **aggs: Callable[[str], Column],
    ) -> DataFrame:
        """Return a small table's totals merged with `df`; `aggs` maps columns to aggregates."""
        df = df.select(*keys, *aggs)
        if table.exists(before=self.version):
            df = df.unionByName(table.read(before=self.version))
        agg_exprs = [aggregate(name).alias(name) for name, aggregate in aggs.items()]
        return df.groupBy(*keys).agg(*agg_exprs)


def run_stream(
    df: DataFrame,
    folder: str,
    pace: Pace,
    process_batch: Callable[[MicroBatch], None],
    condense: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Call `process_batch` on each micro-batch of new or updated rows, checkpointing in `folder`.

    Each batch is first reduced by `condense`, if given, and materialized. `process_batch` can then
    reread it, and Spark knows whether it is small enough to broadcast in joins with large tables.
    """
    spark = df.sparkSession

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            materialized = materialize(
                condense(batch_df) if condense else batch_df, session=spark
            )
            # Version 0 is reserved for a table's initial state, before the first batch.
            process_batch(MicroBatch(materialized, batch_id + 1))

    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(run_batch)
        .trigger(**pace.trigger())
    )
    with overridden(spark, STATE_SETTINGS):
        query = writer.start(checkpointLocation=f"{folder}/_checkpoint")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def build_static_lookup(
    df: DataFrame, key: str, path: str, label: str | None, exact: bool = True
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters `df` to a batch's `key` values, scaling with batch size.

    The rows are stored clustered by `key` and rewritten when `label`, their input fingerprint,
    changes. If `exact` is False, a large batch also gets rows with keys close to its own.
    """
    lookup_df = Table(df.sparkSession, path, cluster_by=key).refresh(label, lambda: df)
    return lambda batch_df: make_batch_key_filter(batch_df, key, exact)(lookup_df)


def read_or_empty(table: Table, schema: str) -> DataFrame:
    """Read a stream's table, or return an empty DataFrame if no batch has created it yet."""
    return table.read() if table.exists() else table.spark.createDataFrame([], schema)
