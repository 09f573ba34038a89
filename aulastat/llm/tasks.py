"""Apply vectorised functions to the `text` column of a DataFrame in size-bounded slices.

Functions receive Arrow string arrays of about `SLICE_BYTES`; a longer text is passed unsplit in its
own slice. Nulls are replaced with empty strings, and invalid UTF-8 bytes with U+FFFD.

If the session has no Arrow batch size limit configured, it is set to the size of a few slices.
"""

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from math import ceil, prod
from typing import TypeVar

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulastat.llm.arrays import get_byte_buffer, chunks
from aulastat.operators.sizes import estimated_bytes

Value = TypeVar("Value")

SLICE_BYTES = 1 << 21

_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 5 << 20
_STRIPE_VALUES = 1 << 15
_STRIPE_SCHEMA = "lane int, stripe int, kind string, packed binary"
# A task flushes its partial sum after this many slices, long before a 32-bit counter can overflow.
_SLICES_PER_SUM = 512
# Larger inputs are pre-aggregated by a salt key (`lane`), so no task merges all the partial sums.
_BYTES_PER_LANE = 1 << 36


def sanitize_text(name: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def prepare_udf_text(name: str = "text") -> Column:
    """Apply `sanitize_text` to a UDF input, and set an Arrow batch size limit if there is none.

    The limit matters because the JVM and Python each hold several copies of every batch.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SIZE_SETTING, None) is None:
        conf.set(_BATCH_SIZE_SETTING, _BATCH_BYTES)
    return sanitize_text(name).alias(name)


def cache_per_worker(value: Value) -> Callable[[], Value]:
    """Return a getter for one copy of `value` per Python worker, so its caches persist across tasks."""
    broadcast = SparkSession.active().sparkContext.broadcast(
        {"pickled": cloudpickle.dumps(value)}
    )

    def get_value() -> Value:
        if "value" not in broadcast.value:
            broadcast.value["value"] = cloudpickle.loads(broadcast.value.pop("pickled"))
        return broadcast.value["value"]

    return get_value


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], kind: str, name: str = "text"
) -> Column:
    """Apply `func` as an Arrow UDF with return type `kind`. Only the text column leaves the JVM."""
    get_func = cache_per_worker(func)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for (texts,) in slices(pa.record_batch([batch], [name]) for batch in batches):
            yield get_func()(texts)

    # Mark as nondeterministic, or Spark inlines the UDF into filters on its result and runs it twice.
    return F.arrow_udf(evaluate, kind).asNondeterministic()(prepare_udf_text(name))


def map_text_batches(
    documents: DataFrame, func: Callable[..., dict], schema: str, *columns: str | Column
) -> DataFrame:
    """Map `func(texts, *columns)` over slices. It must return a dict of column names to arrays."""
    get_func = cache_per_worker(func)

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(get_func()(*arrays)) for arrays in slices(batches))

    return documents.select(prepare_udf_text(), *columns).mapInArrow(evaluate, schema)


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    """Split batches by the size of the texts in their first column, and yield each slice's columns."""
    _release_memory()
    for batch in batches:
        columns = [batch.column(0).cast(pa.string()), *batch.columns[1:]]
        _, offsets = get_byte_buffer(columns[0])
        cum_bytes = offsets + 256 * np.arange(
            len(offsets)
        )  # Per-row overhead, even for empty texts.
        start = 0
        while start < batch.num_rows:
            stop = max(
                start + 1,
                np.searchsorted(cum_bytes, cum_bytes[start] + SLICE_BYTES, "right") - 1,
            )
            yield [column[start:stop] for column in columns]
            start = stop


def sum_over_texts(
    documents: DataFrame,
    accumulate: Callable[[np.ndarray, pa.Array], None],
    shape: tuple[int, ...],
    kind: type = np.float32,
) -> np.ndarray:
    """Return the float32 sum of the arrays that tasks update in place with `accumulate(array, texts)`.

    The partial sums are split into stripes and merged in a shuffle. The driver collects a single
    array of `shape`, regardless of the number of tasks.
    """
    n_lanes = min(1024, ceil((1 + estimated_bytes(documents)) / _BYTES_PER_LANE))

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        text_slices = slices(batches)
        for first_texts, lane in text_slices:
            accumulate(partial_sum := np.zeros(shape, kind), first_texts)
            for texts, _ in islice(text_slices, _SLICES_PER_SUM):
                accumulate(partial_sum, texts)
            for stripe, chunk in enumerate(chunks(partial_sum.size, _STRIPE_VALUES)):
                yield _serialize_stripe(
                    lane[0].as_py(), stripe, partial_sum.reshape(-1)[chunk]
                )

    lane = (F.spark_partition_id() % n_lanes).alias("lane")
    stripes = documents.select(prepare_udf_text(), lane).mapInArrow(
        compute_partial_sums, _STRIPE_SCHEMA
    )
    if n_lanes > 1:
        stripes = stripes.groupBy("stripe", "lane").applyInArrow(
            _sum_stripes, _STRIPE_SCHEMA
        )
    result = np.zeros(prod(shape), np.float32)
    for row in (
        stripes.groupBy("stripe").applyInArrow(_sum_stripes, _STRIPE_SCHEMA).collect()
    ):
        result[row.stripe * _STRIPE_VALUES :][:_STRIPE_VALUES] = _deserialize_stripe(
            row
        )
    return result.reshape(shape)


def _release_memory() -> None:
    """Return freed memory to the OS, so earlier tasks don't add to a reused worker's peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _sum_stripes(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = sum(
        _deserialize_stripe(row).astype(np.float64)
        for batch in batches
        for row in batch.to_pylist()
    )
    yield _serialize_stripe(0, key[0].as_py(), total.astype(np.float32))


def _serialize_stripe(lane: int, stripe: int, values: np.ndarray) -> pa.RecordBatch:
    metadata = {
        "lane": np.int32([lane]),
        "stripe": np.int32([stripe]),
        "kind": [values.dtype.str],
    }
    return pa.record_batch(
        {**metadata, "packed": [zstandard.compress(values.tobytes(), 1)]}
    )


def _deserialize_stripe(row) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(row["packed"]), row["kind"])
