"""Count tables for the language model's word predictor, sharded to scale with the vocabulary.

A *key* is an event rotated so that the predicted byte comes last, which makes a context's keys
contiguous when sorted. Contexts are hash-partitioned and have at most 256 keys each, so common
prefixes do not skew the shards. Keys are deduplicated and looked up per block of words, and no
task ever holds more than one shard or one block.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from aulastat.llm.arrays import (
    sizes_to_offsets,
    get_byte_buffer,
    chunks,
    sliding_uint64_view,
    mix64,
    parent_row_indices,
    positions_in_row,
    run_starts,
)
from aulastat.llm.context_mixing import MIXER_SCHEMA, ContextMixingModel, MixerTrainer
from aulastat.llm.tasks import map_text_batches, cache_per_worker
from aulastat.sinks import materialize

_COUNTS_SCHEMA = "shard long, keys array<long>, counts array<long>"
_CONTEXTS_PER_ROW = 128
_WORDS_PER_BLOCK = 2048
_KEYS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class WordTables:
    """Materialized `rows` of keys and counts, partitioned into `shards` shards."""

    rows: DataFrame
    shards: int

    def mixers(self, get_trainer: Callable[[], MixerTrainer]) -> DataFrame:
        """Train one mixer per shard on all of that shard's keys and return the mixers' cells."""

        def train_shard(rows: pa.Table) -> pa.Table:
            table = KeyCounts.of(rows)
            events = _keys_to_events(table.keys)
            return get_trainer()(
                events, table.counts, lambda chunk: table.seen(table.keys[chunk])
            )

        return group_by_shard(self.rows, self.shards).applyInArrow(
            train_shard, MIXER_SCHEMA
        )

    def with_ending_bits(
        self, vocabulary: DataFrame, model: ContextMixingModel
    ) -> DataFrame:
        """Return each `word`, its `count` and its suffix cost in `bits`. Supports unseen words."""
        num_shards = self.shards
        get_model = cache_per_worker(model)

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, words in zip(batch["block"], batch["words"]):
                    columns = _Suffixes(words.values, num_shards).by_shard()
                    yield pa.record_batch(
                        {**columns, "block": pa.repeat(block_id, len(columns["shard"]))}
                    )

        def compute_key_costs(rows: pa.Table, requests: pa.Table) -> pa.Table:
            table = KeyCounts.of(rows)
            keys, inverse = np.unique(
                _flatten_to_numpy(requests["keys"]), return_inverse=True
            )
            costs = np.empty(len(keys), np.float32)
            for chunk in chunks(len(keys), _KEYS_PER_BATCH):
                costs[chunk] = get_model().costs(
                    _keys_to_events(keys[chunk]), table.seen(keys[chunk])
                )
            starts = sizes_to_offsets(
                pc.list_value_length(requests["keys"]).to_numpy()
            )[:-1]
            return requests.drop_columns("keys").append_column(
                "costs", _to_list_array(costs[inverse], starts)
            )

        def sum_word_costs(block: pa.Table, key_costs: pa.Table) -> pa.Table:
            words = block["words"][0].values
            counts = block["counts"][0].values
            suffixes = _Suffixes(words, num_shards)
            costs = _flatten_to_numpy(key_costs.sort_by("shard")["costs"])
            bits = np.bincount(suffixes.word, costs[suffixes.number], len(words))
            return pa.table(
                {"word": words, "count": counts, "bits": bits.astype(float)}
            )

        blocks = map_text_batches(
            _sort_vocabulary(vocabulary),
            _split_into_blocks,
            "words array<string>, counts array<long>",
            "count",
        )
        blocks = materialize(
            blocks.withColumn("block", F.monotonically_increasing_id())
        )
        requests = blocks.drop("counts").mapInArrow(
            build_requests, "shard long, keys array<long>, block long"
        )
        key_costs = self.rows.groupBy("shard").cogroup(requests.groupBy("shard"))
        key_costs = key_costs.applyInArrow(
            compute_key_costs, "shard long, block long, costs array<float>"
        )
        blocks_with_costs = blocks.groupBy("block").cogroup(key_costs.groupBy("block"))
        return blocks_with_costs.applyInArrow(
            sum_word_costs, "word string, count long, bits double"
        )


def count_suffixes(vocabulary: DataFrame, shard_keys: int) -> WordTables:
    """Count suffix keys, weighted by word `count`, in shards of up to about `shard_keys` keys."""
    keys_per_word = F.greatest(F.octet_length("word") - 2, F.lit(0))
    [total_keys] = vocabulary.agg(F.zeroifnull(F.sum(keys_per_word))).first()
    num_shards = max(1, ceil(total_keys / shard_keys))

    def count_batch(words: pa.Array, counts: pa.Array) -> dict:
        suffixes = _Suffixes(words, num_shards)
        key_counts = np.bincount(suffixes.number, counts.to_numpy()[suffixes.word])
        return suffixes.by_shard(counts=key_counts.astype(np.int64))

    partial_counts = map_text_batches(
        _sort_vocabulary(vocabulary), count_batch, _COUNTS_SCHEMA, "count"
    ).groupBy("shard")
    return WordTables(
        materialize(partial_counts.applyInArrow(_merge_shard, _COUNTS_SCHEMA)),
        num_shards,
    )


def group_by_shard(rows: DataFrame, num_shards: int) -> GroupedData:
    """Group by `shard`. Shards are small but slow to train on, so Spark must not coalesce them."""
    return rows.repartition(2 * num_shards, "shard").groupBy("shard")


@dataclass(frozen=True)
class KeyCounts:
    """Sorted distinct `keys`, their `counts`, and the counts' exclusive prefix sums (`earlier`)."""

    keys: np.ndarray
    counts: np.ndarray
    earlier: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> "KeyCounts":
        """Sum counts by key across rows with `keys` and `counts` list columns."""
        keys, inverse = np.unique(_flatten_to_numpy(rows["keys"]), return_inverse=True)
        counts = np.bincount(inverse, _flatten_to_numpy(rows["counts"])).astype(
            np.int64
        )
        return cls(keys, counts, sizes_to_offsets(counts))

    def seen(self, query_keys: np.ndarray) -> np.ndarray:
        """Return 0/1 counts per bit position and key, given its context and preceding bits."""
        low = self.earlier[self.keys.searchsorted(query_keys & ~255)]
        high = self.earlier[self.keys.searchsorted(query_keys | 255, "right")]
        bit_counts = np.empty((8, len(query_keys), 2), np.float32)
        for position, shift in enumerate(range(7, -1, -1)):
            middle = self.earlier[
                self.keys.searchsorted((query_keys >> shift | 1) << shift)
            ]
            bit_counts[position, :, 0], bit_counts[position, :, 1] = (
                middle - low,
                high - middle,
            )
            is_one = query_keys >> shift & 1 == 1
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
        return bit_counts


class _Suffixes:
    """Maps each byte of the words' suffixes to its word index (`word`) and key index (`number`)."""

    def __init__(self, words: pa.Array, num_shards: int):
        data, offsets = get_byte_buffer(
            pc.binary_join_element_wise("", words.cast(pa.string()), "", " ")
        )
        sizes = np.maximum(0, np.diff(offsets) - 4)
        self.word = parent_row_indices(sizes)
        starts = offsets[self.word] + positions_in_row(sizes)
        byte_hashes = mix64(
            (positions_in_row(np.diff(offsets)) << 8 | data).view(np.uint64)
        )
        prefix_sums = sizes_to_offsets(byte_hashes.view(np.int64))
        prefix_hashes = mix64(
            (prefix_sums[starts + 4] - prefix_sums[offsets[self.word]]).view(np.uint64)
        )
        events = prefix_hashes >> 40 | sliding_uint64_view(data)[starts] << 24
        keys = (events << 8 | events >> 56).view(np.int64)
        shard_ids = (prefix_hashes & (1 << 40) - 1).view(np.int64) % num_shards

        order = np.lexsort((keys, shard_ids))
        is_new_key = np.ones(len(order), bool)
        is_new_key[1:] = (np.diff(keys[order]) != 0) | (np.diff(shard_ids[order]) != 0)
        self.number = np.empty_like(order)
        self.number[order] = np.cumsum(is_new_key) - 1
        self._keys = keys[order[is_new_key]]
        self._shard = shard_ids[order[is_new_key]]

    def by_shard(self, **value_columns: np.ndarray) -> dict:
        """Return one row per shard, with lists of its distinct `keys` and their values."""
        starts = run_starts(self._shard)
        columns = {"keys": self._keys, **value_columns}
        list_columns = {
            name: _to_list_array(values, starts) for name, values in columns.items()
        }
        return {"shard": self._shard[starts], **list_columns}


def _sort_vocabulary(vocabulary: DataFrame) -> DataFrame:
    """Sort words within partitions so that adjacent words share most of their keys."""
    return vocabulary.select(F.col("word").alias("text"), "count").sortWithinPartitions(
        "text"
    )


def _split_into_blocks(words: pa.Array, counts: pa.Array) -> dict:
    starts = np.arange(0, len(words), _WORDS_PER_BLOCK)
    return {
        "words": _to_list_array(words, starts),
        "counts": _to_list_array(counts, starts),
    }


def _merge_shard(rows: pa.Table) -> pa.Table:
    """Merge a shard's partial counts into small rows, never splitting a context across rows."""
    table = KeyCounts.of(rows)
    starts = run_starts(table.keys >> 8)[::_CONTEXTS_PER_ROW]
    list_columns = {
        "keys": _to_list_array(table.keys, starts),
        "counts": _to_list_array(table.counts, starts),
    }
    return pa.table({"shard": pa.repeat(rows["shard"][0], len(starts)), **list_columns})


def _keys_to_events(keys: np.ndarray) -> np.ndarray:
    return keys.view(np.uint64) >> 8 | keys.view(np.uint64) << 56


def _to_list_array(values: np.ndarray | pa.Array, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )


def _flatten_to_numpy(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy()
