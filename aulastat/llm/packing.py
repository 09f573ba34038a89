"""Bin packing of documents into fixed-length training sequences, with optimality certificates."""

from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulastat.llm.arrays import (
    sizes_to_offsets,
    from_bytes,
    parent_row_indices,
    positions_in_row,
)
from aulastat.llm.bins import best_fit_decreasing, bin_count_lower_bound
from aulastat.llm.tasks import map_text_batches
from aulastat.llm.tokens import ID_TYPE, Encoder
from aulastat.sinks import materialize

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = (
    "key long, length long, sequence_id long, part long,"
    " offset long, filled long, sequences long, lower_bound long"
)


@dataclass(frozen=True)
class PackingResult:
    """The packed `pieces` with their `sequence_id` and `offset`, plus optimality `certificates`.

    Each certificate covers one partition (`part`) after one round (`exchange`, where 0 is the
    initial packing). It records the number of `sequences` used and the `lower_bound` for the
    partition's pieces. If the two are equal, that partition is packed optimally.
    """

    pieces: DataFrame
    certificates: DataFrame


def split_into_pieces(
    documents: DataFrame, encoder: Encoder, capacity: int
) -> DataFrame:
    """Tokenize documents into rows of `doc_id`, `piece`, `start`, `length` and binary `ids`.

    Only documents longer than `capacity` tokens are split, and only the first piece can be shorter
    than `capacity`. A null or empty text gives one piece containing the end token id. Every row is
    processed, even if its id is null or duplicated. Columns other than `doc_id` and `text` are
    ignored.
    """

    def split_batch(texts: pa.Array, doc_ids: pa.Array) -> dict:
        token_ids, doc_offsets = encoder(texts)
        num_splits, remainder = np.divmod(np.diff(doc_offsets) - 1, capacity)
        row_indices = parent_row_indices(num_splits + 1)
        piece_indices = positions_in_row(num_splits + 1)
        piece_offsets = sizes_to_offsets(
            np.where(piece_indices == 0, remainder[row_indices] + 1, capacity)
        )
        return {
            "doc_id": doc_ids.take(row_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_offsets[:-1] - doc_offsets[row_indices],
            "length": np.diff(piece_offsets),
            "ids": from_bytes(token_ids, piece_offsets * ID_TYPE.itemsize, pa.binary()),
        }

    return map_text_batches(
        documents, split_batch, _PIECES_SCHEMA, F.col("doc_id").cast("long")
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, part_size: int = 100_000, exchanges: int = 3
) -> PackingResult:
    """Pack rows by `length` into sequences of `capacity`, heuristically minimizing their number.

    Pieces shorter than `capacity` are hash-partitioned into groups of about `part_size` rows. Each
    partition is packed with best-fit decreasing and checked against its lower bound. Partitions
    that exceed the bound keep their full sequences, and the rest are repartitioned and repacked, up
    to `exchanges` times. A new packing is accepted only if it is no worse. Packing operates on keys
    and lengths only.

    Every row, including duplicates, is placed exactly once and keeps its columns. Existing
    `sequence_id` or `offset` columns are overwritten. A row whose length is null or outside 1 to
    `capacity` gets its own sequence. Empty input gives no sequences.
    """
    keyed = materialize(
        pieces.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("key")
        )
    )
    is_short = F.coalesce(F.col("row.length").between(1, capacity - 1), F.lit(False))
    needs_repack = (F.col("sequences") > F.col("lower_bound")) & (
        F.col("filled") < capacity
    )
    singleton_id = F.col("key").alias("sequence_id")

    pending = keyed.where(is_short).select(
        "key", F.col("row.length").cast("long"), singleton_id
    )
    pending = pending.toDF("key", "length", "sequence_id")
    passes = [
        _pack_partitions(pending, ceil(pending.count() / part_size), capacity, seed=0)
    ]
    for exchange in range(1, exchanges + 1):
        pending = passes[-1].where(needs_repack)
        num_pieces, num_partitions = pending.agg(
            F.count("*"), F.count_distinct("part")
        ).first()
        if num_partitions < 2:
            break
        passes.append(
            _pack_partitions(
                pending, ceil(num_pieces / part_size), capacity, seed=exchange
            )
        )

    placements = reduce(
        DataFrame.union, [*(df.where(~needs_repack) for df in passes[:-1]), passes[-1]]
    )
    placements = placements.select("key", "sequence_id", "offset")
    singletons = keyed.where(~is_short).select(
        "*", singleton_id, F.lit(0).cast("long").alias("offset")
    )
    packed = keyed.where(is_short).join(placements, "key").unionByName(singletons)
    passthrough_cols = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    columns = [F.col("row").getField(name).alias(name) for name in passthrough_cols]
    return PackingResult(
        packed.select(*columns, "sequence_id", "offset"), _build_certificates(passes)
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its binary `ids` and its pieces' `doc_ids` and `offsets`."""
    members = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "members"
    )

    def concat_binary(chunks: Column) -> Column:
        return F.aggregate(chunks, F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))

    return (
        packed_pieces.groupBy("sequence_id")
        .agg(members)
        .select(
            "sequence_id",
            concat_binary(F.col("members.ids")).alias("ids"),
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.offset").alias("offsets"),
        )
    )


def _pack_partitions(
    pieces: DataFrame, num_partitions: int, capacity: int, seed: int
) -> DataFrame:
    """Hash-partition pieces by `sequence_id` and pack each partition.

    Sequences stay intact so that each partition can compare its new packing with the previous one.
    """
    partition_id = F.pmod(
        F.xxhash64("sequence_id", F.lit(seed)), F.lit(max(1, num_partitions))
    )
    grouped = pieces.select(
        "key", "length", "sequence_id", partition_id.alias("part")
    ).groupBy("part")
    return materialize(
        grouped.applyInPandas(
            lambda pdf: _pack_partition(pdf, capacity), _PLACEMENT_SCHEMA
        )
    )


def _pack_partition(pdf: pd.DataFrame, capacity: int) -> pd.DataFrame:
    pdf = pdf.sort_values(["length", "key"], ascending=[False, True], ignore_index=True)
    lengths = pdf["length"].to_numpy()
    bin_indices = best_fit_decreasing(lengths, capacity)
    if bin_indices.max() < pdf["sequence_id"].nunique():
        pdf["sequence_id"] = pdf.groupby(bin_indices)["key"].transform("first")
    by_sequence = pdf.groupby("sequence_id")["length"]
    return pdf.assign(
        offset=by_sequence.cumsum() - lengths,
        filled=by_sequence.transform("sum"),
        sequences=by_sequence.ngroups,
        lower_bound=bin_count_lower_bound(lengths, capacity),
    )


def _build_certificates(passes: list[DataFrame]) -> DataFrame:
    numbered_passes = (
        df.withColumn("exchange", F.lit(i)) for i, df in enumerate(passes)
    )
    placements = reduce(DataFrame.union, numbered_passes)
    return placements.select("exchange", "part", "sequences", "lower_bound").distinct()
