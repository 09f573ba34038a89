"""Test tokenization, sequence packing and token files against full-text tokenizer output."""

import io
import random
import zlib
from collections import defaultdict
from itertools import accumulate, product
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aulastat.llm import queries
from aulastat.llm.__main__ import main
from aulastat.llm.bins import best_fit_decreasing, bin_count_lower_bound
from aulastat.llm.frames import CorruptFileError, FrameReader, FrameWriter
from aulastat.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from aulastat.llm.token_files import read_token_files, write_token_files
from aulastat.llm.tokens import Encoder, vocabulary_path
from aulastat.llm.words import WordCache
from aulastat.sinks import Table
from tests.comparing import sorted_rows
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.tables import create_df

TOKENIZER = Tokenizer.from_file(str(vocabulary_path()))
ENCODER = Encoder(vocabulary_path(), end_id=2)
SPACES = " \n\t\x1c\x85\xa0\u1680\u2003\u3000"
FRAGMENTS = [*SPACES, *".,'aé漢1📚", "'s", "the", "  ", "<|endoftext|>"]


def ids_of(text, end_id=2, tokenizer=TOKENIZER):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    ids, offsets = ENCODER(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = vocabulary_path("word_bpe_49k.json")
    text = "Lower  case, and word ends."
    ids, _ = Encoder(path, end_id=2)(pa.array([text]))
    assert ids.tolist() == ids_of(text, tokenizer=Tokenizer.from_file(str(path)))


def test_word_cache_stays_correct_when_capacity_is_exceeded():
    cache = WordCache(lambda words: pa.compute.utf8_reverse(words), capacity=200)
    for seed in range(5):
        words = TextGenerator(seed).words(100)
        assert cache(pa.array(words)).to_pylist() == [word[::-1] for word in words]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=6))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(sizes):
    def fits_capacity(bins):
        return np.bincount(bins, sizes).max() <= 12

    assignments = product(*(range(item + 1) for item in range(len(sizes))))
    optimum = min(len(set(bins)) for bins in assignments if fits_capacity(bins))
    packed = best_fit_decreasing(np.array(sizes), 12)
    assert fits_capacity(packed)
    assert (
        ceil(sum(sizes) / 12)
        <= bin_count_lower_bound(np.array(sizes), 12)
        <= optimum
        <= packed.max() + 1
    )


def test_lower_bound_accounts_for_unusable_capacity():
    assert bin_count_lower_bound(np.array([35] * 30), 100) == 15
    assert bin_count_lower_bound(np.array([60] * 10 + [45] * 10), 100) == 15


def assert_contiguous_packing(packed_df, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted_rows(
        packed_df.select("sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_sample_documents_are_split_correctly_and_packed_near_optimally(
    spark, data_root
):
    expected = []
    for row in read_sample_rows(data_root / "sf0.01"):
        ids = ids_of(row["text"])
        boundaries = sorted({0, *range(len(ids), 0, -1024)})
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            checksum = zlib.crc32(pack_token_ids(ids[start:end]))
            expected.append((row["doc_id"], piece, start, end - start, checksum))
    packed_df = queries.packed_documents(spark, data_root / "sf0.01")
    assert sorted_rows(packed_df.drop("sequence_id", "offset")) == sorted(expected)
    lower_bound = bin_count_lower_bound(np.array([row[3] for row in expected]), 1024)
    assert assert_contiguous_packing(packed_df, 1024) <= 1.003 * lower_bound


def test_exchanges_reduce_sequence_count_for_partitions_above_lower_bound(
    spark, at_either_size
):
    rng = random.Random(1)
    pieces_df = create_df(
        spark, "length long", [(rng.randint(150, 600),) for _ in range(2000)]
    )
    baseline, exchanged = (
        pack_pieces(pieces_df, 1000, part_size=50, exchanges=n) for n in (0, 2)
    )
    assert exchanged.pieces.count() == 2000
    assert assert_contiguous_packing(
        exchanged.pieces, 1000
    ) < assert_contiguous_packing(baseline.pieces, 1000)
    gaps = sorted_rows(
        exchanged.certificates.selectExpr("exchange", "sequences - lower_bound")
    )
    assert {exchange for exchange, _ in gaps} == {0, 1, 2}
    assert min(gap for _, gap in gaps) == 0


def test_edge_case_documents_round_trip_through_packed_sequences(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (9, "a" + " a" * 62),
    ]
    documents_df = add_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows), "ids", "length"
    )
    pieces_df = add_conflicting_columns(
        split_into_pieces(documents_df, ENCODER, 64), "key", "row", "Offset"
    )
    packed_df = pack_pieces(pieces_df, 64).pieces
    assert packed_df.columns == [*pieces_df.columns[:-1], "sequence_id", "offset"]
    assert packed_df.where("doc_id = 9").count() == 1
    assert_contiguous_packing(packed_df, 64)
    sequences = dict(
        sorted_rows(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    actual = defaultdict(bytes)
    expected = defaultdict(bytes)
    for row in packed_df.orderBy("piece").collect():
        actual[row.doc_id] += sequences[row.sequence_id][4 * row.offset :][
            : 4 * row.length
        ]
    for doc_id, text in rows:
        expected[doc_id] += pack_token_ids(ids_of(text))
    assert actual == expected


def test_empty_input_produces_no_sequences_or_token_files(spark, tmp_path):
    assert pack_pieces(
        split_into_pieces(create_documents_df(spark, []), ENCODER, 8), 8
    ).pieces.isEmpty()
    assert write_token_files(
        create_documents_df(spark, []), str(tmp_path), ENCODER
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_sample_documents_round_trip_in_id_order(spark, data_root, tmp_path):
    rows = sorted(
        read_sample_rows(data_root / "sf0.001"), key=lambda row: row["doc_id"]
    )
    encoded = [ids_of(row["text"], end_id=0) for row in rows]
    expected = [
        (row["doc_id"], start, len(ids), zlib.crc32(pack_token_ids(ids)))
        for row, ids, start in zip(
            rows, encoded, accumulate(map(len, encoded), initial=0)
        )
    ]
    main(["stored_tokens", f"--input={data_root}/sf0.001", f"--output={tmp_path}"])
    assert sorted_rows(Table(spark, tmp_path / "stored_tokens").read()) == expected
    assert read_token_files(spark, f"{tmp_path}/token_files", [7]).count() == 1


def test_edge_case_documents_across_files_support_full_scan_and_id_lookup(
    spark, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, "a few words " * 200_000, "the last"]
    rows = [
        (-(2**62), "first"),
        *enumerate(texts[:4]),
        (3, "two"),
        *list(enumerate(texts))[4:],
    ]
    documents_df = add_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, [*rows[::-1], (None, "no id")]),
        "file",
        "start",
    )
    folder = tmp_path / "token files"
    manifest_df = write_token_files(
        documents_df, str(folder), ENCODER, frame_tokens=500, file_tokens=1000
    )
    encoded = [ids_of(text) for _, text in rows]
    expected = [
        (doc_id, start, len(ids), pack_token_ids(ids))
        for (doc_id, _), ids, start in zip(
            rows, encoded, accumulate(map(len, encoded), initial=0)
        )
    ]
    assert manifest_df.count() > 1
    (folder / "00000000-000000-left-by-a-lost-task.zst").write_bytes(b"unfinished")
    assert sorted_rows(read_token_files(spark, str(folder))) == expected
    expected_subset = [row for row in expected if row[0] in (0, 3, 9)]
    assert (
        sorted_rows(read_token_files(spark, str(folder), [9, 0, 3, 77]))
        == expected_subset
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents_df, str(folder), ENCODER)


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_token_file_is_valid_zstandard_and_corruption_is_detected_per_frame(id_bytes):
    ids = np.random.default_rng(0).integers(256**id_bytes, size=1000)
    buffer = io.BytesIO()
    writer = FrameWriter(buffer, id_bytes, frame_tokens=100)
    writer.add(np.array([5, 6]), np.array([250, 750]), ids)
    writer.finish()
    compressed = bytearray(buffer.getvalue())
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .readall()
    )
    assert decompressed == ids.astype(f"<u{id_bytes}").tobytes()

    compressed[50] ^= 1
    reader = FrameReader(io.BytesIO(compressed))
    assert (reader.tokens(*reader.bounds[1:]) == ids[250:]).all()
    with pytest.raises(CorruptFileError, match="frame 0"):
        reader.tokens(*reader.bounds[:2])
    with pytest.raises(CorruptFileError):
        FrameReader(io.BytesIO(compressed[:-3]))
