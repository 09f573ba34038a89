"""Test unigram metrics against a Python reference, and context-mixing probabilities and scores."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from aulastat.llm import context_mixing, queries, tasks, word_tables
from aulastat.llm.lm_scoring import fit_language_model, score_texts
from aulastat.llm.word_tables import KeyCounts
from tests.comparing import sorted_rows
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    read_sample_rows,
    tokenize_on_whitespace,
    add_conflicting_columns,
)
from tests.tables import create_df

METRIC_COLUMNS = ["n_tokens", "n_known", "train_tokens", "base_score"]


def reference_metrics(texts, train_texts):
    counts = Counter(
        token for text in train_texts for token in [*tokenize_on_whitespace(text), None]
    )
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    for text in texts:
        token_counts = [
            counts[token] for token in [*tokenize_on_whitespace(text), None]
        ]
        score = math.fsum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        yield len(token_counts), sum(map(bool, token_counts)), total, pytest.approx(
            score, rel=1e-9, abs=1e-9
        )


@pytest.fixture(scope="module")
def model(spark):
    text_gen = TextGenerator(1)
    texts = [*(text_gen.text(200) for _ in range(300)), *EDGE_CASE_TEXTS]
    return fit_language_model(create_documents_df(spark, texts))


def test_sample_document_scores_match_reference(spark, data_root):
    rows = sorted(read_sample_rows(data_root / "sf0.01"), key=lambda row: row["doc_id"])
    held_out = [zlib.crc32(str(row["doc_id"]).encode()) % 10 == 0 for row in rows]
    train_texts = [
        row["text"] for row, is_held_out in zip(rows, held_out) if not is_held_out
    ]
    scores_df = queries.language_model_scores(spark, data_root / "sf0.01")
    expected = zip(
        rows, held_out, reference_metrics([row["text"] for row in rows], train_texts)
    )
    actual = sorted_rows(scores_df.select("doc_id", "held_out", *METRIC_COLUMNS))
    assert actual == [
        (row["doc_id"], is_held_out, *metrics) for row, is_held_out, metrics in expected
    ]
    assert (
        scores_df.where("held_out").selectExpr("median(bits_per_byte)").first()[0] < 2.4
    )


@pytest.mark.parametrize("training", [[], [*EDGE_CASE_TEXTS[3:], "one one É"]])
def test_rare_word_counts_are_looked_up_by_join(spark, as_if_large, model, training):
    rows = [(None, "one more"), (None, "one more"), *enumerate(EDGE_CASE_TEXTS)]
    docs_df = add_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows), "key", "tally", "n_known"
    )
    scores_df = score_texts(
        docs_df,
        create_documents_df(spark, training, "word", "count"),
        model,
        common_words=1,
    )
    assert set(scores_df.columns) == {
        "doc_id",
        "key",
        "tally",
        *METRIC_COLUMNS,
        "score",
        "bits_per_byte",
    }
    actual = [
        row[1:] for row in sorted_rows(scores_df.select("doc_id", *METRIC_COLUMNS))
    ]
    assert actual == list(reference_metrics([text for _, text in rows], training))


@pytest.mark.parametrize("context", ["\t\t\t ", "ada ", "a ba", " wor"])
def test_next_byte_probabilities_sum_to_one(model, context):
    next_bytes = np.arange(256)
    events = (
        int.from_bytes(context.encode(), "little") << 24
        | next_bytes.astype(np.uint64) << 56
    )
    key_counts = KeyCounts.of(
        pa.table({"keys": [list(b"dkd")], "counts": [[3, 1, 50]]})
    )
    bit_counts = None if " " in context[1:] else key_counts.seen(next_bytes)
    assert np.exp2(-model.mixing.costs(events, bit_counts)).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_sharded_scores_match_bytewise_reference(spark, monkeypatch):
    monkeypatch.setattr(word_tables, "_WORDS_PER_BLOCK", 50)
    text_gen = TextGenerator(4)
    shared_prefix_urls = " ".join(f"https://example.org/{i}" for i in range(300))
    train_texts = [shared_prefix_urls, *(text_gen.text(60) for _ in range(30))]
    texts = [
        train_texts[1],
        text_gen.text(40),
        "https://example.org/17 https://other",
        *EDGE_CASE_TEXTS[:6],
    ]
    model = fit_language_model(create_documents_df(spark, train_texts), shard_keys=500)
    assert model.words.shards > 10

    def to_bit_string(data):
        return "".join(f"{byte:08b}" for byte in data)

    words = [
        to_bit_string(f"{word} ".encode())
        for text in train_texts
        for word in tokenize_on_whitespace(text)
    ]
    prefix_counts = Counter(
        word[: size + 1] for word in words for size in range(len(word))
    )
    [num_stored_keys] = model.words.rows.selectExpr("sum(size(keys))").first()
    assert num_stored_keys == sum(
        len(prefix) > 24 and len(prefix) % 8 == 0 for prefix in prefix_counts
    )

    def compute_byte_cost(data, pos):
        event = np.uint64([int.from_bytes(data[pos - 4 : pos + 1], "little") << 24])
        word = to_bit_string(data[data.rindex(b" ", 0, pos) + 1 : pos + 1])
        bit_counts = [
            [[prefix_counts[word[:bit_pos] + bit] for bit in "01"]]
            for bit_pos in range(-8, 0)
        ]
        return model.mixing.costs(
            event, np.float32(bit_counts) if len(word) > 24 else None
        ).item()

    def compute_score(text):
        data = " ".join(["\t\t\t", *tokenize_on_whitespace(text), "\n"]).encode()
        return -math.log10(2) * sum(
            compute_byte_cost(data, pos) for pos in range(4, len(data))
        )

    scores_df = score_texts(
        create_documents_df(spark, texts),
        create_documents_df(spark, train_texts),
        model,
        40,
    )
    actual = [score for _, score in sorted_rows(scores_df.select("doc_id", "score"))]
    assert actual == pytest.approx(list(map(compute_score, texts)), rel=1e-5)


def test_mixers_train_on_entire_long_document(spark):
    text_gen = TextGenerator(5)
    texts = [text_gen.text(50) for _ in range(600)]
    held_out = pa.array([text_gen.text(3000)])
    separate_bits, concatenated_bits = (
        fit_language_model(create_documents_df(spark, train_texts))
        .mixing.opening_bits(held_out)[0]
        .item()
        for train_texts in (texts, [" ".join(texts)])
    )
    assert concatenated_bits <= separate_bits


def test_confidence_levels_use_all_bit_counts():
    counts = np.zeros(context_mixing.COUNTS_SHAPE, np.float32)
    counts[-1000:-1, 0], counts[-1] = 1, (4000, 5001)
    assert context_mixing.confidence_levels(counts).tolist() == [0] * 4 + [9000] * 3


def test_unseen_text_scores_better_than_shuffled_characters(spark, model):
    text = TextGenerator(2).text(500)
    docs_df = create_documents_df(
        spark, [text, "".join(TextGenerator(2).sample(text, len(text)))]
    )
    original, shuffled = (
        score_texts(docs_df, docs_df, model).orderBy("doc_id").collect()
    )
    assert -original.score / math.log10(2) < 0.85 * 8 * len(
        zlib.compress(text.encode(), 9)
    )
    assert original.bits_per_byte < 0.5 * shuffled.bits_per_byte


def test_score_is_independent_of_batching_and_chunk_size(model, monkeypatch):
    texts = pa.array([TextGenerator(3).text(300), "", "z" * 99])
    compute_bits = model.mixing.opening_bits
    batch_bits, _ = compute_bits(texts)
    monkeypatch.setattr(context_mixing, "_BYTES_AT_ONCE", 7)
    assert [
        compute_bits(texts[i : i + 1])[0][0] for i in range(3)
    ] == batch_bits.tolist()


def test_handles_edge_case_rows_and_empty_tables(spark, model):
    rows = [(None, "two words"), *enumerate(EDGE_CASE_TEXTS)]
    docs_df = add_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows), "score", "bits_per_byte"
    )
    scores = [
        row[1]
        for row in sorted_rows(
            score_texts(docs_df, docs_df, model).select("doc_id", "score")
        )
    ]
    assert all(-math.inf < score < 0 for score in scores)
    assert scores[0] == scores[5] and scores[1] == scores[2] == scores[3]
    untrained_scores_df = score_texts(docs_df, docs_df.limit(0))
    assert sorted_rows(untrained_scores_df.select("bits_per_byte").distinct()) == [(8,)]
    assert score_texts(docs_df.limit(0), docs_df, model).isEmpty()


def test_merges_partial_sums_from_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(tasks, "_BYTES_PER_LANE", 100)
    monkeypatch.setattr(tasks, "_SLICES_PER_SUM", 1)
    monkeypatch.setattr(tasks, "SLICE_BYTES", 600)

    def count_texts(acc, texts):
        acc[[0, -1]] += len(texts)

    total = tasks.sum_over_texts(
        create_documents_df(spark, ["a"] * 90).repartition(5), count_texts, (70_000,)
    )
    assert (total[0], total[-1], total.sum()) == (90, 90, 180)
