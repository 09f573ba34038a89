"""Test MinHash duplicate groups against a brute-force pairwise comparison of shingle sets."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from aulastat.llm import minhash, near_duplicates, queries
from aulastat.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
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


def shingles_of(text):
    words = tokenize_on_whitespace(text)
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_duplicate_groups(texts):
    shingle_sets = list(map(shingles_of, texts))
    inverted_index = defaultdict(list)
    groups = np.arange(len(texts))
    for doc_id, shingles in enumerate(shingle_sets):
        for other_id, overlap in Counter(
            match_id for shingle in shingles for match_id in inverted_index[shingle]
        ).items():
            if 100 * overlap >= 75 * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            ):
                min_group, max_group = sorted(groups[[doc_id, other_id]])
                groups[groups == max_group] = min_group
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (doc_id, len(shingle_sets[doc_id]), group, doc_id == group)
        for doc_id, group in enumerate(groups)
    ]


def make_edge_case_texts():
    """Generate an edit chain, a large near-duplicate cluster, and texts sharing only boilerplate."""
    text_gen = TextGenerator(1)
    edit_chain = [text_gen.text(100)]
    original = text_gen.text(120)
    boilerplate = text_gen.text(70)
    for _ in range(15):
        edit_chain.append(text_gen.reworded(edit_chain[-1], 2))
    cluster = [text_gen.reworded(original, text_gen.randint(0, 5)) for _ in range(300)]
    boilerplate_texts = [
        f"{boilerplate} {text_gen.text(text_gen.randint(3, 40))}" for _ in range(150)
    ]
    words = [f"w{i}" for i in range(44)]
    at_threshold = [" ".join(part) for part in (words, words[:34], words[11:])]
    texts = [
        *edit_chain,
        *cluster,
        *boilerplate_texts,
        *at_threshold,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two words",
        "É",
        "é",
    ]
    text_gen.shuffle(texts)
    return texts


def test_sample_document_groups_match_brute_force(spark, data_root):
    rows = sorted(read_sample_rows(data_root / "sf0.01"), key=lambda row: row["doc_id"])
    groups_df = queries.near_duplicate_groups(spark, data_root / "sf0.01")
    assert sorted_rows(groups_df) == brute_force_duplicate_groups(
        [row["text"] for row in rows]
    )


def test_edge_case_groups_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_TILE_SHINGLES", 4000)
    texts = make_edge_case_texts()
    groups_df = group_near_duplicates(
        create_documents_df(spark, texts, "bucket", "kept", "count")
    )
    assert sorted_rows(groups_df.drop("n_rows")) == brute_force_duplicate_groups(texts)


def test_later_passes_find_all_links_missed_by_first_pass(spark, monkeypatch):
    original_fn = near_duplicates._central_stars
    monkeypatch.setattr(
        near_duplicates, "_central_stars", lambda df: original_fn(df).limit(0)
    )
    texts = make_edge_case_texts()
    groups_df = group_near_duplicates(create_documents_df(spark, texts))
    assert sorted_rows(groups_df.drop("n_rows")) == brute_force_duplicate_groups(texts)


def spy_on_doc_ids(monkeypatch, fn_name):
    """Patch `fn_name` and return a list recording each call's sorted first-argument `doc_id`s."""
    original_fn = getattr(near_duplicates, fn_name)
    calls = []

    def spy(df, *args):
        calls.append(sorted(row.doc_id for row in df.collect()))
        return original_fn(df, *args)

    monkeypatch.setattr(near_duplicates, fn_name, spy)
    return calls


def test_below_threshold_candidates_are_fetched_once_without_shingle_shuffle(
    spark, monkeypatch
):
    compared_ids = spy_on_doc_ids(monkeypatch, "_confirmed")
    counted_ids = spy_on_doc_ids(monkeypatch, "_shared_counts")
    text_gen = TextGenerator(2)
    shared_text = text_gen.text(700)
    parts = [text_gen.text(130) for _ in range(3)]
    texts = [f"{parts[i - 1]} {shared_text} {parts[i]}" for i in range(3)]
    groups_df = group_near_duplicates(
        create_documents_df(spark, texts), SimilarityConfig(percent=80)
    )
    assert sorted_rows(groups_df.select("component_id")) == [(0,), (1,), (2,)]
    # One tile covers all buckets containing doc 0; another covers those with only docs 1 and 2.
    assert compared_ids[-1] == [0, 1, 1, 2, 2]
    assert counted_ids == [[]]


def test_prunes_candidates_that_share_only_boilerplate(spark, monkeypatch):
    compared_ids = spy_on_doc_ids(monkeypatch, "_confirmed")
    text_gen = TextGenerator(3)
    boilerplate = text_gen.text(70)
    texts = [f"{boilerplate} {text_gen.text(30)}" for _ in range(600)]
    groups_df = group_near_duplicates(
        create_documents_df(spark, texts), SimilarityConfig(bands=1, band_rows=1)
    )
    assert sorted_rows(groups_df.drop("n_rows")) == brute_force_duplicate_groups(texts)
    assert (
        len(compared_ids[0])
        > near_duplicates._FEW_CENTRES_THRESHOLD
        > len(compared_ids[1])
    )


def test_tile_links_only_non_blank_texts_sharing_a_bucket():
    tile = {
        "text": [*[TextGenerator(4).text(50)] * 3, "", " "],
        "component_id": [1, 2, 3, 1, 2],
        "is_centre": [False, False, True, True, False],
        "buckets": [[10], [10, 20], [20, 30], [10], [10, 20]],
    }
    assert sorted_rows(
        near_duplicates._find_links_in_tile(pa.table(tile), SimilarityConfig())
    ) == [(3, 2)]


def test_later_passes_handle_duplicate_and_null_ids_and_texts(spark, monkeypatch):
    original_fn = near_duplicates._central_stars
    monkeypatch.setattr(
        near_duplicates, "_central_stars", lambda df: original_fn(df).limit(0)
    )
    text_a, text_b = (" ".join(f"{letter}{i}" for i in range(60)) for letter in "ab")
    rows = [
        (1, text_a),
        (2, f"{text_a} x"),
        (2, text_b),
        (3, f"{text_b} y z"),
        (None, text_a),
        (4, None),
    ]
    assert sorted_rows(
        group_near_duplicates(create_df(spark, DOCUMENT_SCHEMA, rows * 2))
    ) == [
        (1, 56, 1, True, 2),
        (2, 57, 1, False, 4),
        (3, 58, 1, False, 2),
        (4, 0, 4, True, 2),
    ]


@pytest.mark.parametrize("words", [12, 60, 3000])
def test_densified_signatures_estimate_jaccard_similarity(words):
    errors = []
    for seed in range(40):
        text_gen = TextGenerator(seed)
        pair = [text := text_gen.text(words), f"{text} {text_gen.text(words // 3)}"]
        left, right = minhash.signatures(
            *minhash.shingle_sets(pa.array(pair), 5), bins=200
        )
        intersection_size, union_size = (len(shingles_of(doc)) for doc in pair)
        errors.append((left == right).mean() - intersection_size / union_size)
    assert abs(np.mean(errors)) < 0.02
    assert np.std(errors) < 0.06


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    expected_rows = [
        (None, "a b"),
        (None, "a b"),
        (1, "a b"),
        (3, "c d"),
        (5, None),
        (6, None),
    ]
    docs_df = add_conflicting_columns(
        create_df(
            spark, DOCUMENT_SCHEMA, [*expected_rows, (2, "A  b"), (3, "c d"), (2, "e")]
        ),
        "kept",
    )
    assert sorted_rows(drop_near_duplicates(docs_df)) == [
        (*row, "clash") for row in expected_rows
    ]


def test_handles_empty_table(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()
