"""Test the latent space against a dense SVD, and leak detection on synthetic contaminated texts."""

from itertools import combinations

import numpy as np
import pyarrow as pa

from aulastat.llm import queries
from aulastat.llm.decontamination import (
    LeakRules,
    drop_contaminated,
    find_leaks,
    weighted_lcs,
)
from aulastat.llm.latent import NUM_TERMS, Passages, fit_latent_space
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

ITEM_SCHEMA = "item_id long, text string"


def test_flags_sample_documents_containing_benchmark_items(spark, data_root):
    def normalize_text(row):
        return " ".join(row["text"].lower().split())

    sf_dir = data_root / "sf0.01"
    items = list(map(normalize_text, read_sample_rows(sf_dir, "benchmark")))
    texts = {row["doc_id"]: normalize_text(row) for row in read_sample_rows(sf_dir)}
    expected = sorted(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    )
    actual_df = queries.benchmark_leaks(spark, sf_dir).select("doc_id", "contaminated")
    assert sorted_rows(actual_df) == expected


def test_randomized_svd_approximates_exact_svd(spark):
    text_gen = TextGenerator(1)
    texts = [text_gen.text(n) for n in range(1, 120)]
    items = [text_gen.text(30) for _ in range(20)]
    corpus = Passages(pa.array(texts))
    benchmark = Passages(pa.array(items))
    space = fit_latent_space(
        create_documents_df(spark, texts).repartition(3), benchmark, rank=20
    )

    def to_dense_tfidf(passages):
        rows = (
            np.stack([np.bincount(row, minlength=NUM_TERMS) for row in passages.rows()])
            * space.idf
        )
        return rows / np.linalg.norm(rows, axis=1, keepdims=True) / np.sqrt(len(rows))

    matrix = np.vstack([to_dense_tfidf(corpus), to_dense_tfidf(benchmark)])[:, 1:]
    basis = space.weighted[1:] / space.idf[1:, None]
    np.testing.assert_allclose(basis.T @ basis, np.eye(20), atol=1e-3)
    optimal_energy = np.linalg.eigvalsh(matrix @ matrix.T)[-20:].sum()
    assert np.square(matrix @ basis).sum() >= 0.99 * optimal_energy


def test_weighted_lcs_matches_brute_force():
    rng = np.random.default_rng(0)
    patterns = rng.integers(4, size=(50, 6))
    windows = rng.integers(5, size=(50, 7))
    weights = rng.random(patterns.shape)

    def brute_force_lcs(pattern, weight, window):
        def is_subsequence(indices):
            remaining = iter(window)
            return all(pattern[i] in remaining for i in indices)

        subsets = (
            subset for size in range(7) for subset in combinations(range(6), size)
        )
        return max(
            weight[list(indices)].sum()
            for indices in subsets
            if is_subsequence(indices)
        )

    expected = list(map(brute_force_lcs, patterns, weights, windows))
    actual = weighted_lcs(patterns, weights, windows)
    np.testing.assert_allclose(actual, expected, rtol=1e-5)


def test_finds_verbatim_and_paraphrased_items_in_multiple_blocks(spark):
    text_gen = TextGenerator(2)
    items = [text_gen.text(text_gen.randint(15, 60)) for _ in range(60)] + [
        text_gen.text(400)
    ]
    injected = [item.upper() for item in items[:20]]
    injected += [" ".join(item.split()[-17:]) for item in items[20:30]]
    injected += [
        text_gen.reworded(item, len(item.split()) // 5) for item in items[30:60]
    ]
    injected += [" ".join(items[60].split()[200:280])]
    texts = [
        f"{text_gen.text(n * n)} {leak}, {text_gen.text(n)}"
        for n, leak in enumerate(injected)
    ]
    texts += [" ".join(item.split()[::-1]) for item in items]
    texts += [text_gen.text(300) for _ in range(300)]
    benchmark_df = create_df(spark, ITEM_SCHEMA, list(enumerate(items)))
    leaks_df = find_leaks(
        create_documents_df(spark, texts), benchmark_df, block_bytes=8_000
    )
    assert sorted_rows(leaks_df.select("doc_id", "item_id")) == [
        (n, n) for n in range(len(items))
    ]


def test_finds_all_verbatim_matches_in_large_benchmark(spark):
    text_gen = TextGenerator(5)
    items = [
        text_gen.words(text_gen.randint(6, 12) if n % 2 else 70) for n in range(3200)
    ]
    ngrams = [
        item if n % 2 else item[n % 58 :][:13] for n, item in enumerate(items[:600])
    ]
    texts = [
        " ".join([text_gen.text(n % 50), *ngram, text_gen.text(n % 47)])
        for n, ngram in enumerate(ngrams)
    ]
    benchmark_df = create_df(spark, ITEM_SCHEMA, list(enumerate(map(" ".join, items))))
    leaks_df = find_leaks(create_documents_df(spark, texts), benchmark_df).where(
        "doc_id = item_id"
    )
    match_lengths = dict(sorted_rows(leaks_df.select("doc_id", "run")))
    assert sum(
        match_lengths.get(n, 0) >= len(ngram) for n, ngram in enumerate(ngrams)
    ) == len(ngrams)


def test_ngram_matches_all_its_items_only_when_complete_in_one_document(spark):
    words = [f"w{i}" for i in range(40)]
    items = [words, words[20:] + ["end"], words[30:37]]
    texts = [
        words[:12],
        words[12:24],
        words[:13],
        words[27:],
        [],
        words[30:36],
        words[36:],
    ]
    benchmark_df = create_df(spark, ITEM_SCHEMA, list(enumerate(map(" ".join, items))))
    verbatim_rules = LeakRules(cosine=2)
    leaks_df = find_leaks(
        create_documents_df(spark, list(map(" ".join, texts))),
        benchmark_df,
        verbatim_rules,
    )
    expected = [(2, 0, 13), (3, 0, 13), (3, 1, 13), (3, 2, 7)]
    assert sorted_rows(leaks_df.select("doc_id", "item_id", "run")) == expected


def test_short_items_require_full_match_and_shortest_also_require_answer(spark):
    # Synthetic questions and answers.
    items = [
        (0, "Define transverse glimmerwaves.", None),
        (1, "Who is Zog?", "A red fox"),
    ]
    items += [(2, "Tig or tog?", "tog"), (3, "Why?", None)]
    text_gen = TextGenerator(6)
    injected = ["DEFINE transverse, glimmerwaves", "Q: Who is Zog? A: It is a red fox."]
    injected += [
        "Tog! (Tig or tog?)",
        "Why?",
        "Who is Zog?",
        "Tig or tog?",
        "define transverse",
    ]
    texts = [
        f"{text_gen.text(40)} {snippet} {text_gen.text(40)}" for snippet in injected
    ]
    benchmark_df = create_df(spark, f"{ITEM_SCHEMA}, answer string", items)
    docs_df = create_documents_df(spark, [*texts, "Who is Zog?", "A red fox"]).coalesce(
        1
    )
    leaks_df = find_leaks(docs_df, benchmark_df)
    assert sorted_rows(leaks_df.select("doc_id", "item_id", "lcs_share")) == [
        (n, n, 1) for n in range(3)
    ]


def test_finds_chinese_and_japanese_items_in_unsegmented_text(spark):
    # Synthetic questions and character sequences.
    han = "".join(map(chr, TextGenerator(7).sample(range(0x4E00, 0x9FFF), 500)))
    items = [
        "蓝色的狐狸住在哪里，为什么？",
        "𠮷田さんは3匹のキツネを見ましたか。",
        han[:200],
        han[200:240],
    ]
    paraphrase = han[200:210] + han[212:225] + "的" + han[226:240]
    injected = [
        "蓝色的狐狸住在哪里, 为什么",
        items[1],
        han[70:96],
        paraphrase,
        han[70:85],
        "蓝色的",
    ]
    texts = [han[300:400] + snippet + han[400:] for snippet in injected]
    leaks_df = find_leaks(
        create_documents_df(spark, texts),
        create_df(spark, ITEM_SCHEMA, list(enumerate(items))),
    )
    assert sorted_rows(leaks_df.select("doc_id", "item_id")) == [
        (n, n) for n in range(4)
    ]


def test_loose_paraphrase_is_flagged_only_with_answer(spark):
    words = [f"w{i}" for i in range(20)]
    paraphrase = " ".join(word if i % 2 else f"x{i}" for i, word in enumerate(words))
    clean_texts = [TextGenerator(4).text(20_000), "forty two"]
    docs_df = create_documents_df(
        spark,
        [f"{paraphrase}? It is forty-two.", f"{paraphrase}? Unknown.", *clean_texts],
    )
    benchmark_df = create_df(
        spark, f"{ITEM_SCHEMA}, answer string", [(7, " ".join(words), "Forty two")]
    )
    leaks_df = find_leaks(docs_df, benchmark_df)
    assert sorted_rows(leaks_df.select("doc_id", "item_id", "answer_found")) == [
        (0, 7, True)
    ]


def test_handles_edge_case_rows_and_empty_tables_in_both_inputs(spark):
    item = TextGenerator(3).text(25)
    benchmark_df = create_df(
        spark,
        ITEM_SCHEMA,
        [(None, item), (1, item), (1, item), *enumerate(EDGE_CASE_TEXTS[:5])],
    )
    clean_rows = [(None, item), *enumerate(EDGE_CASE_TEXTS)]
    contaminated_rows = [(20, item), (20, item), (21, EDGE_CASE_TEXTS[-1] + item)]
    docs_df = add_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, clean_rows + contaminated_rows),
        "item_id",
        "cosine",
    )
    decontaminated_df = drop_contaminated(
        docs_df, add_conflicting_columns(benchmark_df, "doc_id")
    )
    assert sorted_rows(decontaminated_df) == [
        (*row, "clash", "clash") for row in clean_rows
    ]
    assert find_leaks(docs_df, benchmark_df.limit(0)).isEmpty()
    assert find_leaks(docs_df.limit(0), benchmark_df).isEmpty()
