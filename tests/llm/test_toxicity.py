"""Test the string kernel against its definition and the toxicity classifier on held-out texts."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from aulastat.llm import queries
from aulastat.llm.string_kernel import (
    DECAY,
    SUBSEQUENCE_LENGTHS,
    MAX_GAPS,
    Subsequences,
    kernel_matrix,
)
from aulastat.llm.toxicity import drop_toxic, fit_toxicity, with_toxicity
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

LABEL_SCHEMA = "doc_id long, toxic int"
# The toxic sentences and their obfuscations are synthetic test data.
INSULTS = ["idiot", "worthless", "pathetic", "clown"]


@pytest.fixture(scope="module")
def model(spark):
    text_gen = TextGenerator(1)
    toxic_texts = [
        f"{text_gen.text(4)} {text_gen.choice(INSULTS)} {text_gen.text(4)}"
        for _ in range(120)
    ]
    near_duplicates = [
        f"{text_gen.text(5)}. my dear old friend. you idiot {n}" for n in range(40)
    ]
    texts = [
        *toxic_texts,
        *near_duplicates,
        *(text_gen.text(12) for _ in range(900)),
        *EDGE_CASE_TEXTS,
    ]
    labels = [(doc_id, int(doc_id < 160)) for doc_id in range(len(texts))]
    labels += [(0, 1), (0, 0), (None, 1), (500, None), (-5, 1)]
    return fit_toxicity(
        create_documents_df(spark, texts, "toxic", "word"),
        create_df(spark, LABEL_SCHEMA, labels),
    )


def test_kernel_sums_over_all_common_subsequences():
    def extract_features(word):
        weights, text = Counter(), f" {word} ".encode()
        for indices in (
            combo
            for n in SUBSEQUENCE_LENGTHS
            for combo in combinations(range(len(text)), n)
        ):
            if (gaps := indices[-1] - indices[0] + 1 - len(indices)) <= MAX_GAPS:
                weights[tuple(text[index] for index in indices)] += DECAY**gaps
        return weights

    words = ["a", "banana", "bandana", "ñandú", "idiot", "id1iot"]
    vectors = list(map(extract_features, words))
    gram_matrix = np.array(
        [[sum(a[key] * b[key] for key in a) for b in vectors] for a in vectors]
    )
    expected = gram_matrix / np.sqrt(
        np.outer(gram_matrix.diagonal(), gram_matrix.diagonal())
    )
    actual = kernel_matrix(pa.array(words), Subsequences.of(pa.array(words)))
    np.testing.assert_allclose(actual, expected, atol=1e-6)


def test_recall_and_false_positive_rate_on_held_out_documents(spark, data_root):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_sample_rows(data_root / "sf0.1", "labels")
    }
    scores = sorted_rows(queries.toxicity_scores(spark, data_root / "sf0.1"))
    assert all(
        0 <= score <= 1 and prediction == (score >= 0.7)
        for *_, score, prediction in scores
    )
    confusion_matrix = Counter(
        (labels.get(doc_id), prediction)
        for doc_id, held_out, _, prediction in scores
        if held_out
    )
    assert confusion_matrix[1, 1] >= 9 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 1] <= 0.005 * confusion_matrix[0, 0]


def test_drops_obfuscated_insults_and_keeps_clean_texts(spark, model):
    obfuscated = [
        "IDIOT",
        "i d i o t",
        "p.a.t.h.e.t.i.c",
        "wor-thless",
        "idiiot",
        "worthlxess",
    ]
    text_gen = TextGenerator(2)
    toxic_texts = [
        f"{text_gen.text(5)} {insult} {text_gen.text(5)}"
        for insult in [*obfuscated, "pa7thetic"]
    ]
    clean_texts = ["my dear old friend.", *(text_gen.text(300) for _ in range(100))]
    filtered_df = drop_toxic(
        create_documents_df(spark, toxic_texts + clean_texts), model
    )
    assert [text for _, text in sorted_rows(filtered_df)] == clean_texts


def test_edge_case_rows_are_scored_independently_without_truncation(spark, model):
    text_with_toxic_suffix = EDGE_CASE_TEXTS[-1] + " ".join(INSULTS * 1000)
    rows = [
        (None, "clown"),
        (None, "clown"),
        *enumerate([*EDGE_CASE_TEXTS, text_with_toxic_suffix]),
    ]
    scored_df = with_toxicity(
        add_conflicting_columns(
            create_df(spark, DOCUMENT_SCHEMA, rows), "score", "toxic"
        ),
        model,
    )
    assert scored_df.columns == ["doc_id", "text", "score", "toxic", "predicted"]
    _, scores, predictions = zip(
        *sorted_rows(scored_df.select("doc_id", "score", "predicted"))
    )
    assert predictions == (1, 1, *[0] * len(EDGE_CASE_TEXTS), 1)
    assert scores[0] == scores[1] and scores[2:5] == (0, 0, 0)
    assert with_toxicity(create_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)], [(0, 1), (1, 1)]])
def test_drops_nothing_when_training_data_is_missing_a_class(spark, labels):
    df = create_documents_df(spark, ["some words", None])
    assert (
        drop_toxic(df, fit_toxicity(df, create_df(spark, LABEL_SCHEMA, labels))).count()
        == 2
    )
