"""End-to-end test of the corpus pipeline, checking each stage's output against its input."""

import re
from itertools import compress

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from aulastat.llm.tokens import vocabulary_path
from tests.llm.test_near_duplicates import brute_force_duplicate_groups
from tests.llm.texts import read_sample_rows


def test_applies_every_stage_and_preserves_clean_documents(
    spark, data_root, monkeypatch
):
    sf_dir = data_root / "sf0.01"
    stage_outputs = []
    materialize = corpus_pipeline.materialize
    monkeypatch.setattr(
        corpus_pipeline, "materialize", lambda df: record_output(materialize(df))
    )

    def record_output(df):
        stage_outputs.append(df.orderBy("doc_id").toArrow().to_pylist())
        return df

    corpus_pipeline.run(spark, sf_dir)
    non_toxic, deduplicated, decontaminated, redacted, pieces = stage_outputs

    originals = {row["doc_id"]: row for row in read_sample_rows(sf_dir)}
    assert all(row == originals[row["doc_id"]] for row in non_toxic)
    non_toxic_ids = {row["doc_id"] for row in non_toxic}
    labels = read_sample_rows(sf_dir, "labels")
    assert sum(
        (row["doc_id"] in non_toxic_ids) == row["toxic"] for row in labels
    ) <= 0.02 * len(labels)

    groups = brute_force_duplicate_groups([row["text"] for row in non_toxic])
    assert deduplicated == [
        row for row, (*_, is_canonical) in zip(non_toxic, groups) if is_canonical
    ]

    items = [
        " ".join(row["text"].lower().split())
        for row in read_sample_rows(sf_dir, "benchmark")
    ]
    normalized_texts = [" ".join(row["text"].lower().split()) for row in deduplicated]
    is_clean = [all(item not in text for item in items) for text in normalized_texts]
    assert decontaminated == list(compress(deduplicated, is_clean))

    has_secret = re.compile("password=|token = |AKIA|[0-9a-f]{32}").search
    assert len(redacted) == len(decontaminated) and redacted != decontaminated
    for before, after in zip(decontaminated, redacted):
        assert before == after or has_secret(before["text"])
        assert not has_secret(after["text"]) and after["n_chars"] == len(after["text"])

    tokenizer = Tokenizer.from_file(str(vocabulary_path()))
    pieces.sort(key=lambda row: (row["doc_id"], row["piece"]))
    packed_ids = np.frombuffer(b"".join(row["ids"] for row in pieces), "<u4").tolist()
    assert packed_ids == [
        token_id
        for row in redacted
        for token_id in [*tokenizer.encode(row["text"]).ids, 2]
    ]
