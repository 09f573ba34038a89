"""Test secret and PII detection and redaction. All credentials, addresses and numbers are fake."""

import base64
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from aulastat.llm import pii, secret_scan
from aulastat.llm.pii_examples import labelled_examples
from aulastat.llm.randomness import ENCODINGS, Tokens
from aulastat.llm.spans import span_report
from tests.comparing import sorted_rows
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.tables import create_df


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def is_card(match):
    digits = extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Minimal reference versions of the detection rules, for Python's `re` module.
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 32),
}
PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_report(texts, rules):
    report = []
    for doc_id, text in enumerate(texts):
        spans = sorted(
            (match.start(), rule_idx, f"{kind}:{match.start()}:{match.end()}")
            for rule_idx, (kind, (pattern, is_valid)) in enumerate(rules.items())
            for match in re.finditer(pattern, text or "")
            if is_valid(match)
        )
        counts = [
            sum(span[1] == rule_idx for span in spans) for rule_idx in range(len(rules))
        ]
        digest = hashlib.sha256(
            ",".join(span[2] for span in spans).encode()
        ).hexdigest()
        report.append((doc_id, *counts, digest))
    return report


def make_random_texts(fragments, count=1500):
    rng = random.Random(1)
    return ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(count)]


def extract_span_values(scanned_df, column):
    rows = scanned_df.orderBy("doc_id").collect()
    return [
        [(kind, row.text[start:end]) for kind, start, end in row[column]]
        for row in rows
    ]


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_pii_model(labelled_examples(spark, 8_000))


@pytest.fixture(scope="module")
def sample_texts(data_root):
    return [row["text"] for row in read_sample_rows(data_root / "sf0.01")]


def test_secret_rules_match_regex_reference(spark, sample_texts):
    fragments = [
        *" \"':=\n📚ſ",
        "token",
        "to\N{KELVIN SIGN}en",
        "Secret=",
        "API_key: ",
        "AKIA",
    ]
    texts = [
        *sample_texts,
        *EDGE_CASE_TEXTS,
        *make_random_texts([*fragments, "Q7ZP2M", "0a1b2c3d4e5f6a7b"]),
    ]
    scanned_df = secret_scan.find_secrets(
        create_documents_df(spark, texts, "secrets", "spans")
    )
    report_df = span_report(scanned_df, "secrets", list(SECRET_RULES))
    assert sorted_rows(report_df.drop("spans")) == reference_report(texts, SECRET_RULES)
    assert report_df.where(
        f"doc_id < {len(sample_texts)} AND spans LIKE '%random%'"
    ).isEmpty()


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_random_token_p_values_are_approximately_uniform(encoding):
    rng = random.Random(2)
    tokens = Tokens(
        ["".join(rng.choices(ENCODINGS[encoding], k=48)) for _ in range(2000)]
    )
    assert np.median(tokens.encoding) == list(ENCODINGS).index(encoding)
    assert (tokens.p_values() < 0.01).mean() < 0.025
    assert 0.4 < (tokens.p_values() > 0.5).mean() < 0.9


def test_each_randomness_check_detects_its_target_pattern():
    random_chars = random.Random(4).choices(ENCODINGS["hex"], k=40)
    by_class = sorted(random_chars, key=str.isdigit)
    by_value = sorted(random_chars)
    tokens = Tokens(
        ["a1b2" * 10, "".join(by_class), "".join(by_value), ENCODINGS["hex"] * 2]
    )
    assert (tokens.uniformity() < 1e-4).tolist() == [True, False, False, True]
    assert tokens.runs()[1] < 1e-4
    assert tokens.serial_correlation()[2] < 1e-4


def test_flags_random_tokens_but_not_long_identifiers(spark):
    rng = random.Random(3)
    encoders = (
        base64.b64encode,
        base64.urlsafe_b64encode,
        base64.b32encode,
        base64.b16encode,
    )
    keys = [
        encode(rng.randbytes(rng.choice([15, 30]))).decode() for encode in encoders * 50
    ]
    names = [
        "AbstractSingletonProxyFactoryBean",
        "Donaudampfschifffahrtsgesellschaft",
        "0" * 31,
    ]
    names += [
        "usr/local/share/python3/site-packages",
        "INTERNATIONALISATION",
        "1234567890" * 3,
    ]
    names += ["123e4567-e89b-12d3-a456-426614174000", "chapter_12_section_3_figure_4"]
    scanned_df = secret_scan.find_secrets(
        create_documents_df(spark, [f"é {token}." for token in keys + names])
    )
    actual = extract_span_values(scanned_df, "secrets")
    assert sum(
        spans == [("random", key)] for spans, key in zip(actual, keys)
    ) >= 0.97 * len(keys)
    assert not any(actual[len(keys) :])


def test_stratum_with_many_false_positives_gets_stricter_fdr_cutoff():
    random_counts = np.array([3, 5, 10, 30, 50, 100, 100, 200, 500])
    counts_with_words = random_counts + [900, 500, 300, 200, 0, 0, 0, 0, 0]
    assert secret_scan.compute_fdr_cutoffs(
        np.stack([random_counts, counts_with_words]), 0.05
    ).tolist() == [0, 4]


@pytest.mark.parametrize("others", [0, 300])
def test_duplicated_secret_does_not_change_detected_spans(spark, others):
    rng = random.Random(5)
    # Synthetic keys, not real credentials.
    keys = ["".join(rng.choices(ENCODINGS["base62"], k=40)) for _ in range(400)]
    duplicated_key = next(
        key for key, p in zip(keys, Tokens(keys).p_values()) if 0.3 < p < 0.5
    )
    texts = [f"use {key} here" for key in [duplicated_key, *keys[:others]]]
    copies = [f"copy {i} has {duplicated_key}." for i in range(3000)]
    baseline = extract_span_values(
        secret_scan.find_secrets(create_documents_df(spark, texts)), "secrets"
    )
    assert baseline[0] == [("random", duplicated_key)]
    scanned_df = secret_scan.find_secrets(
        create_documents_df(spark, texts + copies).repartition(7)
    )
    assert extract_span_values(scanned_df, "secrets") == baseline + [baseline[0]] * len(
        copies
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    text = (
        f"📚 token = '{'0f' * 16}'\N{ZERO WIDTH NO-BREAK SPACE} AKIA{'X' * 16}\ufeffé"
    )
    redacted_text = "📚 [ASSIGN]'\N{ZERO WIDTH NO-BREAK SPACE} [ACCESS]\ufeffé"
    repeated_secrets = "passwd=hunter22 " * 30_000
    rows = [
        (None, text),
        (-1, text),
        (-1, text),
        *enumerate(EDGE_CASE_TEXTS),
        (9, repeated_secrets),
    ]
    redacted_df = secret_scan.redact_secrets(
        add_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows), "secrets")
    )
    expected_texts = [*[redacted_text] * 3, *EDGE_CASE_TEXTS, "[ASSIGN] " * 30_000]
    assert sorted_rows(redacted_df) == [
        (row[0], expected, "clash") for row, expected in zip(rows, expected_texts)
    ]


def test_pii_rules_match_regex_reference(spark, model, sample_texts):
    fragments = [
        *" .-+@_(0📚\n",
        "a",
        "b.c",
        "255.",
        "256",
        "007.1.",
        "+44 ",
        "4111 1111",
        "59",
    ]
    texts = [
        *sample_texts,
        *EDGE_CASE_TEXTS[:-2],
        *make_random_texts(fragments),
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
    ]
    scanned_df = pii.find_personal_data(
        create_documents_df(spark, texts, "personal_data", "kind"), model
    )
    report_df = span_report(scanned_df, "personal_data", list(PII_RULES))
    assert sorted_rows(report_df.drop("spans")) == reference_report(texts, PII_RULES)
    no_rule_match = (
        f"doc_id < {len(sample_texts)} AND n_email + n_ip + n_card + n_phone = 0"
    )
    assert report_df.where(no_rule_match).where("spans <> ''").isEmpty()


def test_pii_model_classifies_by_format_and_context(spark, model):
    pii_cases = [
        ("Ring (415) 555-0134 after six", "local_phone", "(415) 555-0134"),
        ("My phone number is 4155550134.", "local_phone", "4155550134"),
        ("SSN: 078051120", "national_id", "078051120"),
        ("on file as 078-05-1120.", "national_id", "078-05-1120"),
        ("paid with 4111 1111 1111 1111 07/29", "account", "4111 1111 1111 1111"),
        (
            "to GB82 WEST 1234 5698 7654 32 by noon",
            "account",
            "GB82 WEST 1234 5698 7654 32",
        ),
        ("seen from 2001:db8::8a2e:370:7334", "ipv6", "2001:db8::8a2e:370:7334"),
        (
            "ask sam [at] example [dot] org",
            "masked_email",
            "sam [at] example [dot] org",
        ),
    ]
    non_pii = [
        "Order no. 4155550134",
        "built on 2021-03-14 at 10:30:15",
        "about 4155550134 bytes",
    ]
    non_pii += [
        "ISBN 978-3-161-48410-0",
        "look at this.Then stop",
        "from 1990-2005",
        "1.299.000",
    ]
    docs_df = create_documents_df(spark, [text for text, *_ in pii_cases] + non_pii)
    expected = [[tuple(span)] for _, *span in pii_cases] + [[]] * len(non_pii)
    assert (
        extract_span_values(pii.find_personal_data(docs_df, model), "personal_data")
        == expected
    )


def test_pii_model_is_accurate_on_held_out_examples(spark, model):
    scanned_df = pii.find_personal_data(
        labelled_examples(spark, 10_000).offset(8_000), model
    )
    # Rule matches take precedence over the tree model, so exclude those rows.
    eval_df = scanned_df.where(
        ~F.arrays_overlap("personal_data.kind", F.lit(list(PII_RULES)))
    )
    assert (
        eval_df.where("spans = personal_data").count() >= 0.98 * eval_df.count() > 1_600
    )


def test_redacts_pii_in_long_and_edge_case_rows_without_python_udfs(
    spark, model, capsys
):
    long_texts = [
        "7" * 300_000,
        "1 " * 30_000,
        "x" * 300_000 + " @",
        "+1" + "." * 300_000,
    ]
    rows = enumerate(
        [*EDGE_CASE_TEXTS, *long_texts, "é a@b.org " * 20_000, "a@b" + ".c" * 99_999]
    )
    rows = [(None, "+1 (415) 555-0134"), (None, "+1 (415) 555-0134"), *rows]
    redacted_df = pii.redact_personal_data(
        create_df(spark, DOCUMENT_SCHEMA, rows).repartition(4), model
    )
    expected_texts = [
        "[PHONE]",
        "[PHONE]",
        *EDGE_CASE_TEXTS,
        *long_texts,
        "é [EMAIL] " * 20_000,
        "[EMAIL]",
    ]
    assert [text for _, text in sorted_rows(redacted_df)] == expected_texts
    redacted_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_handles_empty_tables(spark, model):
    assert secret_scan.find_secrets(create_documents_df(spark, [])).isEmpty()
    assert pii.find_personal_data(create_documents_df(spark, []), model).isEmpty()
