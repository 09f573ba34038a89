"""Credential detection in text, using three fixed rules and statistical randomness tests."""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulastat.llm.randomness import ENCODINGS, Tokens
from aulastat.llm.spans import SPANS_TYPE, redact_spans
from aulastat.llm.tasks import map_text_batches, apply_text_udf

# Each rule's pattern and the minimum length of its capture group for a match to be reported.
RULES = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]{12,})", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
KINDS = (*RULES, "random")

# A token is a candidate if it matches this pattern and can encode at least this many bits.
TOKEN_PATTERN = r"([A-Za-z0-9+/_-]{16,})={0,2}"
MIN_BITS = 80

# Possible p-value cutoffs for a stratum. Tokens below the lowest cutoff are never reported.
_P_VALUE_LEVELS = np.array([0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5])
# Tokens are stratified by encoding and by length, using these bin edges.
_LENGTH_BIN_EDGES = np.array([20, 24, 32, 48, 64, 128])
_NUM_STRATA = len(ENCODINGS) * (len(_LENGTH_BIN_EDGES) + 1)
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def find_secrets(documents: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Add a `secrets` column of credential spans, sorted by start and then by kind.

    Matches of `RULES` are always reported. Any other long token is tested for randomness in its
    inferred encoding, and becomes a `random` span if it meets the cutoff for its encoding and
    length. The cutoffs come from a first pass over all texts (see `compute_fdr_cutoffs`). That pass
    deduplicates tokens, since repeats are not independent samples, and shuffles only their hashes.

    Each row is scanned in full and independently, so null or duplicate ids have no effect. Null or
    empty text yields no spans, empty input yields empty output, and an existing `secrets` column
    is overwritten.
    """
    return documents.withColumn(
        "secrets", _detect_secret_spans(documents, false_discovery_rate)
    )


def redact_secrets(
    documents: DataFrame, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Replace the spans from `find_secrets` with placeholders in `text`, preserving rows and columns."""
    secrets = _detect_secret_spans(documents, false_discovery_rate)
    return documents.withColumn("text", redact_spans(F.col("text"), secrets))


def compute_fdr_cutoffs(counts: np.ndarray, max_fdr: float) -> np.ndarray:
    """Return each stratum's lowest p-value level with a false discovery rate within `max_fdr`.

    `counts[stratum, level]` is a histogram of p-values. Random tokens have uniform p-values, so the
    count above 0.5 estimates how many random tokens lie above any other level, as in Storey's
    estimator. Any excess beyond that estimate and its sampling error counts as false discoveries.
    Short words pass the tests more easily than long ones, so their strata get stricter cutoffs.
    """
    accepted = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1]
    top_bin_counts = accepted[:, -1:]
    estimated_random = (
        (top_bin_counts + 2 * np.sqrt(top_bin_counts) + 1)
        * (1 - _P_VALUE_LEVELS)
        / (1 - _P_VALUE_LEVELS[-1])
    )
    return np.argmax(accepted - estimated_random <= max_fdr * accepted, axis=1)


@dataclass(frozen=True)
class _Candidates:
    """Candidate random tokens, each with its (text index, start, end), stratum and p-value level."""

    tokens: list[str]
    places: list[tuple[int, int, int]]
    strata: np.ndarray
    levels: np.ndarray


def _detect_secret_spans(documents: DataFrame, max_fdr: float) -> Column:
    counts = np.zeros((_NUM_STRATA, len(_P_VALUE_LEVELS)))
    cells_df = map_text_batches(
        documents, _token_histogram_cells, "token long, cell long"
    ).distinct()
    for cell, token_count in cells_df.groupBy("cell").count().collect():
        counts.flat[cell] = token_count
    cutoffs = compute_fdr_cutoffs(counts, max_fdr)
    return apply_text_udf(lambda texts: _find_spans(texts, cutoffs), SPANS_TYPE)


def _token_histogram_cells(texts: pa.Array) -> dict:
    """Return the hash and histogram cell of each distinct candidate token."""
    candidates = _find_candidates(texts)
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(token.encode()) for token in candidates.tokens), "u8"
    )
    hashes, first_indices = np.unique(hashes.view(np.int64), return_index=True)
    return {
        "token": hashes,
        "cell": (candidates.strata * len(_P_VALUE_LEVELS) + candidates.levels)[
            first_indices
        ],
    }


def _find_spans(texts: pa.Array, cutoffs: np.ndarray) -> pa.Array:
    spans = defaultdict(list)
    for kind, (pattern, min_length) in enumerate(RULES.values()):
        for text_index, match in _matches(texts, pattern):
            if len(match[1]) >= min_length:
                spans[text_index].append((match.start(), kind, match.end()))
    candidates = _find_candidates(texts)
    for i in np.flatnonzero(candidates.levels >= cutoffs[candidates.strata]):
        text_index, start, end = candidates.places[i]
        spans[text_index].append((start, len(RULES), end))
    return pa.array(
        [
            _drop_nested_spans(spans.get(text_index, []))
            for text_index in range(len(texts))
        ],
        _SPANS_ARROW_TYPE,
    )


def _drop_nested_spans(spans: list[tuple[int, int, int]]) -> list[tuple[str, int, int]]:
    """Sort spans and resolve their kind names, dropping random tokens nested in a rule match."""
    filtered_spans, max_end = [], 0
    for start, kind, end in sorted(spans):
        if kind < len(RULES) or end > max_end:
            filtered_spans.append((KINDS[kind], start, end))
            max_end = max(max_end, end)
    return filtered_spans


def _find_candidates(texts: pa.Array) -> _Candidates:
    matches = list(_matches(texts, TOKEN_PATTERN))
    tokens = Tokens([match[1] for _, match in matches])
    levels = np.searchsorted(_P_VALUE_LEVELS, tokens.p_values(), "right") - 1
    strata = tokens.encoding * (
        len(_LENGTH_BIN_EDGES) + 1
    ) + _LENGTH_BIN_EDGES.searchsorted(tokens.sizes, "right")
    candidate_indices = np.flatnonzero((tokens.bits >= MIN_BITS) & (levels >= 0))
    locations = [(matches[i][0], *matches[i][1].span()) for i in candidate_indices]
    values = [matches[i][1][1] for i in candidate_indices]
    return _Candidates(
        values, locations, strata[candidate_indices], levels[candidate_indices]
    )


def _matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield a (text index, match) pair for each match of `pattern`.

    Arrow's linear-time regex engine prefilters the texts, then Python's `re` finds the offsets.
    """
    compiled = re.compile(pattern, re.ASCII)
    text_indices = np.flatnonzero(pc.match_substring_regex(texts, pattern))
    for text_index, text in zip(
        text_indices.tolist(), texts.take(text_indices).to_pylist()
    ):
        yield from ((text_index, match) for match in compiled.finditer(text))
