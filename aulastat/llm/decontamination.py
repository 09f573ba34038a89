"""Benchmark decontamination: detect documents with verbatim or paraphrased benchmark items."""

from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulastat.llm.arrays import chunks
from aulastat.llm.corpus import anti_join_documents
from aulastat.llm.latent import PASSAGE_WORDS, LatentSpace, Passages, fit_latent_space
from aulastat.llm.tasks import map_text_batches, sanitize_text
from aulastat.llm.verbatim import NgramIndex, half_word_offsets, weighted_char_counts
from aulastat.llm.words import tokenize_cjk_aware
from aulastat.sinks import materialize

_EVIDENCE_TYPES = {
    "lcs_share": "double",
    "run": "long",
    "cosine": "double",
    "answer_found": "boolean",
}
_LEAKS_SCHEMA = ", ".join(
    ["doc_id long", "item_id long", *map(" ".join, _EVIDENCE_TYPES.items())]
)
# Items are compared in windows of this many words, so partial leaks of long items are detected.
_WINDOW_WORDS = 2 * PASSAGE_WORDS
# Number of trailing words used as a fallback answer for items that have none.
_CLOSING_WORDS = 5
_TERM_FLAGS = 1 << 11
_PAIR_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class LeakRules:
    """Leak detection thresholds. Shares are IDF-weighted, so common words contribute little.

    A text leaks an item if it contains `run` consecutive words of it, or all of a shorter item.
    These exact matches are looked up at every word position, regardless of cosine similarity.

    A passage is a paraphrase candidate if its similarity to the item is at least `cosine` in a
    latent space of `rank` dimensions. It leaks the item if their longest common subsequence (LCS)
    covers `share` of the item, or `share_with_answer` when the answer also appears verbatim.

    Items shorter than `min_words` require a full exact match, as they would match as paraphrases
    by chance. Those also shorter than `min_letters` require their own answer near the match. For
    these limits, a Chinese or Japanese character counts as half a word, or three letters.
    """

    rank: int = 160
    cosine: float = 0.5
    share: float = 0.6
    share_with_answer: float = 0.4
    run: int = 13
    min_words: int = 6
    min_letters: int = 20


def find_leaks(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    rules: LeakRules = LeakRules(),
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Return `lcs_share`, `run`, `cosine` and `answer_found` per document and leaked item.

    The benchmark has `item_id`, `text` and optionally `answer`. It is sent to the tasks in blocks
    of about `block_bytes`, and each block requires a search of every passage in the corpus.

    Texts that are null or have no words never match, on either side. Duplicate rows produce one
    result, null ids are preserved, and other columns are ignored. An empty input yields no leaks.
    """
    answer_col = (
        sanitize_text("answer") if "answer" in benchmark_df.columns else F.lit("")
    )
    items_df = benchmark_df.select(
        F.col("item_id").cast("long"), sanitize_text(), answer_col
    ).distinct()
    items_df = items_df.toDF("item_id", "text", "answer")
    [total_bytes] = items_df.agg(
        F.zeroifnull(F.sum(F.octet_length(F.concat("text", "answer")) + 8))
    ).first()
    num_blocks = max(1, ceil(total_bytes / block_bytes))

    def find_block_leaks(block_id: int) -> DataFrame:
        block = items_df.where(
            F.pmod(F.xxhash64("*"), F.lit(num_blocks)) == block_id
        ).toArrow()
        block = block.sort_by([(name, "ascending") for name in block.column_names])
        passages = Passages(block["text"].combine_chunks())
        index = _BenchmarkIndex(
            block, passages, fit_latent_space(documents_df, passages, rules.rank), rules
        )
        return map_text_batches(
            documents_df, index.leaks, _LEAKS_SCHEMA, F.col("doc_id").cast("long")
        )

    leaks_df = reduce(DataFrame.union, map(find_block_leaks, range(num_blocks)))
    max_evidence_cols = (F.max(name).alias(name) for name in _EVIDENCE_TYPES)
    return leaks_df.groupBy("doc_id", "item_id").agg(*max_evidence_cols)


def summarize_contamination(documents_df: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, leak count `n_items` and strongest leak."""
    strongest_leak = F.max(F.struct(*_EVIDENCE_TYPES, "item_id")).alias("leak")
    leak_stats_df = materialize(
        leaks_df.groupBy("doc_id").agg(F.count("*").alias("n_items"), strongest_leak)
    )
    summary_df = (
        documents_df.select("doc_id")
        .join(leak_stats_df, "doc_id", "left")
        .fillna({"n_items": 0})
    )
    return summary_df.select(
        "doc_id", (F.col("n_items") > 0).alias("contaminated"), "n_items", "leak.*"
    )


def drop_contaminated(
    documents_df: DataFrame, benchmark_df: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop rows whose id has a leak. Other rows, including null ids, are returned unchanged."""
    return anti_join_documents(
        documents_df, find_leaks(documents_df, benchmark_df, rules)
    )


def weighted_lcs(
    pattern: np.ndarray, weights: np.ndarray, window: np.ndarray
) -> np.ndarray:
    """Return the maximum weight of a common subsequence of `pattern` and `window`, per row."""
    scores = np.zeros((len(window), window.shape[1] + 1), np.float32)
    for word, weight in zip(pattern.T, weights.T):
        match_scores = scores[:, :-1] + (window == word[:, None]) * weight[:, None]
        scores[:, 1:] = np.maximum.accumulate(
            np.maximum(scores[:, 1:], match_scores), axis=1
        )
    return scores[:, -1]


def longest_common_run(pattern: np.ndarray, window: np.ndarray) -> np.ndarray:
    """Return the length of the longest contiguous word match per row. Zeros are padding."""
    run_lengths, max_lengths = np.zeros((2, len(window), window.shape[1] + 1), np.int8)
    for word in pattern.T:
        run_lengths[:, 1:] = (run_lengths[:, :-1] + 1) * (
            (window == word[:, None]) & (word > 0)[:, None]
        )
        np.maximum(max_lengths, run_lengths, out=max_lengths)
    return max_lengths.max(axis=1)


class _BenchmarkIndex:
    """Search index over the passage embeddings and word hashes of one block of benchmark items."""

    def __init__(
        self, items: pa.Table, passages: Passages, space: LatentSpace, rules: LeakRules
    ):
        self._space, self._rules = space, rules
        self._least_share = min(rules.share, rules.share_with_answer)
        self._item_ids = items["item_id"].combine_chunks().take(passages.text)
        embeddings = [
            matrix.times(space.weighted) for _, matrix in passages.matrices(space.idf)
        ]
        embeddings = np.concatenate([space.weighted[:0], *embeddings])
        self._lengths = np.maximum(np.linalg.norm(embeddings, axis=1), 1e-9)
        start = passages.bounds[passages.text]
        end = passages.bounds[passages.text + 1]
        self._directions = embeddings / self._lengths[:, None]
        words = tokenize_cjk_aware(items["text"].combine_chunks())
        half_offsets = half_word_offsets(words)
        is_long = np.diff(half_offsets[words.bounds]) >= 2 * rules.min_words
        self._floors = np.where(
            is_long[passages.text], rules.cosine * 0.5 * self._lengths, np.inf
        )

        centered_starts = passages.first - (_WINDOW_WORDS - PASSAGE_WORDS) // 2
        window_args = passages.text, np.maximum(
            start, np.minimum(centered_starts, end - _WINDOW_WORDS)
        )
        self._words = passages.windows(passages.hashes, *window_args, _WINDOW_WORDS)
        terms = passages.windows(passages.terms, *window_args, _WINDOW_WORDS)
        self._weights = space.idf[terms].sum(axis=1)
        self._shares = space.idf[terms] / self._weights[:, None]
        self._holds = np.zeros((len(terms), _TERM_FLAGS), bool)
        np.put_along_axis(self._holds, terms % _TERM_FLAGS, True, axis=1)

        answer_words = tokenize_cjk_aware(items["answer"].combine_chunks())
        answer_hashes = np.split(answer_words.hashes(), answer_words.bounds[1:-1])
        text_hashes = np.split(passages.hashes, passages.bounds[1:-1])
        self._answers = [
            (
                answer_hashes[item]
                if len(answer_hashes[item])
                else text_hashes[item][-_CLOSING_WORDS:]
            ).tobytes()
            for item in passages.text
        ]
        short_items = np.flatnonzero(
            ~is_long & (weighted_char_counts(words) < rules.min_letters)
        )
        required_answers = {
            item: answer_hashes[item].tobytes() for item in short_items.tolist()
        }
        self._runs = NgramIndex(passages, half_offsets, rules.run, required_answers)

    def leaks(self, texts: pa.Array, doc_ids: pa.Array) -> dict:
        """Return the id and evidence columns for every passage in `texts` that leaks an item."""
        passages, rules = Passages(texts), self._rules
        exact_matches = self._runs.copies(passages)
        passage_idx, target_idx, cosine = self.candidates(passages, exact_matches)
        is_exact_match = np.isin(
            passage_idx * len(self._lengths) + target_idx, exact_matches
        )
        text_idx = passages.text[passage_idx]
        starts = passages.first[passage_idx] - _WINDOW_WORDS
        lcs_share, run_length, answer_found = (
            np.zeros(len(passage_idx), dtype) for dtype in (float, int, bool)
        )
        for batch in chunks(len(passage_idx), 1024):
            window = passages.windows(
                passages.hashes, text_idx[batch], starts[batch], 5 * PASSAGE_WORDS
            )
            lcs_share[batch], run_length[batch] = self._compare(
                target_idx[batch], window
            )
            for row in np.flatnonzero(lcs_share[batch] >= rules.share_with_answer):
                answer_found[batch][row] = (
                    self._answers[target_idx[batch][row]] in window[row].tobytes()
                )
        leak_idx = np.flatnonzero(
            (lcs_share >= rules.share) | is_exact_match | answer_found
        )
        return {
            "doc_id": doc_ids.take(text_idx[leak_idx]),
            "item_id": self._item_ids.take(target_idx[leak_idx]),
            "lcs_share": np.round(lcs_share[leak_idx], 3),
            "run": run_length[leak_idx],
            "cosine": np.round(cosine[leak_idx].astype(float), 3),
            "answer_found": answer_found[leak_idx],
        }

    def candidates(
        self, passages: Passages, exact_matches: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return (passage, item passage, cosine) arrays for similar pairs and `exact_matches`.

        The direction of an embedding with a very small norm is mostly noise, so the passage's norm
        is clamped to at least half of the item's.
        """
        results = [(np.empty(0, int), np.empty(0, int), np.empty(0, np.float32))]
        min_norms = 0.5 * self._lengths
        for batch, matrix in passages.matrices(self._space.idf):
            embeddings = matrix.times(self._space.weighted)
            norms = np.sqrt(np.einsum("ij,ij->i", embeddings, embeddings))
            for rows in chunks(
                len(embeddings), 1 + _PAIR_BATCH_SIZE // (1 + len(min_norms))
            ):
                dot_products = embeddings[rows] @ self._directions.T
                offset = (batch.start + rows.start) * len(min_norms)
                low, high = exact_matches.searchsorted(
                    [offset, offset + dot_products.size]
                )
                exact_idx = exact_matches[low:high] - offset
                is_candidate = dot_products >= self._floors
                is_candidate.flat[exact_idx] = True
                candidate_idx = np.flatnonzero(is_candidate)
                row, target_idx = np.divmod(candidate_idx, len(min_norms))
                cosine = dot_products[row, target_idx] / np.maximum(
                    norms[rows][row], min_norms[target_idx]
                )
                passage_idx = batch.start + rows.start + row
                selected = np.flatnonzero(cosine >= self._rules.cosine)
                selected = selected[
                    self._overlaps(
                        passages.rows(passage_idx[selected]), target_idx[selected]
                    )
                ]
                selected = np.union1d(selected, candidate_idx.searchsorted(exact_idx))
                results.append(
                    (passage_idx[selected], target_idx[selected], cosine[selected])
                )
        return tuple(map(np.concatenate, zip(*results)))

    def _overlaps(self, terms: np.ndarray, target_idx: np.ndarray) -> np.ndarray:
        """Return whether each passage has enough term overlap with its item to be a candidate."""
        weights = self._space.idf[terms]
        overlap = (weights * self._holds[target_idx[:, None], terms % _TERM_FLAGS]).sum(
            axis=1
        )
        total_weight = np.minimum(weights.sum(axis=1), self._weights[target_idx])
        return (
            overlap
            >= 0.8
            * min(self._least_share, self._rules.run / PASSAGE_WORDS)
            * total_weight
        )

    def _compare(self, target_idx: np.ndarray, window: np.ndarray) -> np.ndarray:
        """Compute the LCS share and longest common run, skipping rows with too few shared words."""
        words = self._words[target_idx]
        shares = self._shares[target_idx]
        window_bitmap = np.zeros((len(target_idx), 1 << 12), bool)
        np.put_along_axis(window_bitmap, (window >> 52).view(np.int64), True, axis=1)
        in_window = np.take_along_axis(
            window_bitmap, (words >> 52).view(np.int64), axis=1
        )
        ngram_hits = sliding_window_view(
            in_window & (words > 0), self._rules.run, axis=1
        )
        can_match = (
            (in_window * shares).sum(axis=1) >= self._least_share
        ) | ngram_hits.all(2).any(1)
        result = np.zeros((2, len(target_idx)))
        result[0, can_match] = weighted_lcs(
            words[can_match], shares[can_match], window[can_match]
        )
        result[1, can_match] = longest_common_run(words[can_match], window[can_match])
        return result
