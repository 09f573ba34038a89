"""Latent semantic analysis on Spark, using randomised SVD of passage TF-IDF vectors.

A passage is a sliding window of two word blocks with a stride of one block. Words are hashed
into a fixed number of terms, so the model size does not depend on the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aulastat.llm.arrays import (
    sizes_to_offsets,
    chunks,
    parent_row_indices,
    positions_in_row,
    run_starts,
)
from aulastat.llm.tasks import sum_over_texts
from aulastat.llm.words import tokenize_cjk_aware
from aulastat.operators.sizes import estimated_bytes

BLOCK_WORDS = 16
PASSAGE_WORDS = 2 * BLOCK_WORDS
# Term 0 is reserved for padding short passages and has zero weight.
NUM_TERMS = 1 << 14

_OVERSAMPLING = 8
_PASSAGE_BATCH_SIZE = 1 << 15
_ROW_BATCH_SIZE = 512
_BYTES_PER_TASK = 1 << 29


class Passages:
    """Passages of a batch of texts, each located by `text`, `first` word and first `block` index.

    `hashes`, `terms` and `bounds` describe the words of the texts. `blocks` has one row of terms
    per block, deduplicated so that a frequently repeated word cannot dominate.
    """

    def __init__(self, texts: pa.Array):
        words = tokenize_cjk_aware(texts)
        self.hashes = words.hashes()
        self.bounds = words.bounds
        self.terms = (1 + ((self.hashes >> 32) * (NUM_TERMS - 1) >> 32)).astype(
            np.uint16
        )
        word_counts = np.diff(self.bounds)
        block_counts = np.maximum(-(-word_counts // BLOCK_WORDS), 2 * (word_counts > 0))
        block_offsets = sizes_to_offsets(block_counts)
        passage_counts = np.maximum(block_counts - 1, 0)
        self.text = parent_row_indices(passage_counts)
        positions = positions_in_row(passage_counts)
        self.first = self.bounds[self.text] + BLOCK_WORDS * positions
        self.block = block_offsets[self.text] + positions

        self.blocks = np.zeros((block_offsets[-1], BLOCK_WORDS), np.int32)
        padding = np.repeat(
            (BLOCK_WORDS * block_offsets - self.bounds)[:-1], word_counts
        )
        self.blocks.reshape(-1)[np.arange(len(self.terms)) + padding] = self.terms
        self.blocks.sort()
        self.blocks[:, 1:] *= self.blocks[:, 1:] != self.blocks[:, :-1]

    def rows(self, passage_idx: slice | np.ndarray = slice(None)) -> np.ndarray:
        """Return one row of terms per selected passage."""
        return self.blocks[self.block[passage_idx, None] + np.arange(2)].reshape(
            -1, PASSAGE_WORDS
        )

    def holding(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the last passage containing each word position."""
        return self.first.searchsorted(word_idx, "right") - 1

    def windows(
        self, values: np.ndarray, text_idx: np.ndarray, starts: np.ndarray, width: int
    ) -> np.ndarray:
        """Return windows of `width` per-word values at `starts`, zero-padded outside each text."""
        positions = starts[:, None] + np.arange(width)
        in_bounds = (positions >= self.bounds[text_idx, None]) & (
            positions < self.bounds[text_idx + 1, None]
        )
        return values.take(positions, mode="clip") * in_bounds

    def matrices(self, idf: np.ndarray) -> Iterator[tuple[slice, "TfIdf"]]:
        """Yield (row slice, TF-IDF matrix) pairs in batches of bounded size."""
        for batch in chunks(len(self.text), _PASSAGE_BATCH_SIZE):
            yield batch, TfIdf(self, batch, idf)


class TfIdf:
    """L2-normalised TF-IDF matrix, factored as A @ diag(idf). The methods multiply by A only.

    Adjacent passages reuse the computation for their shared block.
    """

    def __init__(self, passages: Passages, batch: slice, idf: np.ndarray):
        terms = np.sort(passages.rows(batch))
        squared_idf = np.square(idf)[terms]
        cross_terms = squared_idf[:, 1:] * (terms[:, 1:] == terms[:, :-1])
        self._scales = (squared_idf.sum(axis=1) + 2 * cross_terms.sum(axis=1))[
            :, None
        ] ** -0.5
        block_idx = passages.block[batch]
        self._block = block_idx - block_idx[0]
        self._blocks = passages.blocks[block_idx[0] : block_idx[-1] + 2]

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Return `A @ matrix`."""
        product = np.empty((len(self._block), matrix.shape[1]), np.float32)
        for batch in chunks(len(product), _ROW_BATCH_SIZE // BLOCK_WORDS):
            block_idx = self._block[batch]
            sums = matrix.take(
                self._blocks[block_idx[0] : block_idx[-1] + 2].T, axis=0
            ).sum(axis=0)
            product[batch] = (sums[:-1] + sums[1:])[
                block_idx - block_idx[0]
            ] * self._scales[batch]
        return product

    def add_gram(self, acc: np.ndarray, matrix: np.ndarray) -> None:
        """Add `A.T @ A @ matrix` to `acc` in place."""
        product = self.times(matrix)
        rows = np.zeros((len(self._blocks), matrix.shape[1]), np.float32)
        for batch in chunks(len(product), _ROW_BATCH_SIZE):
            scaled = product[batch] * self._scales[batch]
            rows[self._block[batch]] += scaled
            rows[self._block[batch] + 1] += scaled
        terms = self._blocks.astype(np.uint16).reshape(-1)
        order = np.argsort(terms, kind="stable")[np.count_nonzero(terms == 0) :]
        _scatter_add(acc, terms[order], rows, order // BLOCK_WORDS)


@dataclass(frozen=True)
class LatentSpace:
    """Fitted LSA model: the `idf` of each term and the right singular vectors `weighted` by it."""

    idf: np.ndarray
    weighted: np.ndarray


def fit_latent_space(
    documents_df: DataFrame, target_passages: Passages, rank: int
) -> LatentSpace:
    """Fit the top `rank` components over all passages of `documents_df` and `target_passages`.

    The target passages get the same total weight as the corpus, since rare words would otherwise
    be lost. A Gaussian sketch is first aligned with them by one power iteration. One pass over the
    corpus then multiplies it by the Gram matrix, and the Nystrom method gives the singular vectors.
    """
    # Each task returns a full matrix, so coalesce into large partitions.
    num_tasks = ceil(estimated_bytes(documents_df) / _BYTES_PER_TASK)
    parallelism = documents_df.sparkSession.sparkContext.defaultParallelism
    documents_df = documents_df.select("text").coalesce(
        min(max(num_tasks, parallelism), 1 << 20)
    )
    frequencies = sum_over_texts(documents_df, _count_passages, (NUM_TERMS,), np.uint32)
    num_passages = frequencies[0]
    idf = 1 + np.log((1 + num_passages) / (1 + frequencies))
    idf[0] = 0
    idf_column = idf[:, None]

    def add_gram(
        acc: np.ndarray, passages: Passages, weighted_sketch: np.ndarray
    ) -> np.ndarray:
        for _, matrix in passages.matrices(idf):
            matrix.add_gram(acc, weighted_sketch)
        return acc

    sketch = np.random.default_rng(0).standard_normal(
        (NUM_TERMS, rank + _OVERSAMPLING), np.float32
    )
    sketch = add_gram(1e-5 * sketch, target_passages, sketch * idf_column) * idf_column
    sketch = _top_singular_vectors(sketch, rank + _OVERSAMPLING) * idf_column
    product = sum_over_texts(
        documents_df,
        lambda acc, texts: add_gram(acc, Passages(texts), sketch),
        sketch.shape,
    )
    product *= max(1, len(target_passages.text)) / max(1, num_passages)
    add_gram(product, target_passages, sketch)
    eigenvalues, eigenvectors = np.linalg.eigh(sketch.T @ product)
    is_significant = eigenvalues > 1e-6 * eigenvalues[-1]
    gram_factor = (
        product
        @ (eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant]))
        * idf_column
    )
    return LatentSpace(idf, _top_singular_vectors(gram_factor, rank) * idf_column)


def _count_passages(frequencies: np.ndarray, texts: pa.Array) -> None:
    """Add the number of passages containing each term to `frequencies`. Index 0 holds the total."""
    terms = np.sort(Passages(texts).rows())
    terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
    counts = np.bincount(terms.ravel(), minlength=NUM_TERMS)
    counts[0] = len(terms)
    frequencies += counts.astype(frequencies.dtype)


def _top_singular_vectors(matrix: np.ndarray, k: int) -> np.ndarray:
    """Return up to `k` leading left singular vectors of a tall matrix, via its small Gram matrix."""
    row_blocks = (
        matrix[batch].astype(np.float64) for batch in chunks(len(matrix), 4096)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        sum(block.T @ block for block in row_blocks)
    )
    top_idx = np.flatnonzero(eigenvalues > 1e-11 * eigenvalues.max(initial=0))[::-1][:k]
    return (
        matrix @ np.float32(eigenvectors[:, top_idx] / np.sqrt(eigenvalues[top_idx]))
    ).astype(np.float32)


def _scatter_add(
    acc: np.ndarray, terms: np.ndarray, rows: np.ndarray, row_idx: np.ndarray
) -> None:
    """Add `rows[row_idx[i]]` to `acc[terms[i]]` for each `i`. `terms` must be sorted.

    Terms with the same frequency are processed together in vectorised batches of bounded size.
    """
    starts = run_starts(terms)
    run_lengths = np.diff(starts, append=len(terms))
    for run_length in np.unique(run_lengths):
        group_starts = starts[run_lengths == run_length]
        for batch in chunks(len(group_starts), max(1, _ROW_BATCH_SIZE // run_length)):
            for run_slice in chunks(run_length, _ROW_BATCH_SIZE):
                source_idx = row_idx[
                    group_starts[batch]
                    + np.arange(run_slice.start, run_slice.stop)[:, None]
                ]
                acc[terms[group_starts[batch]]] += rows.take(source_idx, axis=0).sum(
                    axis=0
                )
