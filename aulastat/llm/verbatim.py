"""Exact n-gram matching between texts and items, using a 64-bit rolling hash."""

from collections.abc import Iterator

import numpy as np
import pyarrow.compute as pc

from aulastat.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    chunks,
    parent_row_indices,
    positions_in_row,
)
from aulastat.llm.latent import BLOCK_WORDS, Passages
from aulastat.llm.words import Words

_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
_FILTER_BITS = 22
_PAIRS_PER_BATCH = 1 << 18


def half_word_offsets(words: Words) -> np.ndarray:
    """Return word offsets, plus the end offset, in half-words. A CJK character is half a word."""
    return sizes_to_offsets(2 - words.are_unspaced())


def weighted_char_counts(words: Words) -> np.ndarray:
    """Count the letters and digits in each text. A CJK character counts as three."""
    sizes = pc.utf8_length(words.strings()).to_numpy() + 2 * words.are_unspaced()
    return np.diff(sizes_to_offsets(sizes)[words.bounds])


class NgramIndex:
    """Index of the items' n-grams of `run` words, with length measured by `half_offsets`.

    A shorter item is indexed as a single n-gram. For items that require an answer, `answers`
    holds the word hashes that must appear near a match.
    """

    def __init__(
        self,
        items: Passages,
        half_offsets: np.ndarray,
        run: int,
        answers: dict[int, bytes],
    ):
        item_ids = parent_row_indices(np.diff(items.bounds))
        starts = np.arange(len(items.hashes))
        stops = half_offsets.searchsorted(half_offsets[:-1] + 2 * run)
        item_ends = items.bounds[item_ids + 1]
        is_ngram = (stops <= item_ends) | (starts == items.bounds[item_ids])
        is_ngram &= ~np.isin(
            item_ids, [item_id for item_id, answer in answers.items() if not answer]
        )
        item_ids = item_ids[is_ngram]
        starts = starts[is_ngram]
        stops = np.minimum(stops, item_ends)[is_ngram]
        keys = _RangeHashes(items.hashes)(starts, stops)
        _, unique_idx = np.unique(
            np.rec.fromarrays([keys, item_ids]), return_index=True
        )
        self._keys = keys[unique_idx]
        self._items = item_ids[unique_idx]
        self._sizes = (stops - starts)[unique_idx]
        self._distinct_sizes = np.unique(self._sizes)
        self._targets = items.holding(starts[unique_idx])
        self._width = len(items.text)
        self._answers, self._needs_answer = answers, np.isin(self._items, list(answers))
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[_filter_slots(keys)] = True

    def copies(self, texts: Passages) -> np.ndarray:
        """Return sorted flat indices of the (text, item) passage pairs that share an n-gram."""
        pairs = [np.empty(0, np.int64)]
        for starts, ngram_ids in self._matches(texts):
            passage_ids = texts.holding(starts)
            is_valid = ~self._needs_answer[ngram_ids]
            for i in np.flatnonzero(~is_valid):
                is_valid[i] = self._is_answered(
                    texts, passage_ids[i], starts[i], ngram_ids[i]
                )
            pairs.append(
                np.unique(
                    (passage_ids * self._width + self._targets[ngram_ids])[is_valid]
                )
            )
        return np.unique(np.concatenate(pairs))

    def _is_answered(
        self, texts: Passages, passage_id: int, match_start: int, run: int
    ) -> bool:
        """Check whether the answer appears in the same text, within `BLOCK_WORDS` of the match."""
        answer = self._answers[self._items[run]]
        match_end = match_start + self._sizes[run]
        window_size = BLOCK_WORDS + len(answer) // texts.hashes.itemsize
        start, end = texts.bounds[texts.text[passage_id] :][:2]
        windows = (
            texts.hashes[start:match_start][-window_size:],
            texts.hashes[match_end:end][:window_size],
        )
        return any(answer in window.tobytes() for window in windows)

    def _matches(self, texts: Passages) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each match's first word index and n-gram index, in batches of bounded size."""
        range_hashes = _RangeHashes(texts.hashes)
        for size in self._distinct_sizes:
            keys = range_hashes(slice(None, -size), slice(size, None))
            starts = np.flatnonzero(self._filter.take(_filter_slots(keys)))
            starts = starts[
                starts + size
                <= texts.bounds[texts.bounds.searchsorted(starts, "right")]
            ]
            low, high = (
                self._keys.searchsorted(keys[starts], side)
                for side in ("left", "right")
            )
            starts, low, counts = (
                array[high > low] for array in (starts, low, high - low)
            )
            for chunk in chunks(
                len(starts), 1 + _PAIRS_PER_BATCH // counts.max(initial=1)
            ):
                match_idx = chunk.start + parent_row_indices(counts[chunk])
                yield starts[match_idx], low[match_idx] + positions_in_row(
                    counts[chunk]
                )


class _RangeHashes:
    """Position-independent polynomial hashes of word ranges."""

    def __init__(self, words: np.ndarray):
        terms = words * np.cumprod(np.full(len(words), GOLDEN_RATIO_64))
        self._sums = sizes_to_offsets(terms.view(np.int64)).view(np.uint64)
        self._scales = np.cumprod(np.full(len(words) + 1, _GOLDEN_INVERSE))

    def __call__(
        self, start: slice | np.ndarray, stop: slice | np.ndarray
    ) -> np.ndarray:
        return (self._sums[stop] - self._sums[start]) * self._scales[start]


def _filter_slots(keys: np.ndarray) -> np.ndarray:
    return (keys >> 64 - _FILTER_BITS).view(np.int64)
