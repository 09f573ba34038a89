"""Vectorized tokenization and word hashing for text batches, without a Python object per word."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aulastat.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    get_byte_buffer,
    sliding_uint64_view,
    from_bytes,
    mix64,
    parent_row_indices,
    positions_in_row,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SLOT_BITS = 22

# Half-open code point ranges for Han and kana characters and their punctuation.
_CJK_CHAR_RANGES = np.ravel(
    [
        (0x3005, 0x3008),
        (0x3041, 0x30A0),
        (0x30A1, 0x30FB),
        (0x30FC, 0x3100),
        (0x31F0, 0x3200),
    ]
    + [(0x3400, 0xA000), (0xF900, 0xFB00), (0xFF66, 0xFFA0), (0x20000, 0x40000)]
)
_CJK_PUNCTUATION_RANGES = np.ravel(
    [
        (0x3000, 0x3005),
        (0x3008, 0x3021),
        (0x30A0, 0x30A1),
        (0x30FB, 0x30FC),
        (0xFE30, 0xFE70),
    ]
    + [(0xFF01, 0xFF10), (0xFF1A, 0xFF21), (0xFF3B, 0xFF41), (0xFF5B, 0xFF66)]
)


@dataclass(frozen=True)
class Words:
    """Tokenized texts as byte ranges of `data`. Text i has words `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return parent_row_indices(np.diff(self.bounds))

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        return from_bytes(self.data[self.in_word], sizes_to_offsets(self.sizes))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        return _hash_ranges(self.data, self.starts, self.sizes)

    def are_unspaced(self) -> np.ndarray:
        """Return a mask of the words that start with a Chinese or Japanese character."""
        return _in_ranges(
            _decode_wide_code_points(self.data, self.starts), _CJK_CHAR_RANGES
        )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 32) | (data - np.uint8(9) < 5)


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters."""
    return (data | 32) - np.uint8(ord("a")) < 26


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    data, offsets = _bytes_with_trailing_space(pc.ascii_lower(texts))
    return _runs(data, ~is_space(data), offsets)


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split into lowercase alphanumeric tokens in any script, dropping common punctuation."""
    return _runs(*_normalize_bytes(texts))


def tokenize_cjk_aware(texts: pa.Array) -> Words:
    """Like `tokenize_alphanumeric`, but split Han/kana per character and drop CJK punctuation."""
    data, in_word, offsets = _normalize_bytes(texts)
    char_starts = np.flatnonzero(data >= 0xE3)
    code_points = _decode_wide_code_points(data, char_starts)
    in_word[
        char_starts[_in_ranges(code_points, _CJK_PUNCTUATION_RANGES), None]
        + np.arange(3)
    ] = False
    cjk_starts = char_starts[_in_ranges(code_points, _CJK_CHAR_RANGES)]
    if not len(cjk_starts):
        return _runs(data, in_word, offsets)
    is_boundary = np.diff(in_word, prepend=False)
    is_boundary[cjk_starts] = is_boundary[
        cjk_starts + 3 + (data[cjk_starts] >= 0xF0)
    ] = True
    starts = np.flatnonzero(is_boundary & in_word)
    ends = 1 + np.flatnonzero(is_boundary[1:] & in_word[:-1])
    return Words(data, in_word, starts, ends - starts, np.searchsorted(starts, offsets))


class WordIndex:
    """Hash index over a word list. On a collision, only the earlier word can be found."""

    def __init__(self, words: pa.Array):
        self._words = pa.concat_arrays([pa.array([""]), words])
        self._entries = np.zeros(1 << _SLOT_BITS, np.int32)
        self._entries[_hash_slots(words)[::-1]] = np.arange(len(words), 0, -1)

    def __call__(self, words: pa.Array) -> np.ndarray:
        """Return each word's 1-based index in the list, or 0 if it is not found."""
        entries = self._entries[_hash_slots(words)]
        return entries * np.asarray(pc.equal(self._words.take(entries), words))


class WordCache:
    """Memoizes an expensive per-word function for up to `capacity` bytes of words.

    The hash only selects a slot: a cache hit requires an exact match on the word.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 20 << 20
    ):
        self._compute = compute
        self._capacity = capacity
        self._words = None

    def __call__(self, words: pa.Array) -> pa.Array:
        if self._words is None or self._words.nbytes > self._capacity:
            self._entries = np.zeros(1 << _SLOT_BITS, np.int32)
            self._words = pa.array([""])
            self._values = self._compute(self._words)
        slots = _hash_slots(words)
        entries = self._entries[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(entries), words))
        new_words = words.take(misses).dictionary_encode()
        entries[misses] = self._entries[slots[misses]] = (
            len(self._words) + new_words.indices.to_numpy()
        )
        self._words = pa.concat_arrays([self._words, new_words.dictionary])
        self._values = pa.concat_arrays(
            [self._values, self._compute(new_words.dictionary)]
        )
        return self._values.take(entries)


def _hash_slots(words: pa.Array) -> np.ndarray:
    data, offsets = get_byte_buffer(words)
    return (_hash_ranges(data, offsets[:-1], np.diff(offsets)) >> 64 - _SLOT_BITS).view(
        np.int64
    )


def _hash_ranges(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    uint64_view = sliding_uint64_view(data)
    head_chunks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    hashes = mix64(head_chunks + sizes.astype(np.uint64) * GOLDEN_RATIO_64)
    long_word_idx = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, tail_counts)
    offsets = 8 * (positions_in_row(tail_counts) + 1)
    tail_chunks = (
        uint64_view[starts[word_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - offsets, 8)]
    )
    np.add.at(
        hashes,
        word_idx,
        mix64(tail_chunks - offsets.astype(np.uint64) * GOLDEN_RATIO_64),
    )
    return hashes


def _bytes_with_trailing_space(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return get_byte_buffer(pc.binary_join_element_wise(texts, "", " "))


def _normalize_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = _bytes_with_trailing_space(pc.utf8_lower(texts))
    in_word = is_letter(data) | (data - np.uint8(ord("0")) < 10) | (data >= 0x80)
    # UTF-8 lead bytes for U+0080-00BF and U+2000-2FFF: spaces, quotes, dashes and symbols.
    for lead_byte, size in ((0xC2, 2), (0xE2, 3)):
        in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(size)] = False
    return data, in_word, offsets


def _decode_wide_code_points(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the UTF-8 code points at `starts`, returning 0 for those shorter than three bytes."""
    lead_byte, *rest = data.take(starts + np.arange(4)[:, None], mode="clip").astype(
        np.int32
    )
    code_points = (lead_byte & 15) << 12 | (rest[0] & 63) << 6 | rest[1] & 63
    return np.where(
        lead_byte >= 0xF0,
        code_points << 6 | rest[2] & 63,
        code_points * (lead_byte >= 0xE0),
    )


def _in_ranges(code_points: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    return ranges.searchsorted(code_points, "right") % 2 == 1


def _runs(data: np.ndarray, in_word: np.ndarray, text_offsets: np.ndarray) -> Words:
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2].copy()
    return Words(
        data,
        in_word,
        starts,
        boundaries[1::2] - starts,
        np.searchsorted(starts, text_offsets),
    )
