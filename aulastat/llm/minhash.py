"""Text shingling and one-permutation MinHash signatures.

Shingle sets are ragged arrays of 64-bit hashes, stored as flat values plus per-set offsets.
"""

import numpy as np
import pyarrow as pa

from aulastat.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    from_bytes,
    mix64,
    parent_row_indices,
    positions_in_row,
)
from aulastat.llm.words import tokenize_whitespace

_EMPTY = np.iinfo(np.uint64).max


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct word n-grams, and the per-text offsets.

    A text with at least one word but fewer than `shingle_size` produces a single shingle.
    """
    words = tokenize_whitespace(texts)
    lengths = np.diff(words.bounds)
    padded_offsets = sizes_to_offsets(lengths + shingle_size)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[np.arange(words.bounds[-1]) + shingle_size * words.owners()] = words.hashes()
    rolling_hashes = padded.copy()
    for step in range(1, shingle_size):
        rolling_hashes[:-step] = (
            rolling_hashes[:-step] * GOLDEN_RATIO_64 + padded[step:]
        )

    counts = np.maximum(lengths - shingle_size + 1, np.minimum(lengths, 1))
    shingles = mix64(
        rolling_hashes[
            np.repeat(padded_offsets[:-1], counts) + positions_in_row(counts)
        ]
    )
    offsets = sizes_to_offsets(counts)
    for shingle_set in np.split(shingles, offsets[1:-1]):
        shingle_set.sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], sizes_to_offsets(is_first[:-1])[offsets]


def fingerprints(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a 16-byte fingerprint per set. Identical sets have identical fingerprints."""
    checksums = [
        np.diff(sizes_to_offsets(hashes.view(np.int64))[offsets])
        for hashes in (shingles, mix64(shingles))
    ]
    return from_bytes(
        np.stack(checksums, axis=1).ravel(), 16 * np.arange(len(offsets)), pa.binary()
    )


def signatures(shingles: np.ndarray, offsets: np.ndarray, bins: int) -> np.ndarray:
    """Compute each set's signature: the minimum hash in each of `bins` parts of the hash range.

    One hash per shingle thus replaces `bins` permutations. Empty bins are filled using
    Shrivastava's optimal densification: each probes the other bins in its own random order, which
    is the same for all sets, and copies the first non-empty one. Two sets then agree in any bin
    with a probability equal to their Jaccard similarity.
    """
    sizes = np.diff(offsets)
    bin_indices = ((shingles >> 32) * np.uint64(bins) >> 32).view(np.int64)
    min_hashes = np.full((len(sizes), bins), _EMPTY, np.uint64)
    np.minimum.at(
        min_hashes.reshape(-1), parent_row_indices(sizes) * bins + bin_indices, shingles
    )

    dense = min_hashes.copy()
    row, column = np.nonzero((min_hashes == _EMPTY) & (sizes > 0)[:, None])
    probe_keys = mix64(
        np.arange(1, bins * bins + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    ).reshape(bins, bins)
    for source_bins in np.argsort(probe_keys, axis=0):
        dense[row, column] = copied = min_hashes[row, source_bins[column]]
        row = row[copied == _EMPTY]
        column = column[copied == _EMPTY]
    return dense


def band_keys(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH bucket key per set and band, hashing the band index and its signature slice."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for min_hashes in signature.reshape(len(signature), num_bands, -1).transpose(
        2, 0, 1
    ):
        keys = mix64(keys * GOLDEN_RATIO_64 + min_hashes)
    return keys.view(np.int64)
