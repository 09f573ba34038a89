"""A support vector machine on the gap-weighted subsequence kernel, with Nyström landmarks.

The kernel measures similarity by the short byte subsequences two strings share. Each skipped byte
scales a match by `DECAY`, so an inserted character weakens the match but does not break it.
Occurrences with more than `MAX_GAPS` gaps are pruned, so a string's subsequences can be enumerated.
The trained model then reduces to one weight per subsequence, and scoring needs no landmarks.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aulastat.llm.arrays import (
    GOLDEN_RATIO_64,
    get_byte_buffer,
    chunks,
    parent_row_indices,
    positions_in_row,
    run_starts,
)

SUBSEQUENCE_LENGTHS = (3, 4)
MAX_GAPS = 2
DECAY = 0.8

_FEATURE_BITS = 22
_STRING_BATCH_SIZE = 512
_PATTERNS = [
    (0, *rest)
    for length in SUBSEQUENCE_LENGTHS
    for rest in combinations(range(1, length + MAX_GAPS), length - 1)
]


@dataclass(frozen=True)
class Subsequences:
    """The L2-normalised feature vectors of `count` strings, as a sparse matrix in COO format."""

    count: int
    rows: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Subsequences":
        """Extract hashed subsequence features, padding strings with spaces to mark their boundaries."""
        data, offsets = get_byte_buffer(
            pc.binary_join_element_wise("", strings, "", " ")
        )
        parent_rows = parent_row_indices(np.diff(offsets))
        remaining_bytes = offsets[1:][parent_rows] - np.arange(len(data))
        # Sort by remaining bytes, descending, so the positions where a pattern fits form a prefix.
        positions = np.argsort(-remaining_bytes)
        row_bits = parent_rows[positions].astype(np.uint64) << _FEATURE_BITS + 2
        lookahead = data.take(
            positions + np.arange(SUBSEQUENCE_LENGTHS[-1] + MAX_GAPS)[:, None],
            mode="clip",
        )
        keys = []
        for pattern in _PATTERNS:
            hashes = np.zeros(
                np.count_nonzero(remaining_bytes > pattern[-1]), np.uint64
            )
            for shift in pattern:
                hashes = (hashes + lookahead[shift, : len(hashes)]) * GOLDEN_RATIO_64
            gaps = pattern[-1] + 1 - len(pattern)
            keys.append(
                row_bits[: len(hashes)] | hashes >> 64 - _FEATURE_BITS << 2 | gaps
            )
        keys = np.sort(np.concatenate(keys)).view(np.int64)
        group_starts = run_starts(keys >> 2)
        weights = np.add.reduceat((DECAY ** np.arange(4))[keys & 3], group_starts)
        flat_indices = keys[group_starts] >> 2
        rows = flat_indices >> _FEATURE_BITS
        features = flat_indices & (1 << _FEATURE_BITS) - 1
        norms = np.sqrt(np.bincount(rows, weights**2))
        return cls(len(strings), rows, features, weights / norms[rows])

    def combined(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the sum of these vectors weighted by `coefficients`, as a dense vector."""
        weights = self.weights * coefficients[self.rows]
        return np.bincount(self.features, weights, 1 << _FEATURE_BITS).astype(
            np.float32
        )


def kernel_matrix(strings: pa.Array, landmarks: Subsequences) -> np.ndarray:
    """Compute the normalised kernel of every string with every landmark, using an inverted index."""
    order = np.argsort(landmarks.features)
    posting_counts = np.bincount(
        landmarks.features, minlength=1 << _FEATURE_BITS
    ).astype(np.int32)
    posting_ends = np.cumsum(posting_counts, dtype=np.int32)
    kernel = np.empty((len(strings), landmarks.count), np.float32)
    for chunk in chunks(len(strings), 128):
        vectors = Subsequences.of(strings[chunk])
        match_counts = posting_counts[vectors.features]
        left = parent_row_indices(match_counts)
        right = order[
            posting_ends[vectors.features][left] - 1 - positions_in_row(match_counts)
        ]
        flat_indices = vectors.rows[left] * landmarks.count + landmarks.rows[right]
        products = vectors.weights[left] * landmarks.weights[right]
        kernel[chunk].flat = np.bincount(
            flat_indices, products, vectors.count * landmarks.count
        )
    return kernel


@dataclass(frozen=True)
class KernelMachine:
    """A trained SVM in primal form, with one weight per subsequence."""

    weights: np.ndarray
    bias: float

    def margins(self, strings: pa.Array) -> np.ndarray:
        """Return decision values: about 1 or more for positives, about -1 or less for negatives."""
        margins = np.empty(len(strings))
        for chunk in chunks(len(strings), _STRING_BATCH_SIZE):
            vectors = Subsequences.of(strings[chunk])
            terms = vectors.weights * self.weights[vectors.features]
            margins[chunk] = np.bincount(vectors.rows, terms, vectors.count)
        return margins + self.bias


def fit_kernel_machine(
    positives: pa.Array,
    positive_weights: np.ndarray,
    negatives: pa.Array,
    max_landmarks: int = 768,
    cost: float = 10.0,
    n_passes: int = 3,
    n_hard_negatives: int = 2_000,
) -> KernelMachine:
    """Train an SVM on positive and negative strings. Positives must be sorted by descending weight.

    Most negatives are easy, so training uses hard negative mining: each pass adds only the
    `n_hard_negatives` that the current model scores highest. Up to half the landmarks are positives
    of weight 1 or more, and the rest are the hardest negatives.
    """
    prototypes = positives.filter(positive_weights >= 1)[: max_landmarks // 2]
    svm = KernelMachine(
        Subsequences.of(prototypes).combined(np.ones(len(prototypes))), -1.0
    )
    negative_indices = np.arange(min(n_hard_negatives, len(negatives)))
    for _ in range(n_passes if len(positives) else 0):
        hard_indices = np.argsort(-svm.margins(negatives), kind="stable")[
            :n_hard_negatives
        ]
        negative_indices = np.union1d(negative_indices, hard_indices)
        examples = pa.concat_arrays([positives, negatives.take(negative_indices)])
        labels = np.repeat([1.0, -1.0], [len(positives), len(negative_indices)])
        landmark_strings = pa.concat_arrays(
            [
                prototypes,
                negatives.take(hard_indices[: max_landmarks - len(prototypes)]),
            ]
        )
        costs = cost * np.concatenate(
            [positive_weights, np.ones(len(negative_indices))]
        )
        svm = _fit_on_landmarks(examples, labels, costs, landmark_strings)
    return svm


def _fit_on_landmarks(
    examples: pa.Array,
    labels: np.ndarray,
    costs: np.ndarray,
    landmark_strings: pa.Array,
) -> KernelMachine:
    """Fit a linear SVM on the Nyström features K(x, landmarks) K(landmarks, landmarks)^-1/2."""
    landmarks = Subsequences.of(landmark_strings)
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel_matrix(landmark_strings, landmarks)
    )
    whitening = eigenvectors[:, eigenvalues > 1e-3] / np.sqrt(
        eigenvalues[eigenvalues > 1e-3]
    )
    weights = _minimize_squared_hinge(
        kernel_matrix(examples, landmarks) @ whitening, labels, costs
    )
    return KernelMachine(landmarks.combined(whitening @ weights), -1.0)


def _minimize_squared_hinge(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Run Newton's method: solve least squares on margin violators until the active set is stable.

    The bias is fixed at -1, so a string unlike any training example is classified as negative.
    """
    active = np.ones(len(labels), bool)
    scales = np.sqrt(costs, dtype=np.float32)
    for _ in range(30):
        rows = features[active] * scales[active, None]
        targets = ((labels + 1) * scales)[active]
        hessian = rows.T @ rows + np.eye(features.shape[1])
        weights = np.linalg.solve(hessian, rows.T @ targets.astype(np.float32)).astype(
            np.float32
        )
        violators = labels * (features @ weights - 1) < 1
        if (violators == active).all():
            break
        active = violators
    return weights
