"""Statistical tests of whether tokens were sampled uniformly at random from their alphabet."""

import math
import string

import numpy as np

from aulastat.llm.arrays import sizes_to_offsets, parent_row_indices

# Alphabets used to encode keys, ordered from smallest to largest.
ENCODINGS = {
    "decimal": string.digits,
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": "234567" + string.ascii_uppercase,
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_letters,
    "base64": string.digits + string.ascii_letters + "+/",
    "base64url": string.digits + string.ascii_letters + "-_",
}

_ALPHABETS = list(ENCODINGS.values())
_SIZES = np.array([len(alphabet) for alphabet in _ALPHABETS])
_SYMBOL_VALUES = np.array(
    [[alphabet.find(chr(byte)) for byte in range(128)] for alphabet in _ALPHABETS]
)
# Character classes: 0 = digits and punctuation, 1 = lowercase, 2 = uppercase.
_CHAR_CLASSES = np.array(
    [chr(byte).islower() + 2 * chr(byte).isupper() for byte in range(128)]
)
_CHAR_CLASS_PROPORTIONS = (
    (_SYMBOL_VALUES >= 0) @ np.eye(3)[_CHAR_CLASSES] / _SIZES[:, None]
)
_ENCODING_BITS = (1 << np.arange(len(_ALPHABETS))) @ (_SYMBOL_VALUES >= 0)


class Tokens:
    """Non-empty ASCII tokens, each with an inferred `encoding` and a maximum entropy in `bits`.

    The encoding is the smallest alphabet containing all of the token's characters. Letter-only
    tokens are treated as base62, since nothing distinguishes them from words. A token that fits no
    alphabet has zero bits. Each test returns one p-value per token; small values are evidence
    against randomness.
    """

    def __init__(self, tokens: list[str]):
        data = np.frombuffer("".join(tokens).encode("ascii"), np.uint8)
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self._owner = parent_row_indices(self.sizes)
        self._classes = _CHAR_CLASSES[data]
        self._class_counts = np.stack(
            [self._sums(self._classes == char_class) for char_class in range(3)], 1
        )
        offsets = sizes_to_offsets(self.sizes)
        self._next = np.arange(
            1, len(data) + 1
        )  # Wraps around at the end of each token.
        self._next[offsets[1:] - 1] = offsets[:-1]

        encoding_masks = np.bitwise_and.reduceat(_ENCODING_BITS[data], offsets[:-1])
        is_compatible = (encoding_masks[:, None] >> np.arange(len(_SIZES))) & 1 == 1
        is_compatible &= (self._class_counts[:, :1] > 0) | (_SIZES >= 62)
        self.encoding = np.where(
            is_compatible.any(axis=1), is_compatible.argmax(axis=1), len(_SIZES) - 1
        )
        self.bits = (
            is_compatible.any(axis=1) * self.sizes * np.log2(_SIZES[self.encoding])
        )
        self._values = _SYMBOL_VALUES[self.encoding[self._owner], data] % 64

    def p_values(self) -> np.ndarray:
        """Combine the p-values of all tests using Fisher's method."""
        test_p_values = (
            self.uniformity(),
            self.class_balance(),
            self.runs(),
            self.serial_correlation(),
        )
        neg_log_sum = -np.log(np.maximum(test_p_values, 1e-30)).sum(axis=0)
        series = sum(
            neg_log_sum**power / math.factorial(power)
            for power in range(len(test_p_values))
        )
        return np.exp(-neg_log_sum) * series

    def uniformity(self) -> np.ndarray:
        """Run a two-sided chi-squared test for symbol counts that are too skewed or too uniform."""
        cells, counts = np.unique(self._owner * 64 + self._values, return_counts=True)
        sum_squares = np.bincount(cells // 64, counts**2, len(self.sizes))
        alphabet_sizes = _SIZES[self.encoding]
        tail = _chi_squared_tail(
            alphabet_sizes * sum_squares / self.sizes - self.sizes, alphabet_sizes - 1
        )
        return np.minimum(tail / 0.8, (1 - tail) / 0.2)

    def class_balance(self) -> np.ndarray:
        """Run a chi-squared test on character class counts, which retains power on short tokens."""
        expected = _CHAR_CLASS_PROPORTIONS[self.encoding] * self.sizes[:, None]
        statistic = (
            (self._class_counts - expected) ** 2 / np.maximum(expected, 1e-9)
        ).sum(axis=1)
        return _chi_squared_tail(
            statistic, np.maximum(1, (expected > 0).sum(axis=1) - 1)
        )

    def runs(self) -> np.ndarray:
        """Apply a runs test, comparing character class transitions with a random permutation."""
        proportions = self._class_counts / self.sizes[:, None]
        sum_squares = (proportions**2).sum(axis=1)
        sum_cubes = (proportions**3).sum(axis=1)
        expected = (1 - sum_squares) * self.sizes**2 / np.maximum(1, self.sizes - 1)
        variance = self.sizes * (sum_squares + sum_squares**2 - 2 * sum_cubes)
        transitions = self._sums(self._classes != self._classes[self._next])
        deviation = np.maximum(0, np.abs(transitions - expected) - 0.5)
        return _erfc(deviation / np.sqrt(2 * np.maximum(variance, 1e-9)))

    def serial_correlation(self) -> np.ndarray:
        """Test for lag-1 autocorrelation in the symbol values."""
        centred = self._values - (self._sums(self._values) / self.sizes)[self._owner]
        sum_squares = np.maximum(self._sums(centred**2), 1e-9)
        correlation = self._sums(centred * centred[self._next]) / sum_squares
        deviation = np.abs(correlation + 1 / np.maximum(1, self.sizes - 1))
        return _erfc(deviation * np.sqrt(self.sizes / 2))

    def _sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._owner, values, len(self.sizes))


def _erfc(values: np.ndarray) -> np.ndarray:
    return np.fromiter(map(math.erfc, values.tolist()), float, len(values))


def _chi_squared_tail(statistic: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Approximate the chi-squared survival function with the Wilson-Hilferty transformation."""
    variance = 2 / (9 * dof)
    return 0.5 * _erfc(
        (np.cbrt(statistic / dof) - 1 + variance) / np.sqrt(2 * variance)
    )
