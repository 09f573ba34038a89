"""A bitwise context-mixing language model in the style of the PAQ compressors.

A text is encoded as its lowercased words, each followed by a space, plus an end-of-text byte. Five
predictors count zeros and ones per hashed context: the previous one to four bytes (the short
contexts) and the current partial word. A logistic mixer with gated weight sets combines their
predictions, and an adaptive probability map (APM) refines the result.

The first three bytes of a word are its *prefix* (`opening` in the API). Within a prefix, the
partial word equals one of the short contexts, whose tables are available to every task. The
remaining bytes are the *suffix* (`ending`), where no context crosses the word boundary. Suffix
counts grow with the vocabulary and are stored in `word_tables`.

A byte and its contexts are packed into one 64-bit *event*, so duplicate events are computed once.
From the least significant byte, the layout is a three-byte hash of the partial word, four context
bytes and the target byte.
"""

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aulastat.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    get_byte_buffer,
    chunks,
    sliding_uint64_view,
    parent_row_indices,
    run_starts,
    sigmoid,
)

# Log2 of the hash table size for one to four bytes of context.
_TABLE_BITS = (16, 18, 19, 21)
_TABLE_OFFSETS = sizes_to_offsets([(1 << bits) + 256 for bits in _TABLE_BITS])
COUNTS_SHAPE = (int(_TABLE_OFFSETS[-1]), 2)
_NUM_PREDICTORS = len(_TABLE_BITS) + 1

_PAD, _END = "\t", "\n"
_CONTEXT_PREFIX = 3 * _PAD + " "
_BYTES_AT_ONCE = 1 << 16
_CHUNKS_PER_BATCH = 32
_EVENT_BATCH_SIZE = 2048
_TRAINING_BATCH_SIZE = 128
# Beyond this many gradient steps, more samples increase the batch size instead of the step count.
_STEPS = 2048
_CACHE_BITS = 21
_CACHE_ENTRY_DTYPE = np.dtype([("event", np.uint64), ("cost", np.float32)], align=True)
_CONFIDENCE_LEVELS = 8
# Maximum count for each of the word predictor's confidence levels, except the highest.
_WORD_LEVELS = np.array([0, 1, 2, 4, 10, 40, 300])
_LOGIT_LIMIT = 12
_LEAVE_ONE_OUT_COUNTS = np.eye(2, dtype=np.float32)
MIXER_SCHEMA = "cell long, value float, evidence double"

# Lookup tables by bit position and byte: the node id of the preceding bits, and the next bit. The
# nodes of each nibble are contiguous, so that their slots share a cache line.
_NIBBLE_NODES = (np.arange(16) + 16) >> np.arange(4, 0, -1)[:, None]
_NODES = np.vstack(
    [
        _NIBBLE_NODES.repeat(16, axis=1),
        np.tile(_NIBBLE_NODES, 16) + 15 * (1 + np.arange(256) // 16),
    ]
)
_BITS = ((np.arange(256) >> np.arange(7, -1, -1)[:, None]) & 1).astype(np.int8)
_CELLS = np.ascontiguousarray((2 * _NODES + _BITS).T)


def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the model's input bytes and text offsets. Each text starts with four context bytes."""
    words = pc.ascii_split_whitespace(
        pc.binary_join_element_wise(pc.ascii_lower(texts), "", " ")
    )
    normalized = pc.ascii_ltrim_whitespace(pc.binary_join(words, " "))
    return get_byte_buffer(
        pc.binary_join_element_wise(_CONTEXT_PREFIX, normalized, _END, "")
    )


def iter_events(
    data: np.ndarray, openings_only: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of positions and events (no word hashes) from `encode_texts` bytes."""
    for chunk in chunks(len(data) - len(_CONTEXT_PREFIX), _BYTES_AT_ONCE):
        window = data[chunk.start : chunk.stop + len(_CONTEXT_PREFIX)]
        mask = (window[4:] != ord(_PAD)) & (window[3:-1] != ord(_PAD))
        if openings_only:
            is_space = window == ord(" ")
            mask &= is_space[1:-3] | is_space[2:-2] | is_space[3:-1]
        positions = np.flatnonzero(mask)
        yield chunk.start + len(_CONTEXT_PREFIX) + positions, sliding_uint64_view(
            window
        )[positions] << 24


def count_bits(counts: np.ndarray, texts: pa.Array) -> None:
    """Update the short-context `counts` in place with every bit of the texts."""
    event_chunks = (
        events for _, events in iter_events(encode_texts(texts)[0], openings_only=False)
    )
    for events in _concat_chunks(event_chunks):
        events, frequencies = np.unique(events, return_counts=True)
        # Sorted events with the same target byte and short context are adjacent and can be merged.
        for predictor in reversed(range(len(_TABLE_BITS))):
            for chunk in chunks(len(events), 4 * _EVENT_BATCH_SIZE):
                cells = _CELLS.take((events[chunk] >> 56).view(np.int64), axis=0)
                cells += 2 * _context_base_slots(events[chunk], predictor)[:, None]
                increments = frequencies[chunk].astype(counts.dtype).repeat(8)
                np.add.at(counts.reshape(-1), cells.ravel(), increments)
            group_starts = run_starts(events >> 56 - 8 * predictor)
            events, frequencies = events[group_starts], np.add.reduceat(
                frequencies, group_starts
            )


def count_prefix_events(texts: pa.Array) -> Iterator[pa.Table]:
    """Yield each word-prefix `event` with its `count`, in tables of bounded size."""
    event_chunks = (
        events for _, events in iter_events(encode_texts(texts)[0], openings_only=True)
    )
    for events in _concat_chunks(event_chunks):
        events, frequencies = np.unique(events, return_counts=True)
        yield pa.table({"event": events.view(np.int64), "count": frequencies})


def confidence_levels(counts: np.ndarray) -> np.ndarray:
    """Return quantiles, over all counted bits, of the longest context's leave-one-out slot count.

    The thresholds adapt to the corpus because counts and hash collisions both grow with its size.
    """
    totals, num_slots = np.unique(
        counts[_TABLE_OFFSETS[-2] :].sum(-1), return_counts=True
    )
    cumulative_bits = np.cumsum(totals * num_slots)
    quantiles = np.geomspace(0.003, 0.7, _CONFIDENCE_LEVELS - 1)
    return np.maximum(
        0, totals[cumulative_bits.searchsorted(quantiles * cumulative_bits[-1])] - 1
    )


class Mixer:
    """A gated logistic mixer and an adaptive probability map, both trained online with AdaGrad.

    The gate selects weights by bit position and the confidence of the two longest contexts. The
    map adds a correction that depends on the preceding bits and is interpolated on the mixed logit.
    """

    RATE = 0.08

    def __init__(self):
        num_gates = 8 * _CONFIDENCE_LEVELS**2
        self.weights = np.full(
            (_NUM_PREDICTORS, num_gates), 1 / _NUM_PREDICTORS, np.float32
        )
        self.corrections = np.zeros(256 * (2 * _LOGIT_LIMIT + 2), np.float32)
        self._squares = np.ones_like(self.weights), np.ones_like(self.corrections)

    def logits(
        self,
        inputs: np.ndarray,
        confidence: np.ndarray,
        nodes: np.ndarray,
        labels: np.ndarray | None = None,
        sample_weight: np.ndarray | float = 1,
    ) -> np.ndarray:
        """Return the log odds that each bit is one. If `labels` are given, also train on them."""
        gates = (confidence[-1] * _CONFIDENCE_LEVELS + confidence[-2]) * 8 + np.arange(
            8
        )[:, None]
        mixed = (self.weights.take(gates, axis=1) * inputs).sum(axis=0)
        grid_position = np.clip(mixed, -_LOGIT_LIMIT, _LOGIT_LIMIT) + _LOGIT_LIMIT
        knots = nodes * (2 * _LOGIT_LIMIT + 2) + grid_position.astype(np.int64)
        frac = grid_position - np.floor(grid_position)
        refined = mixed + self.corrections[knots] * (1 - frac)
        refined += self.corrections[knots + 1] * frac
        if labels is not None:
            error = (labels - sigmoid(mixed)) * sample_weight
            for weights, sum_squares, input_logits in zip(
                self.weights, self._squares[0], inputs
            ):
                self._step(weights, sum_squares, gates, error * input_logits)
            knot_errors = (
                (labels - sigmoid(refined)) * sample_weight * np.stack([1 - frac, frac])
            )
            self._step(
                self.corrections,
                self._squares[1],
                np.stack([knots, knots + 1]),
                knot_errors,
            )
        return refined

    def evidence(self) -> np.ndarray:
        """Return accumulated squared gradients for weights (summed per gate), then corrections."""
        gate_totals = (self._squares[0] - 1).sum(axis=0)
        return np.append(np.tile(gate_totals, _NUM_PREDICTORS), self._squares[1] - 1)

    def assign(self, cells: np.ndarray, values: np.ndarray) -> None:
        """Set the weights and corrections at the flat indices `cells`, ordered as in `evidence`."""
        is_weight = cells < self.weights.size
        self.weights.flat[cells[is_weight]] = values[is_weight]
        self.corrections[cells[~is_weight] - self.weights.size] = values[~is_weight]

    def _step(
        self,
        values: np.ndarray,
        sum_squares: np.ndarray,
        cells: np.ndarray,
        neg_grads: np.ndarray,
    ) -> None:
        total_neg_grad = np.bincount(cells.ravel(), neg_grads.ravel(), len(values))
        sum_squares += total_neg_grad**2
        values += self.RATE * total_neg_grad / np.sqrt(sum_squares)


class MixerTrainer:
    """Trains mixers on events from the same corpus that produced `counts`.

    Each event is predicted from leave-one-out counts, so the mixer weights reflect how the
    predictors would perform on unseen text.
    """

    def __init__(self, counts: np.ndarray):
        thresholds = confidence_levels(counts)
        self._states = np.stack(
            [
                _encode_table_states(counts, thresholds, held_out)
                for held_out in _LEAVE_ONE_OUT_COUNTS
            ],
            axis=1,
        )

    def __call__(
        self,
        events: np.ndarray,
        frequencies: np.ndarray,
        get_word_counts: Callable[[slice], np.ndarray] | None = None,
    ) -> pa.Table:
        """Train a mixer on distinct `events` and return its parameters as `MIXER_SCHEMA` rows.

        Events are weighted by their `frequencies`, and frequent ones are spread over many steps.
        For suffix events, `get_word_counts(chunk)` returns the word predictor's counts, indexed by
        `[bit position, event, bit]`.
        """
        if get_word_counts is not None:
            word_states = np.empty((len(events), 8), np.int16)
            for chunk in chunks(len(events), 8 * _EVENT_BATCH_SIZE):
                bits = _BITS.take((events[chunk] >> 56).view(np.int64), axis=1)
                word_states[chunk] = _encode_state(
                    get_word_counts(chunk) - _LEAVE_ONE_OUT_COUNTS[bits], _WORD_LEVELS
                ).T
        scale = max(
            1, frequencies.sum() / max(len(events), _STEPS * _TRAINING_BATCH_SIZE)
        )
        repeats = np.ceil(frequencies / scale).astype(np.int64)
        sample_weight = np.float32(frequencies / (repeats * scale))
        mixer = Mixer()
        sample_indices = np.random.default_rng(0).permutation(
            parent_row_indices(repeats)
        )
        for chunk in chunks(
            len(sample_indices),
            max(_TRAINING_BATCH_SIZE, len(sample_indices) // _STEPS),
        ):
            batch = sample_indices[chunk]
            slots, nodes, bits = _expand_events(events[batch])
            states = self._states.take(2 * slots + bits)
            word = (
                _word_prefix_states(states, events[batch])
                if get_word_counts is None
                else word_states[batch].T
            )
            mixer.logits(
                *_decode_states(states, word), nodes, bits, sample_weight[batch]
            )
        params = np.append(mixer.weights, mixer.corrections)
        evidence = scale * mixer.evidence().astype(float)
        return pa.table(
            {"cell": np.arange(len(params)), "value": params, "evidence": evidence}
        )


class ContextMixingModel:
    """Scores text using short-context `counts` and separate word prefix and suffix mixers."""

    def __init__(self, counts: np.ndarray, opening_mixer: Mixer, ending_mixer: Mixer):
        self._states = _encode_table_states(counts, confidence_levels(counts))
        self._opening_mixer = opening_mixer
        self._ending_mixer = ending_mixer
        self._memo = None

    def opening_bits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's bit cost for word prefixes and end byte, and its total byte count."""
        data, offsets = encode_texts(texts)
        costs = np.zeros(len(data), np.float32)
        for positions, events in iter_events(data, openings_only=True):
            costs[positions] = self._remembered_costs(events)
        return np.add.reduceat(costs, offsets[:-1], dtype=np.float64), np.diff(
            offsets
        ) - len(_CONTEXT_PREFIX)

    def costs(
        self, events: np.ndarray, word_counts: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each event's cost in bits, as a suffix if given `word_counts`, else a prefix."""
        costs = np.empty(len(events), np.float32)
        for chunk in chunks(len(events), _EVENT_BATCH_SIZE):
            slots, nodes, bits = _expand_events(events[chunk])
            states = self._states.take(slots)
            if word_counts is None:
                mixer = self._opening_mixer
                word = _word_prefix_states(states, events[chunk])
            else:
                mixer = self._ending_mixer
                word = _encode_state(word_counts[:, chunk], _WORD_LEVELS)
            logits = np.clip(
                mixer.logits(*_decode_states(states, word), nodes), -20, 20
            )
            costs[chunk] = sum(np.log2(1 + np.exp(logits * (1 - 2 * bits))))
        return costs

    def _remembered_costs(self, events: np.ndarray) -> np.ndarray:
        """Look up event costs in a direct-mapped cache, computing and storing any misses."""
        if self._memo is None:
            self._states = (
                self._states.copy()
            )  # Unlike an unpickled array, a copy gets huge pages.
            self._memo = np.zeros(1 << _CACHE_BITS, _CACHE_ENTRY_DTYPE)
        slots = (events * GOLDEN_RATIO_64 >> 64 - _CACHE_BITS).view(np.int64)
        entries = self._memo.take(slots)
        misses = np.flatnonzero(entries["event"] != events)
        entries["event"][misses], entries["cost"][misses] = events[misses], self.costs(
            events[misses]
        )
        self._memo.put(slots[misses], entries.take(misses))
        return entries["cost"]


def _encode_table_states(
    counts: np.ndarray, thresholds: np.ndarray, held_out: np.ndarray | int = 0
) -> np.ndarray:
    count_chunks = (
        np.maximum(0, counts[chunk] - held_out)
        for chunk in chunks(len(counts), 1 << 18)
    )
    return np.concatenate([_encode_state(chunk, thresholds) for chunk in count_chunks])


def _encode_state(counts: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Pack zero and one counts into 16 bits: log odds in steps of 1/256 and a confidence level."""
    zeros, ones = counts[..., 0], counts[..., 1]
    log_odds = np.clip(
        np.log((ones + 0.25) / (zeros + 0.25)), -_LOGIT_LIMIT, _LOGIT_LIMIT
    )
    confidence = np.searchsorted(thresholds, zeros + ones)
    return (np.rint(256 * log_odds) * _CONFIDENCE_LEVELS + confidence).astype(np.int16)


def _word_prefix_states(states: np.ndarray, events: np.ndarray) -> np.ndarray:
    """Return word predictor states for prefixes: the short context starting at the last space."""
    is_first, is_second = (events >> shift & 255 == ord(" ") for shift in (48, 40))
    return np.where(is_first, states[0], np.where(is_second, states[1], states[2]))


def _decode_states(
    short: np.ndarray, word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    states = np.concatenate([short, word[None]])
    return (states // _CONFIDENCE_LEVELS) * np.float32(
        1 / 256
    ), states & _CONFIDENCE_LEVELS - 1


def _expand_events(events: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return slots `[predictor, bit position, event]`, and nodes and bits `[position, event]`."""
    base_slots = np.stack(
        [
            _context_base_slots(events, predictor)
            for predictor in range(len(_TABLE_BITS))
        ]
    )
    target_bytes = (events >> 56).view(np.int64)
    nodes = _NODES.take(target_bytes, axis=1)
    return base_slots[:, None] + nodes, nodes, _BITS.take(target_bytes, axis=1)


def _context_base_slots(events: np.ndarray, predictor: int) -> np.ndarray:
    """Return the first slot of each event's context in a predictor's hash table."""
    context = events << 8 >> 56 - 8 * predictor
    hashed = context * GOLDEN_RATIO_64 >> 64 - _TABLE_BITS[predictor]
    return hashed.view(np.int64) + _TABLE_OFFSETS[predictor]


def _concat_chunks(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    return (
        np.concatenate([first, *islice(arrays, _CHUNKS_PER_BATCH)]) for first in arrays
    )
