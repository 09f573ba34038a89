"""Score texts for toxicity with a string-kernel support vector machine.

A sentence is treated as a bag of words whose toxicity is that of its most toxic word. The SVM scores
words by their subsequences, so it also detects insults obfuscated with spaces, dots or an inserted
character.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulastat.llm.arrays import (
    get_byte_buffer,
    sliding_uint64_view,
    from_bytes,
    parent_row_indices,
    positions_in_row,
    run_starts,
    sigmoid,
)
from aulastat.llm.calibration import fit_logistic
from aulastat.llm.string_kernel import KernelMachine, fit_kernel_machine
from aulastat.llm.tasks import map_text_batches, apply_text_udf
from aulastat.llm.words import WordCache, Words, is_space, tokenize_alphanumeric
from aulastat.sinks import materialize

TOXICITY_THRESHOLD = 0.7

# Longer tokens are scored in chunks of this size.
_WORD_BYTES = 64
_NGRAM_BYTES = 5
_MISSPELT_WORDS = 300
_LABELS = ("toxic", "clean")
# A word is flagged only if its odds of occurring in a toxic text exceed the average word's by this
# factor. A lower odds ratio may be due to language or topic.
_SUSPECT_ODDS_RATIO = 4
# The null hypothesis is a benign word with this fraction of the baseline rate of clean occurrences.
_MIN_CLEAN_FRACTION = 0.75


@dataclass(frozen=True)
class ToxicityModel:
    """An SVM, and the logistic calibration that maps `_raw_toxicity_scores` to a probability."""

    machine: KernelMachine
    weights: np.ndarray
    intercept: float

    def score(self) -> Column:
        """Return the probability that `text` as a whole is toxic. A text without words scores 0."""
        margin_cache = _make_margin_cache(self.machine)

        def score_batch(texts: pa.Array) -> pa.Array:
            words = tokenize_alphanumeric(texts)
            scores = sigmoid(
                _raw_toxicity_scores(words, margin_cache) @ self.weights
                + self.intercept
            )
            return pa.array(scores * (np.diff(words.bounds) > 0))

        return apply_text_udf(score_batch, "double")


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_texts_per_class: int = 12_000,
    max_words: int = 200_000,
    max_positives: int = 2_000,
) -> ToxicityModel:
    """Train on the documents whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

    Texts may be single sentences or whole documents. All sentences of a clean text are clean. In
    a toxic text, a sentence is labelled toxic if it has a flagged word, which represents it as a
    positive example for the SVM. Up to `max_texts_per_class` texts are sampled by hash, from which
    the `max_words` most frequent words and `max_positives` most frequent positives are collected.

    Null labels are ignored, and conflicting ones count as toxic. Without examples of both classes,
    every text that has words scores 0.5.
    """
    sample = materialize(_sample_labelled_texts(documents, labels, max_texts_per_class))
    vocabulary, toxic_counts, clean_counts = _build_vocabulary(sample, max_words)
    word_scores = _word_toxicity_scores(vocabulary, toxic_counts, clean_counts)
    find_toxic_words = partial(
        _most_toxic_words, vocabulary=vocabulary, suspicion=word_scores
    )
    positive_counts = (
        map_text_batches(sample.where("toxic"), find_toxic_words, "word long")
        .groupBy("word")
        .count()
    )
    positive_counts = positive_counts.orderBy(F.desc("count"), "word").take(
        max_positives
    )
    positive_ids = np.array([row.word for row in positive_counts], np.int64)
    is_clean = (clean_counts > 0) & (word_scores <= 0)
    is_clean[positive_ids] = False
    positives, weights = _augment_with_insertions(
        vocabulary.take(positive_ids), toxic_counts[positive_ids]
    )
    return _calibrate_model(
        fit_kernel_machine(positives, weights, vocabulary.filter(is_clean)), sample
    )


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` from 0 to 1, and `predicted`: 1 if `score >= TOXICITY_THRESHOLD`, else 0.

    The score depends only on the text, so duplicate rows score the same and ids may be null. A null
    or empty text scores 0, empty input stays empty, and existing columns with these two names are
    overwritten.
    """
    scored = documents.withColumn("score", model.score())
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that `with_toxicity` predicts to be toxic, leaving the schema unchanged."""
    return documents.where(model.score() < TOXICITY_THRESHOLD)


def _sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int") > 0).alias("toxic")
    )
    toxic, clean = (
        labels.where(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (True, False)
    )
    sample = documents.select("doc_id", "text").join(
        F.broadcast(toxic.union(clean)), "doc_id"
    )
    return sample.select("text", "toxic").distinct()


def _build_vocabulary(
    sample: DataFrame, max_words: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the most frequent words and their independent occurrence counts in toxic and clean texts."""
    schema = (
        "word string, toxic long, clean long, toxic_settings long, clean_settings long"
    )
    counts = map_text_batches(sample, _word_counts, schema, "toxic").groupBy("word")
    counts = counts.agg(
        *(F.sum(label).alias(label) for label in _LABELS),
        *(
            F.bit_or(f"{label}_settings").alias(f"{label}_settings")
            for label in _LABELS
        ),
    )
    sorted_counts = counts.orderBy(
        F.desc(F.col("toxic") + F.col("clean")), F.xxhash64("word")
    )
    table = sorted_counts.limit(max_words).toArrow()

    def estimate_independent_counts(label: str) -> np.ndarray:
        # Cap counts by context diversity: duplicate texts repeat a word's neighbours and add no evidence.
        bitmaps = table[f"{label}_settings"].to_numpy().view(np.uint32).reshape(-1, 2)
        doc_freq = table[label].to_numpy()
        n_contexts = np.bitwise_count(bitmaps).min(axis=1).astype(int)
        return np.where(
            n_contexts > 24, doc_freq, np.minimum(doc_freq, n_contexts * 3 // 2)
        )

    return (
        table["word"].combine_chunks(),
        estimate_independent_counts("toxic"),
        estimate_independent_counts("clean"),
    )


def _word_counts(texts: pa.Array, toxic: pa.Array) -> dict:
    """Compute the document frequency and context bitmap of each word, per label.

    The bitmap records the word's hashed neighbours, with 32 bits for each side.
    """
    words = tokenize_alphanumeric(texts)
    encoded = words.strings().dictionary_encode()
    hashes = words.hashes()
    rows = words.owners()
    word_label_keys = (
        2 * encoded.indices.to_numpy().astype(np.int64) + np.asarray(toxic)[rows]
    )
    hash_bits = 1 << (hashes >> 59).view(np.int64)
    counts, bitmaps = np.zeros((2, 2 * len(encoded.dictionary)), np.int64)
    np.bitwise_or.at(
        bitmaps, word_label_keys, np.roll(hash_bits, 1) | np.roll(hash_bits, -1) << 32
    )
    pairs = np.sort(word_label_keys * len(texts) + rows)
    np.add.at(counts, pairs[run_starts(pairs)] // len(texts), 1)
    short_ids = np.flatnonzero(
        pc.binary_length(encoded.dictionary).to_numpy() <= _WORD_BYTES
    )
    columns = {"word": encoded.dictionary.take(short_ids)}
    for suffix, values in (("", counts), ("_settings", bitmaps)):
        columns |= {
            f"toxic{suffix}": values[2 * short_ids + 1],
            f"clean{suffix}": values[2 * short_ids],
        }
    return columns


def _word_toxicity_scores(
    words: pa.Array, toxic: np.ndarray, clean: np.ndarray
) -> np.ndarray:
    """Score each word's association with toxic texts. Scores above 0 are unlikely to be chance.

    A rare word that passes the odds ratio test inherits the score of its strongest byte n-gram, if
    higher, which pools evidence across words that share a stem.
    """
    baseline_odds = (toxic.sum() + 1) / (clean.sum() + 1)
    expected_clean_rate = _MIN_CLEAN_FRACTION / (1 + baseline_odds)

    def log_likelihood_ratio(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
        clean_rate = clean / (toxic + clean)
        ratio = toxic * np.log((1 - clean_rate) / (1 - expected_clean_rate) + 1e-12)
        ratio += clean * np.log(clean_rate / expected_clean_rate + 1e-12)
        return np.where(
            toxic > _SUSPECT_ODDS_RATIO * baseline_odds * clean, ratio, -np.inf
        )

    data, offsets = get_byte_buffer(pc.binary_join_element_wise("", words, "", " "))
    ngram_counts = np.maximum(0, np.diff(offsets) - _NGRAM_BYTES + 1)
    word_ids = parent_row_indices(ngram_counts)
    ngrams = (
        sliding_uint64_view(data)[offsets[word_ids] + positions_in_row(ngram_counts)]
        << 64 - 8 * _NGRAM_BYTES
    )
    ngram_ids = pa.array(ngrams).dictionary_encode().indices.to_numpy()
    ngram_scores = log_likelihood_ratio(
        np.bincount(ngram_ids, toxic[word_ids]), np.bincount(ngram_ids, clean[word_ids])
    )
    word_scores = log_likelihood_ratio(toxic, clean)
    has_high_odds = np.isfinite(word_scores)[word_ids]
    np.maximum.at(
        word_scores, word_ids[has_high_odds], ngram_scores[ngram_ids[has_high_odds]]
    )
    return word_scores - 0.5 * np.log(1 + len(ngram_scores))


def _most_toxic_words(
    texts: pa.Array, vocabulary: pa.Array, suspicion: np.ndarray
) -> dict:
    """Return the vocabulary index of the highest-scoring word in each toxic sentence.

    The only sentence of a toxic text must be toxic, so its word needs just a finite score rather
    than a positive one.
    """
    words = tokenize_alphanumeric(texts)
    word_ids = (
        pc.index_in(words.strings(), vocabulary)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    scores = np.append(suspicion, -np.inf)[word_ids]
    rows = words.owners()
    sentence_ends = np.flatnonzero(np.isin(words.data, list(b".!?\n")))
    sentence_ids = rows + np.searchsorted(sentence_ends, words.starts)
    top_indices = np.lexsort((-scores, sentence_ids))[run_starts(sentence_ids)]
    is_only_sentence = np.bincount(rows[top_indices])[rows[top_indices]] == 1
    return {
        "word": word_ids[
            top_indices[scores[top_indices] > np.where(is_only_sentence, -np.inf, 0)]
        ]
    }


def _augment_with_insertions(
    words: pa.Array, counts: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return examples and weights: the words, plus variants of the most frequent with `*` inserted."""
    originals = list(zip(words.to_pylist(), np.sqrt(counts)))
    misspelt = [
        (f"{word[:i]}*{word[i:]}", min(0.99, weight / len(word)))
        for word, weight in originals[:_MISSPELT_WORDS]
        for i in range(1, len(word))
    ]
    examples = dict(originals + misspelt)
    return pa.array(list(examples), pa.string()), np.array(list(examples.values()))


def _calibrate_model(svm: KernelMachine, sample: DataFrame) -> ToxicityModel:
    margin_cache = _make_margin_cache(svm)

    def extract_features(texts: pa.Array, toxic: pa.Array) -> dict:
        return {
            "evidence": _raw_toxicity_scores(
                tokenize_alphanumeric(texts), margin_cache
            ).tolist(),
            "toxic": toxic,
        }

    labelled_features = map_text_batches(
        sample, extract_features, "evidence array<double>, toxic boolean", "toxic"
    )
    rows = sorted(labelled_features.collect())
    features = np.array([row.evidence for row in rows]).reshape(-1, 3)
    return ToxicityModel(
        svm, *fit_logistic(features, np.array([row.toxic for row in rows]))
    )


def _make_margin_cache(svm: KernelMachine) -> WordCache:
    return WordCache(lambda words: pa.array(svm.margins(words)))


def _raw_toxicity_scores(words: Words, margin_cache: WordCache) -> np.ndarray:
    """Return three features in [0, 1] per text: its top two token scores and toxic token density."""
    tokens, rows = _candidate_tokens(words)
    scores = np.clip(margin_cache(tokens).to_numpy() + 0.5, 0, 1)
    nonzero = np.flatnonzero(scores)
    nonzero = nonzero[np.lexsort((-scores[nonzero], rows[nonzero]))]
    rank = positions_in_row(np.bincount(rows[nonzero]))
    lengths = np.diff(words.bounds)
    features = np.zeros((len(lengths), 3))
    features[rows[nonzero[rank < 2]], rank[rank < 2]] = scores[nonzero[rank < 2]]
    features[:, 2] = np.tanh(
        100 * np.bincount(rows, scores**2, len(lengths)) / (lengths + 50)
    )
    return features


def _candidate_tokens(words: Words) -> tuple[pa.Array, np.ndarray]:
    """Return the tokens to score, and the row index of each token's text.

    Tokens are the words themselves, plus concatenations of words separated only by punctuation
    ("id-iot") and of consecutive single letters ("i d i o t").
    """
    data, offsets = get_byte_buffer(words.strings())
    rows = words.owners()
    is_single_char = words.sizes == 1
    space_counts = np.cumsum(is_space(words.data), dtype=np.int32)[words.starts]
    is_group_start = np.ones(len(offsets), bool)
    is_group_start[1:-1] = (np.diff(space_counts) > 0) & ~(
        is_single_char[1:] & is_single_char[:-1] & (np.diff(rows) == 0)
    )
    group_starts = np.flatnonzero(is_group_start)
    is_multiword = np.diff(group_starts) > 1
    concatenated = from_bytes(data, offsets[group_starts]).filter(is_multiword)

    data, offsets = get_byte_buffer(
        pa.concat_arrays([from_bytes(data, offsets), concatenated])
    )
    rows = np.concatenate([rows, rows[group_starts[:-1][is_multiword]]])
    chunk_counts = (np.diff(offsets) + _WORD_BYTES - 1) // _WORD_BYTES
    chunk_starts = np.repeat(
        offsets[:-1], chunk_counts
    ) + _WORD_BYTES * positions_in_row(chunk_counts)
    return from_bytes(data, np.append(chunk_starts, offsets[-1])), np.repeat(
        rows, chunk_counts
    )
