"""Text likelihood scoring with a context-mixing language model and a unigram baseline.

Texts are split on ASCII whitespace and A-Z is lowercased. Each row is scored in full and
independently, so duplicate rows get the same score and ids are ignored. A null text is treated as
empty and still has an end token. Empty input gives empty output. Result columns overwrite existing
columns of the same name. Without training texts, all tokens are unknown and all bytes are equally
likely.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from math import ceil, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulastat.llm.arrays import sizes_to_offsets
from aulastat.llm.context_mixing import (
    COUNTS_SHAPE,
    MIXER_SCHEMA,
    ContextMixingModel,
    Mixer,
    MixerTrainer,
    count_bits,
    count_prefix_events,
)
from aulastat.llm.tasks import (
    prepare_udf_text,
    apply_text_udf,
    cache_per_worker,
    slices,
    sum_over_texts,
)
from aulastat.llm.word_tables import WordTables, count_suffixes, group_by_shard
from aulastat.llm.words import WordIndex, tokenize_whitespace
from aulastat.operators.sizes import with_join_hint
from aulastat.operators.skew import skew_aware_join
from aulastat.sinks import materialize

SMOOTHING = 0.1

# End-of-text marker. It cannot collide with a word, since words never contain whitespace.
_END_TOKEN = "\n"
_TOKEN_COUNTS_SCHEMA = "word string, count long"
_SLICES_PER_COUNT = 24
_COMMON_WORD_BYTES = 64
_TEXT_STATS_SCHEMA = (
    "tokens long, known long, gain double, rare array<string>, bits double, bytes long"
)


@dataclass(frozen=True)
class LanguageModel:
    """The `mixing` model, sent to every task, and the `words` tables, which grow with the corpus."""

    mixing: ContextMixingModel
    words: WordTables


def count_tokens(training: DataFrame, other_docs: DataFrame | None = None) -> DataFrame:
    """Return each `word` in either input, including the end token, with its `count` in `training`."""

    def count_per_partition(documents: DataFrame) -> DataFrame:
        return documents.select(prepare_udf_text()).mapInArrow(
            _count_batch_tokens, _TOKEN_COUNTS_SCHEMA
        )

    tokens = count_per_partition(training)
    if other_docs is not None:
        tokens = tokens.union(
            count_per_partition(other_docs).withColumn("count", F.lit(0))
        )
    return materialize(tokens.groupBy("word").agg(F.sum("count").alias("count")))


def fit_language_model(
    training: DataFrame,
    vocabulary: DataFrame | None = None,
    shard_keys: int = 1 << 19,
) -> LanguageModel:
    """Compute bit counts and train the mixers, both on all `training` texts.

    Identical events are aggregated and partitioned into shards, one per `shard_keys` keys. Each
    shard trains a mixer online, and the mixers are averaged. Pass `vocabulary` to reuse an existing
    `count_tokens` result for these texts.
    """
    counts = sum_over_texts(training, count_bits, COUNTS_SHAPE, np.uint32)
    vocabulary = count_tokens(training) if vocabulary is None else vocabulary
    words = count_suffixes(vocabulary.where("count > 0"), shard_keys)
    get_trainer = cache_per_worker(MixerTrainer(counts))
    mixers = _train_prefix_mixers(training, get_trainer, shard_keys), words.mixers(
        get_trainer
    )
    return LanguageModel(
        ContextMixingModel(counts, *map(_average_mixers, mixers)), words
    )


def score_texts(
    documents: DataFrame,
    training: DataFrame | Column,
    model: LanguageModel | None = None,
    common_words: int = 400_000,
) -> DataFrame:
    """Score each document with models learned from `training`, and drop the `text` column.

    `score` is the log10 probability of the text under `model`, which is fitted here if not given,
    and `bits_per_byte` is its cross-entropy. `base_score` is the unigram baseline: the sum, over
    the text's `n_tokens`, of log10 of each token's smoothed frequency among all `train_tokens`.
    `n_known` counts the text's tokens that were seen in training. Up to `common_words` frequent
    tokens are looked up map-side. The rest use a shuffle join, so the vocabulary can be any size.

    `training` is either a DataFrame or a filter condition on `documents`, which saves a pass.
    """
    other_docs = documents
    if isinstance(training, Column):
        training, other_docs = documents.where(training), documents.where(
            ~training.eqNullSafe(True)
        )
    vocabulary = count_tokens(training, other_docs)
    model = model or fit_language_model(training, vocabulary)
    vocabulary = materialize(model.words.with_ending_bits(vocabulary, model.mixing))
    total_tokens, vocab_size, frequent_words = _summarize_vocabulary(
        vocabulary.where("count > 0"), common_words
    )
    common = _CommonWords(frequent_words.toArrow())

    stats_col = apply_text_udf(
        partial(_compute_text_stats, model=model.mixing, common=common),
        _TEXT_STATS_SCHEMA,
    ).alias("tally")
    row = F.struct("*").withField("text", F.lit(0)).alias("row")
    key = F.monotonically_increasing_id().alias("key")
    text_stats = materialize(documents.select(row, stats_col, key))
    rare_words = text_stats.select("key", F.explode("tally.rare").alias("word"))
    rare_stats = _aggregate_rare_words(rare_words, vocabulary)

    def combine_stat(name: str) -> Column:
        return F.col(f"tally.{name}") + F.zeroifnull(name)

    unknown_log_prob = log10(SMOOTHING / (total_tokens + SMOOTHING * (vocab_size + 1)))
    scored_row = (
        F.col("row")
        .withField("n_tokens", F.col("tally.tokens"))
        .withField("n_known", combine_stat("known"))
        .withField("train_tokens", F.lit(total_tokens).cast("long"))
        .withField(
            "base_score",
            F.col("tally.tokens") * unknown_log_prob + combine_stat("gain"),
        )
        .withField("score", -combine_stat("bits") * log10(2))
        .withField("bits_per_byte", combine_stat("bits") / F.col("tally.bytes"))
    )
    scored_docs = text_stats.join(rare_stats, "key", "left").select(
        scored_row.alias("row")
    )
    return scored_docs.select("row.*").drop("text")


class _CommonWords:
    """Lookup by `index` position of each word's log10 `gain` over an unknown word and suffix `bits`."""

    def __init__(self, words: pa.Table):
        words = words.sort_by([("count", "descending"), ("word", "ascending")])
        self.index = WordIndex(words["word"].combine_chunks())
        self.gain = np.append(0, np.log10(1 + words["count"].to_numpy() / SMOOTHING))
        self.bits = np.append(0, words["bits"].to_numpy())


def _train_prefix_mixers(
    training: DataFrame, get_trainer: Callable[[], MixerTrainer], shard_keys: int
) -> DataFrame:
    """Train one mixer per shard of the distinct prefix events and return the mixers' cells."""

    def count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = (
            table
            for (texts,) in slices(batches)
            for table in count_prefix_events(texts)
        )
        return _sum_counts_by_key(tables, "event")

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("event")
        return get_trainer()(
            shard["event"].to_numpy().view(np.uint64), shard["count"].to_numpy()
        )

    events = training.select(prepare_udf_text()).mapInArrow(
        count_events, "event long, count long"
    )
    events = materialize(events.groupBy("event").agg(F.sum("count").alias("count")))
    num_shards = max(1, ceil(events.count() / shard_keys))
    events = events.withColumn("shard", F.pmod(F.xxhash64("event"), F.lit(num_shards)))
    return group_by_shard(events, num_shards).applyInArrow(train_shard, MIXER_SCHEMA)


def _average_mixers(mixers: DataFrame) -> Mixer:
    """Average the mixers cell by cell, weighting each by its training evidence for that cell."""
    weighted_mean = F.sum(F.col("value") * F.col("evidence")) / F.sum("evidence")
    cells = mixers.where("evidence > 0").groupBy("cell").agg(weighted_mean).toArrow()
    mixer = Mixer()
    mixer.assign(*(column.to_numpy() for column in cells.columns))
    return mixer


def _aggregate_rare_words(rare_words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Aggregate the rare words' contributions to `known`, `gain` and `bits` per `key`."""
    return (
        skew_aware_join(rare_words, with_join_hint(vocabulary), "word")
        .groupBy("key")
        .agg(
            F.count_if(F.col("count") > 0).alias("known"),
            F.sum(F.log10(1 + F.col("count") / SMOOTHING)).alias("gain"),
            F.sum("bits").alias("bits"),
        )
    )


def _summarize_vocabulary(
    vocabulary: DataFrame, common_words: int
) -> tuple[int, int, DataFrame]:
    """Return the total token count, the vocabulary size and the most frequent words.

    Words are taken from as many whole log-frequency buckets as fit within `common_words`.
    """
    freq_bucket = F.floor(4 * F.log2("count"))
    histogram = (
        vocabulary.groupBy(freq_bucket).agg(F.count("*"), F.sum("count")).collect()
    )
    total_tokens, vocab_size, min_bucket = 0, 0, None
    for bucket, num_words, num_tokens in sorted(histogram, reverse=True):
        total_tokens = total_tokens + num_tokens
        vocab_size = vocab_size + num_words
        min_bucket = bucket if vocab_size <= common_words else min_bucket
    is_common = (freq_bucket >= F.lit(min_bucket)) & (
        F.octet_length("word") <= _COMMON_WORD_BYTES
    )
    return total_tokens, vocab_size, vocabulary.where(is_common)


def _count_batch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_slice(texts: pa.Array) -> pa.Table:
        words, counts = tokenize_whitespace(texts).strings().value_counts().flatten()
        words = pa.concat_arrays([words, pa.array([_END_TOKEN])])
        return pa.table({"word": words, "count": np.append(counts, len(texts))})

    return _sum_counts_by_key(
        (count_slice(texts) for (texts,) in slices(batches)), "word"
    )


def _sum_counts_by_key(
    tables: Iterator[pa.Table], key: str
) -> Iterator[pa.RecordBatch]:
    for first in tables:
        combined = pa.concat_tables([first, *islice(tables, _SLICES_PER_COUNT)])
        aggregated = combined.group_by(key, use_threads=False).aggregate(
            [("count", "sum")]
        )
        yield from aggregated.rename_columns({"count_sum": "count"}).to_batches()


def _compute_text_stats(
    texts: pa.Array, model: ContextMixingModel, common: _CommonWords
) -> pa.Array:
    """Compute each text's token counts, common-word gain, rare words, bit cost and size in bytes."""
    words = tokenize_whitespace(texts)
    order = np.insert(np.arange(words.bounds[-1]), words.bounds[1:], words.bounds[-1])
    tokens = pa.concat_arrays([words.strings(), pa.array([_END_TOKEN])]).take(order)
    offsets = words.bounds + np.arange(len(words.bounds))
    word_ids = common.index(tokens)
    rare_offsets = sizes_to_offsets(word_ids == 0)[offsets]
    prefix_bits, byte_counts = model.opening_bits(texts)
    columns = {
        "tokens": np.diff(offsets),
        "known": np.diff(offsets - rare_offsets),
        "gain": np.add.reduceat(common.gain[word_ids], offsets[:-1]),
        "rare": pa.ListArray.from_arrays(
            rare_offsets.astype(np.int32), tokens.filter(word_ids == 0)
        ),
        "bits": prefix_bits + np.add.reduceat(common.bits[word_ids], offsets[:-1]),
        "bytes": byte_counts,
    }
    return pa.record_batch(columns).to_struct_array()
