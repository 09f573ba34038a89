"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory, which
also contains the toxicity labels and the benchmark. All stages but the last return documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulastat.llm.corpus import Corpus, read_table
from aulastat.llm.decontamination import drop_contaminated
from aulastat.llm.near_duplicates import drop_near_duplicates
from aulastat.llm.packing import split_into_pieces, pack_pieces
from aulastat.llm.queries import SEQUENCE_END_ID, SEQUENCE_TOKENS
from aulastat.llm.secret_scan import redact_secrets
from aulastat.llm.tokens import Encoder, vocabulary_path
from aulastat.llm.toxicity import drop_toxic, fit_toxicity
from aulastat.sinks import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: Corpus) -> DataFrame:
    """Train a toxicity classifier on the corpus labels and drop the documents it flags."""
    training_dfs = read_table(spark, sf_dir, "documents"), read_table(
        spark, sf_dir, "labels"
    )
    return drop_toxic(docs, fit_toxicity(*training_dfs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: Corpus
) -> DataFrame:
    """Deduplicate documents, keeping one per group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, sf_dir: Corpus
) -> DataFrame:
    """Drop documents that leak a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: Corpus) -> DataFrame:
    """Replace credentials with placeholders and recompute `n_chars`. No rows are dropped."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: Corpus) -> DataFrame:
    """Tokenize and pack documents, returning each piece's `ids`, `sequence_id` and `offset`."""
    pieces = split_into_pieces(
        docs, Encoder(vocabulary_path(), SEQUENCE_END_ID), SEQUENCE_TOKENS
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS).pieces


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: Corpus) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
