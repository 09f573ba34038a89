"""Queries that run each operator with its production settings on a full corpus table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulastat.llm import pii, secret_scan
from aulastat.llm.corpus import Corpus, in_fold, read_table
from aulastat.llm.decontamination import summarize_contamination, find_leaks
from aulastat.llm.extraction import fit_block_labeller, with_main_text
from aulastat.llm.lm_scoring import score_texts
from aulastat.llm.near_duplicates import group_near_duplicates
from aulastat.llm.packing import split_into_pieces, pack_pieces
from aulastat.llm.pii_examples import labelled_examples
from aulastat.llm.spans import span_report
from aulastat.llm.token_files import read_token_files, write_token_files
from aulastat.llm.tokens import Encoder, vocabulary_path
from aulastat.llm.top_k import top_inner_products
from aulastat.llm.toxicity import fit_toxicity, with_toxicity
from aulastat.sinks import Output, output_folder

SEQUENCE_TOKENS = 1024
# End-of-document token ids for packed sequences and token files, respectively.
SEQUENCE_END_ID, FILE_END_ID = 2, 0

# Brute-force DuckDB equivalent of `nearest_vectors`, which compares every query with every row.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
),
scores AS (
    SELECT own.vec_id AS query_id, other.vec_id, list_dot_product(own.vector, other.vector) AS score
    FROM vectors own
    JOIN vectors other ON own.vec_id % 20 = 0 AND own.vec_id <> other.vec_id
)
SELECT
    query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id,
    score::BIGINT AS score
FROM scores
QUALIFY rank <= 20
"""


def page_texts(spark: SparkSession, corpus: Corpus) -> DataFrame:
    """Extract each web page's main text, removing menus, ads, comments and other boilerplate."""
    pages = read_table(spark, corpus, "pages")
    extracted = with_main_text(pages, fit_block_labeller(pages))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def packed_documents(spark: SparkSession, corpus: Corpus) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    encoder = Encoder(vocabulary_path(), SEQUENCE_END_ID)
    pieces = split_into_pieces(
        read_table(spark, corpus, "documents"), encoder, SEQUENCE_TOKENS
    )
    return pack_pieces(_with_checksum(pieces), SEQUENCE_TOKENS).pieces


def secret_spans(spark: SparkSession, corpus: Corpus) -> DataFrame:
    """Report secrets per document: counts per rule, and spans from rules and randomness tests."""
    scanned = secret_scan.find_secrets(read_table(spark, corpus, "documents"))
    return span_report(scanned, "secrets", list(secret_scan.RULES))


def toxicity_scores(spark: SparkSession, corpus: Corpus) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    documents = read_table(spark, corpus, "documents")
    held_out = in_fold(1, 3)
    model = fit_toxicity(
        documents, read_table(spark, corpus, "labels").where(~held_out)
    )
    scored = with_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, corpus: Corpus) -> DataFrame:
    """Report which benchmark item, if any, each document leaks verbatim or as a paraphrase."""
    documents = read_table(spark, corpus, "documents")
    return summarize_contamination(
        documents, find_leaks(documents, read_table(spark, corpus, "benchmark"))
    )


def personal_data_spans(
    spark: SparkSession, corpus: Corpus, examples: int = 8_000
) -> DataFrame:
    """Report PII per document: counts per rule, and spans from the rules and the model."""
    model = pii.fit_pii_model(labelled_examples(spark, examples))
    scanned = pii.find_personal_data(read_table(spark, corpus, "documents"), model)
    return span_report(scanned, "personal_data", list(pii.RULES))


def stored_tokens(
    spark: SparkSession, corpus: Corpus, output: Output = None
) -> DataFrame:
    """Write token files, then read them back to report each document's location and checksum."""
    folder = output_folder(spark, output)
    encoder = Encoder(vocabulary_path(), FILE_END_ID)
    write_token_files(read_table(spark, corpus, "documents"), folder, encoder)
    return _with_checksum(read_token_files(spark, folder))


def near_duplicate_groups(spark: SparkSession, corpus: Corpus) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return group_near_duplicates(read_table(spark, corpus, "documents")).drop("n_rows")


def language_model_scores(spark: SparkSession, corpus: Corpus) -> DataFrame:
    """Score each document's likelihood under two models, holding out a tenth from training."""
    held_out = in_fold(0, 10).alias("held_out")
    documents = read_table(spark, corpus, "documents").select(
        "doc_id", held_out, "text"
    )
    scored = score_texts(documents, training=~F.col("held_out"))
    baseline_columns = "n_tokens", "n_known", "train_tokens", "base_score"
    return scored.select(
        "doc_id", "held_out", *baseline_columns, "score", "bits_per_byte"
    )


def nearest_vectors(spark: SparkSession, corpus: Corpus, k: int = 20) -> DataFrame:
    """Find the top `k` other embeddings by inner product for every twentieth embedding.

    Components are first rounded down to multiples of 1/64. Non-finite vectors are excluded.
    """

    def quantize(component: Column) -> Column:
        return F.when(~F.isnan(component), F.floor(64 * component.cast("double")))

    embeddings = read_table(spark, corpus, "embeddings")
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", quantize).alias("vector")
    )
    return top_inner_products(vectors.where(F.col("vec_id") % 20 == 0), vectors, k)


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
