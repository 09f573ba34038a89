"""Shared helpers for reading, splitting, sampling and filtering corpus tables."""

from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulastat.session import broadcast_threshold
from aulastat.sinks import materialize

# A folder with `<table>.parquet` for documents, pages, labels, benchmark and embeddings.
Corpus = str | PathLike

# Row limit for broadcasting a table with a few numeric columns (about 50 MB).
MAX_BROADCAST_ROWS = 500_000


def read_table(spark: SparkSession, corpus: Corpus, name: str) -> DataFrame:
    """Read one corpus table from Parquet."""
    return spark.read.parquet(f"{str(corpus).rstrip('/')}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_by_hash(df: DataFrame, num_rows: int) -> DataFrame:
    """Sample up to `num_rows` distinct rows, regardless of partitioning. Only hashes are sorted."""
    row_hash = F.xxhash64(*df.columns)
    hashes_df = (
        df.select(row_hash.alias("lot")).distinct().orderBy("lot").limit(num_rows)
    )
    [max_hash] = hashes_df.agg(F.max("lot")).first()
    return df.where(row_hash <= F.lit(max_hash)).distinct()


def prepare_join_keys(keys_df: DataFrame) -> DataFrame:
    """Materialize a narrow table and hint a broadcast or sort-merge join based on its row count."""
    stored_df = materialize(keys_df)
    can_broadcast = (
        broadcast_threshold(keys_df.sparkSession) > 0
        and stored_df.count() <= MAX_BROADCAST_ROWS
    )
    return stored_df.hint("broadcast" if can_broadcast else "merge")


def semi_join_documents(documents_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return the documents whose id is in `selected_df`."""
    return _join_on_doc_id(documents_df, selected_df, "left_semi")


def anti_join_documents(documents_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the documents whose id is not in `rejected_df`. Null ids are always kept."""
    return _join_on_doc_id(documents_df, rejected_df, "left_anti")


def _join_on_doc_id(documents_df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    ids_df = prepare_join_keys(keys_df.select("doc_id").distinct())
    return documents_df.join(ids_df, documents_df["doc_id"] == ids_df["doc_id"], how)
