"""Segment schools by the category mix of their adoptions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aulastat.operators.adoptions import (
    index_category_names,
    join_categories_via_product,
)
from aulastat.operators.sizes import broadcast_if_small
from aulastat.plans import facts
from aulastat.sinks import materialize
from aulastat.sources import Crm, Source

# Convergence tolerance: k-means stops once no centroid moves by more than this distance.
TOLERANCE = 0.002


def partner_segments(
    spark: SparkSession, source: Source, segments: int = 6, seed: int = 1
) -> DataFrame:
    """Cluster the adopting schools by k-means on each category's share of their adoptions.

    `distance` is the squared distance from a school's shares to the centroid of its segment.
    """
    crm = Crm(spark, source)
    category_index = index_category_names(crm["category"].dropna(subset="name"))
    schools = _with_segment(
        materialize(_category_share_features(crm, category_index)), segments, seed
    )
    centroids = broadcast_if_small(_segment_means(schools), crm["category"])
    squared_diffs = F.map_zip_with(
        "mix", "mean", lambda _, a, b: (F.zeroifnull(a) - b) ** 2
    )
    return schools.join(centroids, "segment").select(
        "partner_id",
        "adoptions",
        "segment",
        _array_sum(F.map_values(squared_diffs)).alias("distance"),
    )


def _category_share_features(crm: Crm, category_index: DataFrame) -> DataFrame:
    """Return each school's `adoptions` count and category shares, as a map and as `features`."""
    [num_features] = category_index.agg(F.zeroifnull(F.max("number")) + 1).first()
    adoptions = join_categories_via_product(
        facts.deduplicated_adoptions(crm), crm["product"], category_index
    )
    return (
        facts.filter_known_partners(
            crm, adoptions.groupBy("partner_id", "number").count()
        )
        .groupBy("partner_id")
        .agg(F.sum("count").alias("adoptions"), _shares("count").alias("mix"))
        .withColumn("features", _sparse_vector(F.col("mix"), num_features))
    )


def _sparse_vector(entries: Column, size: int) -> Column:
    """Convert a map to a sparse vector via JSON, since Spark has no built-in function for it."""
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        F.map_keys(entries).alias("indices"),
        F.map_values(entries).alias("values"),
    )
    vector_json = F.to_json(F.struct(vector_struct.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def _with_segment(features_df: DataFrame, segments: int, seed: int) -> DataFrame:
    if features_df.isEmpty():
        return features_df.withColumn("segment", F.lit(0))
    # Spark's block solver fails if there are fewer distinct points than segments.
    kmeans = KMeans(
        k=segments, seed=seed, tol=TOLERANCE, solver="row", predictionCol="segment"
    )
    return materialize(kmeans.fit(features_df).transform(features_df).drop("features"))


def _segment_means(schools: DataFrame) -> DataFrame:
    """Return each segment's `mean` by normalising its summed shares (each school's sum to 1)."""
    shares = schools.select("segment", F.explode("mix").alias("number", "share"))
    share_totals = shares.groupBy("segment", "number").agg(
        F.sum("share").alias("share")
    )
    return share_totals.groupBy("segment").agg(_shares("share").alias("mean"))


def _shares(amount_col: str) -> Column:
    """Aggregate a group into a map from each `number` to its share of the `amount_col` total."""
    amounts = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("number", amount_col)))
    )
    return F.transform_values(amounts, lambda _, amount: amount / F.sum(amount_col))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
