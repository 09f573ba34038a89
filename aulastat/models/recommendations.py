"""Recommend new products to each school using matrix factorisation of adoption history."""

from functools import reduce
from math import ceil

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulastat.models.factors import (
    run_als_iteration,
    initialize_factors,
    with_recommendations,
)
from aulastat.operators.sizes import broadcast_if_small, repartition_by_row_count
from aulastat.plans import facts
from aulastat.session import catalogue_limit, shuffle_partitions
from aulastat.sinks import materialize
from aulastat.sources import Crm, Source

ITERATIONS = 5
REGULARIZATION = 0.05
# Confidence weight of last season's adoptions, and the decay factor for each earlier season.
CONFIDENCE = 10.0
DECAY = 0.7
SCHOOLS_PER_BLOCK = 4_000
# Maximum schools per task when accumulating the normal equations with broadcast product factors.
SCHOOLS_PER_TASK = 100_000
_BYTES_PER_FACTOR = 8


def product_recommendations(
    spark: SparkSession, source: Source, limit: int = 10, rank: int = 64
) -> DataFrame:
    """Return the top `limit` products per school, excluding those it adopted in earlier seasons.

    Implicit-feedback ALS learns `rank` latent factors from every school's full history, giving
    recent adoptions higher confidence. The model is trained on earlier seasons only; `hit`
    indicates whether the school actually adopts the product this season.
    """
    crm = facts.filter_up_to_season(Crm(spark, source))
    products = materialize(
        _with_int_index(crm["product"].select("product_id"), "product_id", "item")
    )
    factor_bytes = products.count() * rank * _BYTES_PER_FACTOR
    products = broadcast_if_small(products)
    schools = materialize(
        _with_int_index(_build_histories(crm, products), "partner_id", "user")
    )
    if not (count := schools.count()):
        schema = "partner_id long, position int, product_id long, score double, hit int"
        return spark.createDataFrame([], schema)
    # Spark's ALS shuffles a school's factors to every block that contains one of its products.
    use_broadcast = count >= SCHOOLS_PER_BLOCK and factor_bytes <= catalogue_limit(
        spark
    )
    recommend = (
        _recommend_with_broadcast if use_broadcast else _recommend_with_spark_als
    )
    return (
        recommend(schools, count, rank, limit)
        .select("partner_id", "current", F.posexplode("recommendations"))
        .join(products, F.col("col.item") == F.col("item"))
        .select(
            "partner_id",
            (F.col("pos") + 1).alias("position"),
            "product_id",
            F.col("col.rating").cast("double").alias("score"),
            F.array_contains("current", F.col("item")).cast("int").alias("hit"),
        )
    )


def _recommend_with_broadcast(
    schools: DataFrame, count: int, rank: int, limit: int
) -> DataFrame:
    """Add `recommendations`, training and scoring per partition with broadcast product factors."""
    parallelism = min(
        count // SCHOOLS_PER_BLOCK, schools.sparkSession.sparkContext.defaultParallelism
    )
    num_partitions = max(parallelism, ceil(count / SCHOOLS_PER_TASK))
    blocks = schools.repartition(num_partitions, "user").sortWithinPartitions("user")
    factors = initialize_factors(schools, rank, REGULARIZATION)
    for _ in range(ITERATIONS):
        factors = run_als_iteration(blocks, factors)
    return with_recommendations(blocks, factors, limit)


def _recommend_with_spark_als(
    schools: DataFrame, count: int, rank: int, limit: int
) -> DataFrame:
    """Add `recommendations` with Spark's ALS, for one block of schools or any catalogue size."""
    # Request enough candidates to leave `limit` after removing already adopted products.
    num_candidates = F.pow(4, F.ceil(F.log(4.0, F.size("history") + limit))).cast("int")
    sizes = [size for (size,) in schools.select(num_candidates).distinct().collect()]
    model = _fit_als(schools, count, rank)
    candidate_dfs = (
        model.recommendForUserSubset(schools.where(num_candidates == size), size)
        for size in sizes
    )
    new_items = F.filter(
        "recommendations", lambda rec: ~F.array_contains("owned", rec.item)
    )
    return (
        schools.withColumn("owned", F.col("history.item"))
        .join(reduce(DataFrame.union, candidate_dfs), "user")
        .withColumn("recommendations", F.slice(new_items, 1, limit))
    )


def _build_histories(crm: Crm, products: DataFrame) -> DataFrame:
    """Return each school's `history` of rated items and its `current` season's items.

    The length of both arrays is bounded by the number of products.
    """
    season = F.col("season")
    age = crm.season(back=1) - F.max(F.when(season < crm.season(), season)).cast("long")
    ratings = (
        facts.join_leads(crm, crm["own_adoption"].join(products, "product_id"))
        .groupBy("partner_id", "item")
        .agg(
            (1 + CONFIDENCE * F.pow(DECAY, age)).alias("rating"),
            F.max(season).alias("season"),
        )
    )
    history_entry = F.when(F.isnotnull("rating"), F.struct("item", "rating"))
    # collect_list gains nothing from partial aggregation, so shuffle before building the arrays.
    by_school = repartition_by_row_count(
        ratings.repartition("partner_id"), crm["own_adoption"].count(), "partner_id"
    )
    return (
        facts.filter_known_partners(crm, by_school)
        .groupBy("partner_id")
        .agg(
            F.sort_array(F.collect_list(history_entry)).alias("history"),
            F.collect_list(F.when(season == crm.season(), F.col("item"))).alias(
                "current"
            ),
        )
        .where(F.size("history") > 0)
    )


def _with_int_index(df: DataFrame, key: str, name: str) -> DataFrame:
    """Add a unique 32-bit index for each 64-bit `key`, as ALS requires."""
    num_shards = shuffle_partitions(df.sparkSession)
    shard = F.pmod(F.xxhash64(key), F.lit(num_shards)).cast("int")
    row_number = F.row_number().over(Window.partitionBy(shard).orderBy(key))
    return df.withColumn(name, row_number * num_shards + shard)


def _fit_als(schools: DataFrame, count: int, rank: int) -> ALSModel:
    num_blocks = min(
        1 + count // SCHOOLS_PER_BLOCK, shuffle_partitions(schools.sparkSession)
    )
    # A fixed row order makes the floating-point sums, and therefore the scores, deterministic.
    sorted_schools = schools.repartition(num_blocks, "user").sortWithinPartitions(
        "user"
    )
    als = ALS(
        rank=rank,
        maxIter=ITERATIONS,
        regParam=REGULARIZATION,
        implicitPrefs=True,
        seed=1,
    )
    return als.setNumBlocks(num_blocks).fit(
        sorted_schools.select("user", F.inline("history"))
    )
