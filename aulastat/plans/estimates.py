"""Metrics across all seasons for which approximate results are acceptable.

Sketches are used where they save work or can be merged later. Where the rows need a full
aggregation anyway, counting them adds no cost, so those metrics are exact.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from aulastat.operators.stages import (
    filter_known_stages,
    stage_totals,
    students_by_region,
)
from aulastat.plans import facts
from aulastat.plans.choices import packed_choices, unpack_categories
from aulastat.session import overridden
from aulastat.sinks import Output, Table, output_folder
from aulastat.sources import Crm, Source

# HyperLogLog sketches with 2**14 buckets have a standard error of 0.8%.
SKETCH_BITS = 14
# Number of sketches (16 KB each) a task holds in memory before using sort-based aggregation.
_SKETCH_AGGREGATION_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048"
}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
SIZE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9}


def approx_stage_partners(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the stage report's distinct school counts per region for every season."""
    crm = facts.filter_non_null_season(Crm(spark, source))
    leads = filter_known_stages(crm["crm_lead"], crm["crm_stage"])
    totals = stage_totals(
        leads, students_by_region(crm["enrolment"], crm["place"]), "season"
    )
    return totals.select("season", "region", "schools.*")


def approx_category_reach(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Estimate distinct schools per category over one season, three seasons and all to date.

    Writes one sketch per category and season to `category_sketches`, so `reach_between` can
    estimate any other season range without reading the adoptions.
    """
    crm = facts.filter_non_null_season(Crm(spark, source))
    adoptions = unpack_categories(
        crm, facts.filter_known_partners(crm, packed_choices(crm))
    )
    sketch = F.hll_sketch_agg("partner_id", SKETCH_BITS).alias("sketch")
    table = Table(spark, f"{output_folder(spark, output)}/category_sketches")
    with overridden(spark, _SKETCH_AGGREGATION_SETTINGS):
        table.replace(adoptions.groupBy("category", "season").agg(sketch))
    season_window = Window.partitionBy("category").orderBy(F.col("season").cast("long"))
    return table.read().select(
        "category",
        "season",
        F.hll_sketch_estimate("sketch").alias("reach_season"),
        _reach_over(season_window.rangeBetween(-2, 0)).alias("reach_three"),
        _reach_over(season_window).alias("reach_to_date"),
    )


def reach_between(
    sketches: DataFrame, first_season: int, last_season: int
) -> DataFrame:
    """Estimate each category's `reach` over a season range by merging the stored sketches."""
    sketches_in_range = sketches.where(
        F.col("season").between(first_season, last_season)
    )
    reach = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches_in_range.groupBy("category").agg(reach.alias("reach"))


def _reach_over(window: WindowSpec) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window))


def approx_school_size_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate school size quantiles per region and status, to relate school size to adoption."""
    crm = Crm(spark, source)
    schools = facts.with_school_size(
        crm, facts.with_region(crm, facts.current_statuses(crm))
    )
    quantiles = F.percentile_approx(
        "students", list(SIZE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        schools.where(F.col("students").isNotNull())
        .groupBy("region", "status")
        .agg(
            F.count("*").alias("partners"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(SIZE_QUANTILES)
            ),
        )
    )


def approx_frequent_products(
    spark: SparkSession, source: Source, min_share: float = 0.0025
) -> DataFrame:
    """Return adoption counts for products with at least `min_share` of a season's adoptions."""
    crm = facts.filter_non_null_season(Crm(spark, source))
    counts = (
        facts.deduplicated_adoptions(crm)
        .where(F.col("product_id").isNotNull())
        .groupBy("season", "product_id")
        .agg(F.count("*").alias("adoptions"))
    )
    totals = counts.groupBy("season").agg(F.sum("adoptions").alias("season_adoptions"))
    is_frequent = F.col("adoptions") >= min_share * F.col("season_adoptions")
    return counts.join(totals, "season").where(is_frequent)
