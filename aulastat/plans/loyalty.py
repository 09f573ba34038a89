"""School retention, churn and win-back across seasons.

Windows run over a school's distinct seasons, so they do not grow with its leads or adoptions.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from aulastat.operators.adoptions import evidence, aggregate_season_flags
from aulastat.plans import facts
from aulastat.plans.choices import (
    partition_choices_by_school,
    holds,
    packed_choices,
    unpack_categories,
)
from aulastat.sources import Crm, Source


def category_portfolio_change(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per school with the categories it kept, gained and lost since last season."""
    crm = facts.filter_recent_seasons(Crm(spark, source), back=1)
    is_current = F.col("season") == crm.season()
    portfolios = (
        unpack_categories(crm, partition_choices_by_school(crm))
        .groupBy("partner_id")
        .agg(
            F.collect_list(F.when(is_current, F.col("category"))).alias("now"),
            F.collect_list(F.when(~is_current, F.col("category"))).alias("before"),
        )
    )
    return portfolios.select(
        "partner_id",
        F.sort_array(F.array_intersect("now", "before")).alias("kept"),
        F.sort_array(F.array_except("now", "before")).alias("gained"),
        F.sort_array(F.array_except("before", "now")).alias("lost"),
    )


def category_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute retained, won-back, new and lost schools and retention per category and season."""
    crm = facts.filter_up_to_season(Crm(spark, source))
    season = F.col("season")
    history_window = _season_window().rowsBetween(Window.unboundedPreceding, -1)
    choices = partition_choices_by_school(crm).withColumns(
        {
            "before": _adopted_at(-1),
            "ever": F.zeroifnull(F.bit_or("adopted").over(history_window)),
        }
    )
    adopter_counts = (
        unpack_categories(crm, choices)
        .groupBy("category", "season")
        .agg(
            F.struct(
                F.count_if(holds("before")).alias("kept"),
                F.count_if(holds("ever") & ~holds("before")).alias("won_back"),
                F.count_if(~holds("ever")).alias("first_time"),
            ).alias("arrived"),
            F.count("*").alias("adopters"),
        )
    )
    # Carry each season's adopter count into the next season as the retention denominator.
    season_offset = F.col("ahead")
    counts = {
        name: F.sum(F.when(season_offset == 0, F.col("arrived")[name]).otherwise(0))
        for name in ("kept", "won_back", "first_time")
    }
    prev_adopters = F.sum(season_offset * F.col("adopters"))
    return (
        adopter_counts.withColumn("ahead", F.explode(F.lit([0, 1])))
        .groupBy("category", (season + season_offset).alias("season"))
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            (prev_adopters - counts["kept"]).alias("lost"),
            F.try_divide(counts["kept"], prev_adopters).alias("retention"),
        )
        .where(season <= crm.season())
    )


def adoption_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Find streaks of consecutive adoption seasons per school and category, and how each ended.

    `ending` is `running` for an ongoing streak. Otherwise it describes the following season:
    `no_lead`, `rival` or `no_info`.
    """
    crm = facts.filter_up_to_season(Crm(spark, source))
    season = F.col("season")
    adopted = F.col("adopted")
    next_leads = crm["crm_lead"].withColumn("season", F.try_subtract(season, F.lit(1)))
    next_flags = aggregate_season_flags(
        next_leads, evidence(crm["rival_adoption"], "rival_next")
    )
    packed = packed_choices(crm).join(next_flags, ["partner_id", "season"], "left")
    choices = partition_choices_by_school(crm, packed).withColumns(
        {
            "starts": adopted.bitwiseAND(F.bitwise_not(_adopted_at(-1))),
            "ends": adopted.bitwiseAND(F.bitwise_not(_adopted_at(1))),
        }
    )
    # Only a streak's first and last seasons are unpacked, so its start is at most one row back.
    boundaries = unpack_categories(
        crm, choices, F.col("starts").bitwiseOR(F.col("ends"))
    )
    prev_boundary = F.lag(season).over(
        Window.partitionBy("partner_id", "number").orderBy(season)
    )
    first_season = F.when(holds("starts"), season).otherwise(prev_boundary)
    streaks = boundaries.withColumn("first_season", first_season).where(holds("ends"))
    ending = (
        F.when(season == crm.season(), "running")
        .when(F.col("rival_next") == 1, "rival")
        .when(F.col("rival_next") == 0, "no_info")
        .otherwise("no_lead")
    )
    return streaks.select(
        "partner_id",
        "category",
        "first_season",
        season.alias("last_season"),
        (season - F.col("first_season") + 1).alias("seasons"),
        ending.alias("ending"),
    )


def _season_window() -> WindowSpec:
    return Window.partitionBy("partner_id", "word").orderBy("season")


def _adopted_at(offset: int) -> Column:
    """Return the school's adoption bitmask for the next (1) or previous (-1) season, else 0."""
    season, adopted = (
        F.lead(name, offset).over(_season_window()) for name in ("season", "adopted")
    )
    return F.when(season.cast("long") - F.col("season") == offset, adopted).otherwise(0)


def adoption_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Group schools into cohorts by first adoption season and count their adopters per season."""
    crm = facts.filter_up_to_season(Crm(spark, source))
    adoption_seasons = (
        facts.adopting_leads(crm).select("partner_id", "season").distinct()
    )
    counts = (
        facts.filter_known_partners(crm, adoption_seasons)
        .withColumn("cohort", F.min("season").over(Window.partitionBy("partner_id")))
        .groupBy("cohort", "season")
        .agg(F.count("*").alias("adopters"))
    )
    cohort_size = F.max("adopters").over(Window.partitionBy("cohort"))
    share = F.col("adopters") / cohort_size
    return counts.select(
        "cohort",
        "season",
        cohort_size.alias("cohort_size"),
        "adopters",
        share.alias("share"),
    )
