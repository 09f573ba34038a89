"""Churn prediction for adopting schools."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulastat.operators.adoptions import evidence
from aulastat.operators.seasons import in_seasons
from aulastat.plans import facts
from aulastat.sinks import materialize
from aulastat.sources import Crm, Source

FEATURES = ("has_rival", "breadth", "adopted_before", "adopting_share", "rival_share")
REGULARIZATION = 0.001


def adoption_loss_model(
    spark: SparkSession, source: Source, training_seasons: int = 3
) -> DataFrame:
    """Return the churn `risk` and observed `lost` label for each school that adopted last season.

    Trains a logistic regression on the last `training_seasons` season transitions; the CRM's
    earliest seasons lack history and would bias it. Features cover competitor presence, the number
    of adopted products, and the school's history over all earlier seasons. Current-season leads
    are used only for `lost`, so that column can evaluate the scores without data leakage.
    """
    crm = facts.filter_up_to_season(Crm(spark, source))
    examples = materialize(_build_season_features(crm))
    risk = _fit_loss_probability(
        examples.where(in_seasons(crm.season(back=2), training_seasons - 1))
    )
    last_season = examples.where(in_seasons(crm.season(back=1)))
    return last_season.select("partner_id", risk.alias("risk"), "lost")


def _build_season_features(crm: Crm) -> DataFrame:
    """Build point-in-time features per adopting school and season, with next season's `lost`."""
    own_adoptions = facts.named_adoptions(crm).select("lead_id", "product_id")
    all_adoptions = own_adoptions.unionByName(
        evidence(crm["rival_adoption"], "has_rival"), allowMissingColumns=True
    )
    school_seasons = (
        crm["crm_lead"]
        .join(all_adoptions.distinct(), "lead_id", "left")
        .groupBy("partner_id", "season")
        .agg(
            F.count_distinct("product_id").alias("products"),
            F.zeroifnull(F.max("has_rival")).alias("has_rival"),
        )
    )
    has_adoption = F.col("products") > 0
    season_window = Window.partitionBy("partner_id").orderBy(
        F.col("season").cast("long")
    )

    def adoption_flag_at(offset: int) -> Column:
        return F.count_if(has_adoption).over(season_window.rangeBetween(offset, offset))

    def smoothed_historical_rate(condition: Column) -> Column:
        history_window = season_window.rowsBetween(Window.unboundedPreceding, -1)
        match_count, season_count = (
            F.count_if(cond).over(history_window) for cond in (condition, F.lit(True))
        )
        return F.round((match_count + 1) / (season_count + 2), 2)

    examples = facts.filter_known_partners(crm, school_seasons).withColumns(
        {
            "breadth": F.log("products"),
            "adopted_before": adoption_flag_at(-1),
            "adopting_share": smoothed_historical_rate(has_adoption),
            "rival_share": smoothed_historical_rate(F.col("has_rival") == 1),
            "lost": (adoption_flag_at(1) == 0).cast("int"),
        }
    )
    return examples.where(has_adoption).drop("products")


def _fit_loss_probability(examples: DataFrame) -> Column:
    """Fit the model and return the probability of `lost` as an expression over the features.

    The features have low cardinality. Pre-aggregating them into weighted rows keeps the cost of
    each training iteration independent of the number of schools.
    """
    weighted_examples = materialize(
        examples.groupBy(*FEATURES, "lost").count().orderBy(*FEATURES, "lost")
    )
    total_count, lost_count = (
        weighted_examples.agg(F.sum("count"), F.sum(F.col("count") * F.col("lost")))
        .fillna(0)
        .first()
    )
    if lost_count in (0, total_count):
        return F.lit((lost_count + 1) / (total_count + 2))
    regression = LogisticRegression(
        labelCol="lost", weightCol="count", regParam=REGULARIZATION
    )
    model = regression.fit(
        weighted_examples.withColumn("features", array_to_vector(F.array(*FEATURES)))
    )
    terms = [
        F.col(name) * float(weight)
        for name, weight in zip(FEATURES, model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
