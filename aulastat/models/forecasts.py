"""Forecasts of school statuses, category demand and lead wins, extrapolated from history."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulastat.functions.status import ADOPTED, NO_INFO, NOT_ADOPTED
from aulastat.operators.changes import build_stage_transitions
from aulastat.operators.seasons import in_seasons
from aulastat.operators.stages import LOST, WON, filter_known_stages
from aulastat.plans import facts
from aulastat.plans.choices import packed_choices, unpack_categories
from aulastat.sinks import materialize
from aulastat.sources import Crm, Source

# A school's state is its status, or 0 in a season without leads.
STATES = (0, ADOPTED, NOT_ADOPTED, NO_INFO)
# Converged once doubling the number of steps raises no win probability by more than this fraction.
TOLERANCE = 1e-12


def status_forecast(
    spark: SparkSession, source: Source, history: int = 5, horizon: int = 5
) -> DataFrame:
    """Forecast school counts by state and administrative dependency for the next `horizon` seasons.

    Transition rates are estimated from the last `history` season transitions. A state with no
    observed outgoing transitions is treated as absorbing.
    """
    transitions = _count_state_transitions(
        facts.filter_recent_seasons(Crm(spark, source), back=history), history
    )
    initial_counts = [
        _sum_if(F.col("target") == state, "latest").cast("double") for state in STATES
    ]
    inflow_rates = [
        F.array(*(_transition_rate(origin, target) for origin in STATES))
        for target in STATES
    ]
    markov_chains = transitions.groupBy("adm_dep").agg(
        F.array(*initial_counts).alias("start"), F.array(*inflow_rates).alias("inflows")
    )

    def advance_season(counts: Column, _: Column) -> Column:
        return F.transform(
            "inflows", lambda rates: sum(counts[s] * rates[s] for s in STATES)
        )

    expected_counts = F.aggregate(
        F.sequence(F.lit(1), "seasons_ahead"), "start", advance_season
    )
    seasons_ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    return markov_chains.withColumn("seasons_ahead", seasons_ahead).select(
        "adm_dep",
        "seasons_ahead",
        F.posexplode(expected_counts).alias("state", "expected_partners"),
    )


def _count_state_transitions(crm: Crm, history: int) -> DataFrame:
    """Count `origin` to `target` transitions per `adm_dep`: all (`moves`) and this season's (`latest`)."""
    statuses = [
        F.min(F.when(F.col("season") == crm.season(lag), F.col("status")))
        for lag in range(history + 1)
    ]
    status_histories = (
        facts.flagged_leads(crm)
        .groupBy("partner_id")
        .agg(F.array(*statuses).alias("course"))
    )
    status_history = F.col("course")
    lag = F.col("back")
    return (
        crm["partner"]
        .join(status_histories, "partner_id", "left")
        .withColumn("back", F.explode(F.lit(list(range(history)))))
        .groupBy(
            "adm_dep",
            F.zeroifnull(status_history[lag + 1]).alias("origin"),
            F.zeroifnull(status_history[lag]).alias("target"),
        )
        .agg(F.count("*").alias("moves"), F.count_if(lag == 0).alias("latest"))
    )


def _transition_rate(origin: int, target: int) -> Column:
    is_origin = F.col("origin") == origin
    is_target = F.col("target") == target
    rate = F.try_divide(
        _sum_if(is_origin & is_target, "moves"), _sum_if(is_origin, "moves")
    )
    return F.coalesce(rate, F.lit(float(origin == target)))


def _sum_if(condition: Column, column: str) -> Column:
    return F.sum(F.when(condition, F.col(column)).otherwise(0))


def category_adoption_trend(
    spark: SparkSession, source: Source, seasons: int = 5
) -> DataFrame:
    """Fit a linear trend to adopting schools per region and category, and forecast next season.

    The least-squares fit covers the last `seasons` seasons. A season without adopters counts as
    zero, so it contributes nothing to the two sums that determine the fit.
    """
    if seasons < 2:
        raise ValueError("a trend needs at least two seasons")
    crm = facts.filter_recent_seasons(Crm(spark, source), back=seasons - 1)
    midpoint = (seasons - 1) / 2
    centered_season = F.col("season") - crm.season() + midpoint
    slope = F.sum(centered_season) / sum(
        (index - midpoint) ** 2 for index in range(seasons)
    )
    forecast = F.count("*") / seasons + slope * (midpoint + 1)
    return (
        unpack_categories(crm, facts.with_region(crm, packed_choices(crm)))
        .groupBy("region", "category")
        .agg(
            F.count_if(F.col("season") == crm.season()).alias("adopters"),
            F.round(slope, 1).alias("slope"),
            F.round(forecast, 1).alias("forecast"),
        )
    )


def stage_win_probability(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each stage's win probability and expected wins for the current season.

    The observed stage transitions define a Markov chain in which the won and lost stages are
    absorbing states.
    """
    crm = Crm(spark, source)
    stages = crm["crm_stage"]
    transitions = build_stage_transitions(
        filter_known_stages(crm["lead_change"], stages)
    )
    transition_counts = materialize(
        transitions.groupBy("from_stage", "to_stage").count()
    )
    outgoing_counts = (
        transition_counts.groupBy("from_stage").sum("count").toDF("stage_id", "moves")
    )
    lead_counts = (
        crm["crm_lead"].where(in_seasons(crm.season())).groupBy("stage_id").count()
    )
    return (
        compute_win_probabilities(transition_counts, stages)
        .join(outgoing_counts, "stage_id", "left")
        .join(lead_counts.toDF("stage_id", "leads"), "stage_id", "left")
        .fillna(0)
        .select("stage_id", "moves", "win_probability", "leads")
        .withColumn("expected_wins", F.col("leads") * F.col("win_probability"))
    )


def compute_win_probabilities(
    transition_counts: DataFrame, stages: DataFrame
) -> DataFrame:
    """Compute each stage's `win_probability` from the `count` per `from_stage` and `to_stage`.

    The transition matrix is repeatedly squared, so n iterations cover 2^n steps. Transitions to
    lost stages are dropped, and transitions to won stages have a null `next`.
    """
    outcome = F.coalesce("outcome", F.lit(""))
    stages = stages.select("stage_id", outcome.alias("outcome"))
    transition_prob = F.col("count") / F.sum("count").over(
        Window.partitionBy("stage_id")
    )
    matrix = (
        transition_counts.withColumnRenamed("from_stage", "stage_id")
        .withColumn("share", transition_prob)
        .join(stages.where(~outcome.isin(WON, LOST)), "stage_id", "left_semi")
        .join(stages.where(outcome != LOST).toDF("to_stage", "outcome"), "to_stage")
        .select(
            "stage_id", F.when(outcome != WON, F.col("to_stage")).alias("next"), "share"
        )
    )
    is_won = F.col("next").isNull()
    not_converged = True
    while not_converged:
        path_prob = F.col("share") * F.col("onward")
        matrix = materialize(
            matrix.join(matrix.toDF("next", "then", "onward"), "next", "left")
            .where(is_won | (path_prob > 0))
            .groupBy("stage_id", F.col("then").alias("next"))
            .agg(
                F.sum(F.coalesce(path_prob, "share")).alias("share"),
                F.sum(path_prob).alias("gain"),
            )
        )
        not_converged = not matrix.where(
            is_won & (F.col("gain") > TOLERANCE * F.col("share"))
        ).isEmpty()
        matrix = matrix.drop("gain")
    win_prob = F.when(outcome == WON, 1.0).otherwise(
        F.least(F.zeroifnull("share"), F.lit(1.0))
    )
    stage_probs = stages.join(matrix.where(is_won), "stage_id", "left")
    return stage_probs.select("stage_id", win_prob.alias("win_probability"))
