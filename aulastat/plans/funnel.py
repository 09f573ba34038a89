"""Sales funnel analyses: deduplicated stage counts, monthly snapshots and stage transitions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulastat.functions.dates import MICROS_PER_DAY, utc_month_start
from aulastat.operators.changes import (
    LEAD_VALUES,
    is_delete,
    latest_change_struct,
    build_stage_transitions,
    join_changes_as_of,
)
from aulastat.operators.seasons import in_seasons
from aulastat.operators.stages import (
    METRIC_COLUMNS,
    STAGES_BY_PROGRESS,
    metric_deltas,
    filter_known_stages,
    is_tracked,
    report_position,
    finalize_metrics,
    students_by_region,
    sum_metrics,
)
from aulastat.operators.timelines import exact_medians
from aulastat.sinks import materialize
from aulastat.sources import Crm, Source


def stage_students_once(spark: SparkSession, source: Source) -> DataFrame:
    """Build the stage report, counting each school and its students only at its furthest stage."""
    crm = Crm(spark, source)
    leads = crm["crm_lead"].where(in_seasons(crm.season()) & is_tracked())
    stage_rank = F.array_position(F.lit(list(STAGES_BY_PROGRESS)), F.col("stage_id"))
    stages = (
        filter_known_stages(leads, crm["crm_stage"])
        .groupBy("partner_id")
        .agg(F.max_by("stage_id", stage_rank).alias("stage_id"))
    )
    return (
        students_by_region(crm["enrolment"], crm["place"])
        .join(stages, "partner_id")
        .groupBy("region", "stage_id")
        .agg(F.count("*").alias("partners"), F.sum("students").alias("students"))
    )


def stage_report_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Count schools and students by region and tracked stage at each month end in the change feed.

    To avoid a monthly snapshot of all leads, only stage entries and exits are joined to the
    enrolments. Their deltas are then summed into running totals per region and stage.
    """
    crm = Crm(spark, source)
    changes = crm["lead_change"].withColumn(
        "month", utc_month_start(F.col("changed_at"))
    )
    school_students = students_by_region(crm["enrolment"], crm["place"])
    deltas = metric_deltas(_monthly_lead_counts(crm, changes), school_students)
    month_window = Window.partitionBy("region", "stage_id").orderBy("month")
    last_month = changes.agg(utc_month_start(F.max("changed_at"))).scalar()
    totals = sum_metrics(deltas, "region", "stage_id", "month").withColumns(
        {name: F.sum(name).over(month_window) for name in METRIC_COLUMNS}
        | {"next_change": F.lead("month").over(month_window)}
    )
    valid_until = F.coalesce(F.add_months("next_change", -1), last_month)
    valid_months = F.sequence("month", valid_until, F.expr("INTERVAL 1 MONTH"))
    return finalize_metrics(totals).select(
        F.explode(valid_months).alias("month_start"),
        "region",
        "stage_id",
        "partners",
        "students",
    )


def _monthly_lead_counts(crm: Crm, changes: DataFrame) -> DataFrame:
    """Return `leads_before` and `leads` per school and stage for months in which they differ."""
    position = latest_change_struct(report_position(crm.season()).alias("position"))[
        "position"
    ]
    month_ends = changes.groupBy("lead_id", "month").agg(position.alias("position"))
    prev_position = F.lag("position").over(
        Window.partitionBy("lead_id").orderBy("month")
    )
    position_by_delta = F.create_map(F.lit(1), "position", F.lit(-1), "earlier")
    deltas = (
        month_ends.withColumn("earlier", prev_position)
        .select("month", F.explode(position_by_delta).alias("step", "position"))
        .select("month", "step", "position.*")
    )
    net_deltas = (
        filter_known_stages(deltas, crm["crm_stage"])
        .groupBy("partner_id", "stage_id", "month")
        .agg(F.sum("step").alias("step"))
        .where(F.col("step") != 0)
        .repartition("partner_id")
    )
    lead_count = F.sum("step").over(
        Window.partitionBy("partner_id", "stage_id").orderBy("month")
    )
    return net_deltas.withColumns(
        {"leads": lead_count, "leads_before": lead_count - F.col("step")}
    )


def stage_flow(spark: SparkSession, source: Source) -> DataFrame:
    """Count transitions between stages, with the mean and median days spent in the source stage."""
    transitions = materialize(
        build_stage_transitions(Crm(spark, source)["lead_change"])
    )
    group_cols = ["from_stage", "to_stage"]
    totals = transitions.groupBy(*group_cols).agg(
        F.count("*").alias("moves"),
        F.count_distinct("lead_id").alias("leads"),
        (F.avg("micros") / MICROS_PER_DAY).alias("mean_days"),
    )
    return totals.join(
        exact_medians(transitions, group_cols, "micros"), group_cols
    ).select(*totals.columns, (F.col("median") / MICROS_PER_DAY).alias("median_days"))


def stage_at_adoption(spark: SparkSession, source: Source) -> DataFrame:
    """Join each own and rival adoption to its lead's stage as of the time it was recorded.

    This shows where in the funnel schools decide. `state` is `unknown` if the feed has no change
    for the lead up to that time, and `deleted` if the latest change was a delete. School, season
    and stage are populated only when `state` is `known`.
    """
    crm = Crm(spark, source)
    own, rival = (
        crm[f"{kind}_adoption"].select(F.lit(kind), key, "lead_id", "recorded_at")
        for kind, key in (("own", "adoption_id"), ("rival", "rival_id"))
    )
    events = own.union(rival).toDF("source", "id", "lead_id", "recorded_at")
    is_known = ~is_delete("change.op")
    state = F.when(is_known, "known").when(~is_known, "deleted").otherwise("unknown")
    return join_changes_as_of(events, crm["lead_change"]).select(
        *("source", F.col("id").alias("source_id"), "lead_id", "recorded_at"),
        *(state.alias("state"), "change.change_id"),
        *(F.when(is_known, F.col("change")[name]).alias(name) for name in LEAD_VALUES),
    )
