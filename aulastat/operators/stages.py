"""School and student counts by region and sales stage.

The stage metrics are defined over the Cartesian product of a school's enrolment rows and leads.
That product is never computed: each side is pre-aggregated per school, and the sum over the pairs
is the number of leads times the sum of students.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulastat.operators.changes import is_delete
from aulastat.operators.geography import with_reported_region
from aulastat.operators.sizes import broadcast_if_small

# Stages tracked by the stage report, mapping each column name to its CRM stage id.
TRACKED_STAGES = {"proposal": 4, "negotiation": 5, "qualification": 3, "no_info": 15}
STAGE_COLUMNS = (*TRACKED_STAGES, "total")
STAGES_BY_PROGRESS = tuple(
    TRACKED_STAGES[name]
    for name in ("no_info", "qualification", "proposal", "negotiation")
)

# Outcomes of closed leads; open stages have no outcome.
WON, LOST = "won", "lost"

# Dashboard labels for the report's two row types.
STUDENTS_KIND = "Matrículas"
SCHOOLS_KIND = "Colegios"

# Metrics stored per region and stage for incremental updates as schools are added and removed.
METRIC_COLUMNS = ("partners", "sized_partners", "students")


def is_tracked() -> Column:
    """Return whether `stage_id` is one of the tracked stages."""
    return F.col("stage_id").isin(*TRACKED_STAGES.values())


def report_position(season: Column) -> Column:
    """Return the `partner_id` and `stage_id` a lead counts under after a change, or null if none."""
    is_counted = ~is_delete() & (F.col("season") == season) & is_tracked()
    return F.when(is_counted, F.struct("partner_id", "stage_id"))


def stage_conditions() -> dict[str, Column]:
    """Map each stage report column to the `stage_id` predicate that selects its leads."""
    per_stage = {
        name: F.col("stage_id") == stage_id for name, stage_id in TRACKED_STAGES.items()
    }
    return {**per_stage, "total": is_tracked()}


def filter_known_stages(df: DataFrame, stage: DataFrame) -> DataFrame:
    """Keep the rows whose `stage_id` is in the stage table."""
    return df.join(
        broadcast_if_small(stage.select("stage_id")), "stage_id", "left_semi"
    )


def students_by_region(enrolment: DataFrame, place: DataFrame) -> DataFrame:
    """Sum `students` per `partner_id` and reported `region`, merging regions with the same name."""
    students = F.sum("students").alias("students")
    by_region_id = with_reported_region(
        enrolment.groupBy("partner_id", "region_id").agg(students), place
    )
    # Partition by `partner_id` so this aggregation and the later join to leads share one shuffle.
    return (
        by_region_id.repartition("partner_id")
        .groupBy("partner_id", "region")
        .agg(students)
    )


def stage_totals(
    leads: DataFrame, school_students: DataFrame, *group_cols: str
) -> DataFrame:
    """Aggregate per region into `students` and `schools` structs with `STAGE_COLUMNS` as fields.

    `school_students` comes from `students_by_region`; `group_cols` are extra lead columns to group
    by. Students are counted once per lead, and a stage with no student counts is null. Schools are
    counted once per column, and a stage with no schools is 0.
    """
    lead_counts = leads.groupBy("partner_id", *group_cols).agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in stage_conditions().items()
        )
    )
    student_sums = [
        F.sum(F.when(F.col(name) > 0, F.col(name) * F.col("students"))).alias(name)
        for name in STAGE_COLUMNS
    ]
    school_counts = [F.count_if(F.col(name) > 0).alias(name) for name in STAGE_COLUMNS]
    return (
        school_students.join(lead_counts, "partner_id")
        .groupBy(*group_cols, "region")
        .agg(
            F.struct(*student_sums).alias("students"),
            F.struct(*school_counts).alias("schools"),
        )
    )


def unpivot_stage_totals(totals: DataFrame) -> DataFrame:
    """Unpivot each `stage_totals` row into a students row and a schools row, labelled by `kind`."""
    metrics_by_kind = F.create_map(
        F.lit(STUDENTS_KIND), "students", F.lit(SCHOOLS_KIND), "schools"
    )
    unpivoted = totals.select(
        "region", F.explode(metrics_by_kind).alias("kind", "figures")
    )
    return unpivoted.select("kind", "region", "figures.*")


def metric_deltas(lead_counts: DataFrame, school_students: DataFrame) -> DataFrame:
    """Compute regional metric deltas from changes in a school's lead count for a stage.

    `lead_counts` has `partner_id`, `leads_before` and `leads`. The result adds `region` and signed
    deltas for `partners`, `students` and `sized_partners` (schools with a known student count).
    """
    partner_delta = (F.col("leads") > 0).cast("long") - (
        F.col("leads_before") > 0
    ).cast("long")
    return lead_counts.join(school_students, "partner_id").withColumns(
        {
            "partners": partner_delta,
            "sized_partners": F.when(
                F.col("students").isNotNull(), partner_delta
            ).otherwise(0),
            "students": (F.col("leads") - F.col("leads_before")) * F.col("students"),
        }
    )


def sum_metrics(deltas: DataFrame, *keys: str) -> DataFrame:
    """Sum the output of `metric_deltas`, grouped by `keys`."""
    return deltas.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in METRIC_COLUMNS)
    )


def finalize_metrics(totals: DataFrame) -> DataFrame:
    """Drop groups with no schools, and set `students` to null where no school has a known count."""
    students = F.when(F.col("sized_partners") > 0, F.col("students"))
    return totals.where(F.col("partners") > 0).withColumn("students", students)
