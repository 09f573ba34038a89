"""Derive each lead's current state and stage history from the change data capture (CDC) feed.

Each change contains the lead's new values. Changes may arrive late or be duplicated; a lead's
changes are ordered by `changed_at`, then `change_id`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulastat.operators.timelines import Timelines, apply_over_timelines

CHANGE_ORDER = ("changed_at", "change_id")
LEAD_VALUES = ("partner_id", "season", "stage_id")


def is_delete(op_col: str = "op") -> Column:
    """Return whether a change deletes its lead. Any other operation is an upsert."""
    return F.col(op_col) == "delete"


def latest_change_struct(*values: Column | str) -> Column:
    """Aggregate to a struct of the latest change's `changed_at`, `change_id` and `values`."""
    return F.max(F.struct(*CHANGE_ORDER, *values))


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest `change` struct for each `lead_id` in a batch or streaming DataFrame."""
    return changes.groupBy("lead_id").agg(
        latest_change_struct("op", *LEAD_VALUES).alias("change")
    )


def with_latest_change(
    leads: DataFrame, latest_changes: DataFrame, how: str
) -> DataFrame:
    """Join `leads` to `latest_changes`; `change` is null unless it is newer than the lead.

    A lead's version is its `updated_at` and `change_id`; nulls sort first.
    """
    lead_version = F.struct(F.col("updated_at").alias("changed_at"), "change_id")
    is_newer = F.struct(*(f"change.{name}" for name in CHANGE_ORDER)) > lead_version
    joined = leads.join(latest_changes, "lead_id", how)
    return joined.withColumn("change", F.when(is_newer, F.col("change")))


def with_null_change_id(snapshot: DataFrame) -> DataFrame:
    """Add a null `change_id` to the snapshot, so a change with the same timestamp still applies."""
    return snapshot.withColumn("change_id", F.lit(None).cast("long"))


def merge_lead_changes(
    leads: DataFrame, latest_changes: DataFrame, changed_only: bool
) -> DataFrame:
    """Upsert newer changes from `latest_changes` into `leads`, which must have an `op` column.

    Columns missing from the feed keep their values, and deleted leads remain, marked by `op`.
    """
    change = F.col("change")
    merged = with_latest_change(leads, latest_changes, "full").where(
        change.isNotNull() | (not changed_only)
    )
    column_mapping = {name: name for name in (*LEAD_VALUES, "change_id", "op")}
    updates = {
        name: F.when(change.isNull(), F.col(name)).otherwise(change[source_field])
        for name, source_field in (
            column_mapping | {"updated_at": "changed_at"}
        ).items()
    }
    return merged.withColumns(updates).select(leads.columns)


def build_stage_intervals(changes: DataFrame) -> DataFrame:
    """Return one row per continuous interval a lead spent in a stage, numbered from 1 in `spell`.

    A delete closes an interval without opening another. `valid_to` is null for an open interval,
    and `changes` counts the distinct changes within the interval.
    """
    state = F.when(~is_delete(), F.struct("stage_id")).alias("state")
    rows = changes.select("lead_id", *CHANGE_ORDER, state)
    return apply_over_timelines(
        rows, ["lead_id"], CHANGE_ORDER, _compute_intervals, sample=changes
    )


def _compute_intervals(rows: DataFrame, timelines: Timelines) -> DataFrame:
    rows = timelines.annotate(
        timelines.distinct(rows),
        previous={"state_before": F.col("state")},
        following={"next_at": F.col("changed_at")},
    )
    is_interval_start = ~F.col("state").eqNullSafe(F.col("state_before"))
    rows = timelines.annotate(
        rows.where(F.col("state").isNotNull()),
        running={"spell": is_interval_start.cast("int")},
    )
    is_closed = F.count("next_at") == F.count("*")
    interval_number = F.col("spell").cast("int").alias("spell")
    return rows.groupBy(
        "lead_id", interval_number, F.col("state.stage_id").alias("stage_id")
    ).agg(
        F.min("changed_at").alias("valid_from"),
        F.when(is_closed, F.max("next_at")).alias("valid_to"),
        F.count("*").alias("changes"),
    )


def build_stage_transitions(changes: DataFrame) -> DataFrame:
    """Return one row per stage transition, with `from_stage`, `to_stage` and `micros` in stage.

    Deletes and changes without a stage are ignored. `micros` counts from entry into `from_stage`.
    """
    stage_changes = changes.where(~is_delete() & F.col("stage_id").isNotNull())
    rows = stage_changes.select("lead_id", *CHANGE_ORDER, "stage_id")
    return apply_over_timelines(
        rows, ["lead_id"], CHANGE_ORDER, _compute_transitions, sample=rows
    )


def _compute_transitions(rows: DataFrame, timelines: Timelines) -> DataFrame:
    rows = timelines.annotate(
        timelines.distinct(rows), previous={"from_stage": F.col("stage_id")}
    )
    stage_entries = rows.where(~F.col("stage_id").eqNullSafe(F.col("from_stage")))
    stage_entries = timelines.annotate(
        stage_entries, previous={"entered_at": F.col("changed_at")}
    )
    return stage_entries.where(F.col("from_stage").isNotNull()).select(
        "lead_id",
        "from_stage",
        F.col("stage_id").alias("to_stage"),
        (F.unix_micros("changed_at") - F.unix_micros("entered_at")).alias("micros"),
    )


def join_changes_as_of(events: DataFrame, changes: DataFrame) -> DataFrame:
    """Join each distinct event to its lead's latest `change` as of `recorded_at`, or null if none.

    An event is identified by its `source` and `id`. Events and changes are sorted into one timeline
    per lead and the latest change is forward-filled, which avoids a many-to-many join.
    """
    has_join_keys = F.col("lead_id").isNotNull() & F.col("recorded_at").isNotNull()
    change = F.struct(*CHANGE_ORDER, "op", *LEAD_VALUES)
    # The empty source sorts a change before events with the same timestamp.
    change_rows = changes.select(
        F.lit(""), "change_id", "lead_id", "changed_at", change
    )
    change_rows = change_rows.toDF("source", "id", "lead_id", "recorded_at", "mark")
    rows = change_rows.unionByName(
        events.where(has_join_keys), allowMissingColumns=True
    )

    def forward_fill(rows: DataFrame, timelines: Timelines) -> DataFrame:
        rows = timelines.annotate(
            timelines.distinct(rows), greatest={"change": F.col("mark")}
        )
        return rows.where(F.col("mark").isNull()).drop("mark")

    joined = apply_over_timelines(
        rows, ["lead_id"], ["recorded_at", "source", "id"], forward_fill, sample=rows
    )
    return joined.unionByName(
        events.where(~has_join_keys).distinct(), allowMissingColumns=True
    )
