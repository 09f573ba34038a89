"""Streaming jobs that maintain tables from the lead change feed.

Spark's state store holds each lead's latest change, including deletes, so a late change can
neither overwrite a newer one nor restore a deleted lead.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulastat.functions.dates import MICROS_PER_HOUR
from aulastat.operators.changes import (
    CHANGE_ORDER,
    LEAD_VALUES,
    is_delete,
    get_latest_changes,
    latest_change_struct,
)
from aulastat.operators.stages import (
    METRIC_COLUMNS,
    metric_deltas,
    filter_known_stages,
    is_tracked,
    report_position,
    finalize_metrics,
    students_by_region,
)
from aulastat.sinks import Output, Table, materialize, output_folder
from aulastat.sources import Crm, Source
from aulastat.streaming.runner import (
    MicroBatch,
    Pace,
    read_or_empty,
    run_stream,
    build_static_lookup,
)

STALL_HOURS = 30 * 24

_POSITION_COLUMNS = ["partner_id", "stage_id"]


def stream_lead_state(
    spark: SparkSession, source: Source, output: Output = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain each lead's current state by applying the change feed to an initially empty table."""
    folder = f"{output_folder(spark, output)}/lead_state"
    table = Table(spark, f"{folder}/leads")
    columns = ["lead_id", *LEAD_VALUES, *CHANGE_ORDER]

    def process_batch(batch: MicroBatch) -> None:
        table.upsert(
            batch.rows, ["lead_id"], batch.version, delete=is_delete(), columns=columns
        )

    changes = Crm(spark, source).stream("lead_change", pace.source_options(spark))
    run_stream(
        get_latest_changes(changes).select("lead_id", "change.*"),
        folder,
        pace,
        process_batch,
    )
    return read_or_empty(table, changes.select(columns).schema.toDDL())


def stream_stage_report(
    spark: SparkSession, source: Source, output: Output = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain this season's school and student counts per region and tracked stage.

    Two state tables store each lead's school and stage, and the lead count per school and stage.
    They let a batch update the report for only the schools whose leads have moved.
    """
    crm = Crm(spark, source)
    folder = f"{output_folder(spark, output)}/stage_report_{crm.current_season}"
    report = Table(spark, f"{folder}/report")
    counted_leads = Table(spark, f"{folder}/counted_leads", "lead_id")
    lead_counts = Table(spark, f"{folder}/lead_counts", "partner_id")
    students = students_by_region(crm["enrolment"], crm["place"])
    label = crm.fingerprint(["enrolment", "place"])
    lookup_students = build_static_lookup(
        students, "partner_id", f"{folder}/students", label
    )

    def process_batch(batch: MicroBatch) -> None:
        updates = materialize(_new_lead_counts(batch, counted_leads, lead_counts))
        deltas = metric_deltas(
            filter_known_stages(updates, crm["crm_stage"]), lookup_students(updates)
        )
        aggs = dict.fromkeys(METRIC_COLUMNS, F.sum)
        totals = batch.new_totals(report, deltas, ["region", "stage_id"], **aggs)
        report.replace(finalize_metrics(totals), batch.version)
        columns = [*_POSITION_COLUMNS, "leads"]
        lead_counts.upsert(
            updates,
            _POSITION_COLUMNS,
            batch.version,
            delete=F.col("leads") == 0,
            columns=columns,
        )
        counted_leads.upsert(
            batch.rows, ["lead_id"], batch.version, delete=F.isnull("partner_id")
        )

    position = latest_change_struct(report_position(crm.season()).alias("position"))[
        "position"
    ].alias("position")
    changes = crm.stream("lead_change", pace.source_options(spark))
    positions = changes.groupBy("lead_id").agg(position).select("lead_id", "position.*")
    run_stream(positions, folder, pace, process_batch)
    schema = "region string, stage_id long, partners long, sized_partners long, students long"
    return read_or_empty(report, schema).drop("sized_partners")


def _new_lead_counts(batch: MicroBatch, counted: Table, counts: Table) -> DataFrame:
    """Return `leads_before` and `leads` for each school and stage whose count the batch changes."""
    deltas = batch.rows.dropna().withColumn("step", F.lit(1))
    if (previous_positions := batch.earlier(counted)) is not None:
        deltas = materialize(
            deltas.unionByName(previous_positions.withColumn("step", F.lit(-1)))
        )
    net_deltas = (
        deltas.groupBy(*_POSITION_COLUMNS)
        .agg(F.sum("step").alias("step"))
        .where(F.col("step") != 0)
    )
    if (existing := batch.earlier(counts, among=deltas)) is None:
        before = F.lit(0).cast("long")
    else:
        net_deltas = net_deltas.join(existing, _POSITION_COLUMNS, "left")
        before = F.zeroifnull("leads")
    return net_deltas.withColumns(
        {"leads_before": before, "leads": before + F.col("step")}
    ).drop("step")


def stream_stalled_leads(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    pace: Pace = Pace(),
    hours: int = STALL_HOURS,
) -> DataFrame:
    """Emit an alert each time a lead stays unchanged in a tracked stage for more than `hours`.

    Changes are grouped into tumbling windows of that length. Such a gap can only start at a
    window's last change and end at a window's first, so only those two are stored per lead and
    window. A late change that falls inside a gap updates or retracts the alert.

    Open gaps are measured against the latest event time across all leads, not wall-clock time.
    The `alerts` table is up to date after every batch.
    """
    folder = f"{output_folder(spark, output)}/stalled_leads_{hours}h"
    table, alerts = (
        Table(spark, f"{folder}/{name}", "lead_id") for name in ("periods", "alerts")
    )
    clock = Table(spark, f"{folder}/clock")
    timers = Table(spark, f"{folder}/timers", "due")
    keys = ["lead_id", "period"]
    deadline = F.unix_micros("changed_at") + hours * MICROS_PER_HOUR

    def process_batch(batch: MicroBatch) -> None:
        event_times = batch.rows.select(F.unix_micros("changed_at").alias("now"))
        clock.replace(
            batch.new_totals(clock, event_times, [], now=F.max), batch.version
        )
        max_event_time = _event_time_after_version(clock, batch.version)
        leads = _changed_or_expired_leads(batch, timers, clock)
        periods = batch.rows
        if (existing := batch.earlier(table, among=leads)) is not None:
            unchanged = existing.join(periods, keys, "left_anti")
            periods = periods.unionByName(unchanged)
        resumed_at = F.lead("first_at").over(
            Window.partitionBy("lead_id").orderBy("period")
        )
        periods = periods.withColumn("resumed_at", resumed_at)
        periods = materialize(periods.dropna(subset="stage_id"))
        is_stalled = deadline < F.coalesce(F.unix_micros("resumed_at"), max_event_time)
        pending = periods.where(F.isnull("resumed_at") & ~is_stalled)
        timers.append(pending.select("lead_id", deadline.alias("due")), batch.version)
        table.upsert(batch.rows, keys, batch.version)
        _replace_alerts(batch, alerts, leads, periods.where(is_stalled))

    changes = Crm(spark, source).stream("lead_change", pace.source_options(spark))
    period = F.floor(F.unix_seconds("changed_at") / (hours * 3600)).alias("period")
    tracked_stage = F.when(~is_delete() & is_tracked(), F.col("stage_id")).alias(
        "stage_id"
    )
    period_bounds = changes.groupBy("lead_id", period).agg(
        F.min("changed_at").alias("first_at"),
        latest_change_struct(tracked_stage).alias("last"),
    )
    run_stream(
        period_bounds.select(*keys, "first_at", "last.*"), folder, pace, process_batch
    )
    id_fields = "change_id long, lead_id long, stage_id long"
    return read_or_empty(
        alerts, f"{id_fields}, quiet_since timestamp, resumed_at timestamp"
    )


def _event_time_after_version(clock: Table, version: int) -> Column:
    return F.lit(clock.read(before=version + 1).first().now).cast("long")


def _changed_or_expired_leads(
    batch: MicroBatch, timers: Table, clock: Table
) -> DataFrame:
    """Return the batch's leads and those whose timers expire as the batch advances event time."""
    if not timers.exists(before=batch.version):
        return batch.rows
    bounds = (
        _event_time_after_version(clock, version)
        for version in (batch.version - 1, batch.version)
    )
    expired = timers.read(before=batch.version).where(F.col("due").between(*bounds))
    return materialize(batch.rows.select("lead_id").union(expired.select("lead_id")))


def _replace_alerts(
    batch: MicroBatch, alerts: Table, leads: DataFrame, stalled: DataFrame
) -> None:
    """Upsert alerts for the `stalled` periods and delete all other alerts for `leads`."""
    quiet_since = F.col("changed_at").alias("quiet_since")
    keys = ["change_id", "lead_id"]
    updates = stalled.select(*keys, "stage_id", quiet_since, "resumed_at")
    if (existing := batch.earlier(alerts, among=leads)) is not None:
        retracted = existing.select(keys).join(updates, keys, "left_anti")
        updates = updates.unionByName(retracted, allowMissingColumns=True)
    alerts.upsert(updates, keys, batch.version, delete=F.isnull("quiet_since"))
