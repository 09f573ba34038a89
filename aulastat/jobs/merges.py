"""Change data capture (CDC) jobs that maintain tables from the lead change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulastat.operators.changes import (
    with_null_change_id,
    is_delete,
    get_latest_changes,
    merge_lead_changes,
    build_stage_intervals,
    with_latest_change,
)
from aulastat.operators.joins import make_batch_key_filter
from aulastat.operators.sizes import estimated_bytes
from aulastat.plans import facts
from aulastat.session import broadcast_threshold
from aulastat.sinks import Output, Table, materialize, output_folder
from aulastat.sources import Crm, Source

STATUS_KEYS = ["partner_id", "season"]


def lead_change_merge(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Merge the change feed into the stored table `crm_lead`, and return that table.

    The table is initialized from the snapshot and rebuilt whenever the snapshot's files change.
    It retains each lead's latest change, including tombstones, so the merge is idempotent and the
    feed may be applied in any batches and in any order.

    While the change volume is small, only the affected leads are upserted. Otherwise the table is
    fully rewritten once, so that reads never have to shuffle its large notes.
    """
    crm = Crm(spark, source)
    table = Table(spark, f"{output_folder(spark, output)}/crm_lead")
    fingerprint = crm.fingerprint(["crm_lead"])
    feed = crm["lead_change"]
    is_incremental = False
    if not table.holds(fingerprint):
        leads = with_null_change_id(crm["crm_lead"]).withColumn("op", F.lit("insert"))
        if table.exists():
            existing = table.read(with_deleted=True).withColumnRenamed(
                "updated_at", "changed_at"
            )
            feed = feed.union(existing.dropna(subset="change_id").select(feed.columns))
    elif (
        is_incremental := estimated_bytes(feed) + table.upserted_bytes()
        <= broadcast_threshold(spark) / 2
    ):
        leads = table.read(
            only=make_batch_key_filter(feed, "lead_id"), with_deleted=True
        )
    else:
        leads = table.read(with_deleted=True)
    merged = merge_lead_changes(
        leads, get_latest_changes(feed), changed_only=is_incremental
    )
    table.upsert(
        merged,
        ["lead_id"],
        delete=is_delete(),
        label=fingerprint,
        afresh=not is_incremental,
    )
    return table.read().drop("change_id", "op")


def partner_status_upsert(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Upsert the `partner_status` table from the change feed, and return the status changes.

    The first run initializes it from the snapshot with each school's status per season.
    Reassigning a lead can change two rows: one for its old school or season and one for the new.
    The returned diff is relative to the snapshot and is written to `status_changes` before it is
    applied, so a repeated or resumed run returns the same result.
    """
    crm = Crm(spark, source)
    folder = output_folder(spark, output)
    table = Table(spark, f"{folder}/partner_status")
    log = Table(spark, f"{folder}/status_changes")
    fingerprint = crm.fingerprint(
        {*facts.STATUS_TABLES, "partner", "lead_change"} - {"company"}
    )
    if table.holds(fingerprint) and log.holds(fingerprint):
        return log.read()
    statuses = materialize(_statuses_before_and_after(crm))
    if is_initial_load := not table.exists():
        snapshot = statuses.select(*STATUS_KEYS, F.col("status_before").alias("status"))
        table.upsert(snapshot.dropna(), STATUS_KEYS)
    changes = pending = log.refresh(fingerprint, lambda: _diff_statuses(statuses))
    if not is_initial_load:
        existing = table.read().withColumnRenamed("status", "status_before")
        pending = _diff_statuses(
            existing.join(statuses.drop("status_before"), STATUS_KEYS, "full")
        )
    apply_status_changes(table, pending, fingerprint)
    return changes


def _diff_statuses(statuses: DataFrame) -> DataFrame:
    before = F.col("status_before")
    after = F.col("status_after")
    action = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    return statuses.where(~before.eqNullSafe(after)).withColumn("action", action)


def apply_status_changes(
    table: Table, changes: DataFrame, label: str | None = None
) -> None:
    """Idempotently apply the changes returned by `partner_status_upsert` to `table`."""
    columns = [*STATUS_KEYS, F.col("status_after").alias("status")]
    is_deleted = F.col("action") == "delete"
    table.upsert(changes, STATUS_KEYS, delete=is_deleted, columns=columns, label=label)


def _statuses_before_and_after(crm: Crm) -> DataFrame:
    """Compute each school's status per season before and after applying the change feed.

    A lead's own status does not depend on the feed, so both are computed in a single pass.
    """
    snapshot = with_null_change_id(crm["crm_lead"])
    latest = get_latest_changes(crm["lead_change"])
    leads = facts.with_lead_status(crm, with_latest_change(snapshot, latest, "full"))
    status, change = F.col("status"), F.col("change")
    snapshot_row = F.struct(
        *STATUS_KEYS,
        status.alias("status_before"),
        F.when(change.isNull(), status).alias("status_after"),
    )
    feed_row = F.struct(
        *(change[key].alias(key) for key in STATUS_KEYS),
        F.lit(None).cast("int").alias("status_before"),
        F.when(~is_delete("change.op"), status).alias("status_after"),
    )
    statuses = (
        leads.select(F.inline(F.array(snapshot_row, feed_row)))
        .dropna(subset=STATUS_KEYS)
        .groupBy(*STATUS_KEYS)
        .agg(
            *(
                F.min(column).alias(column)
                for column in ("status_before", "status_after")
            )
        )
    )
    return facts.filter_known_partners(crm, statuses)


def lead_stage_history(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write the intervals each lead spent in each stage to `stage_history`, and return them."""
    crm = Crm(spark, source)
    table = Table(spark, f"{output_folder(spark, output)}/stage_history")
    return table.refresh(
        crm.fingerprint(["lead_change"]),
        lambda: build_stage_intervals(crm["lead_change"]),
    )
