"""Data quality audits for records the reports silently drop, null out or count inconsistently."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulastat.functions.status import is_adopted
from aulastat.functions.text import lower_and_strip_accents
from aulastat.operators.changes import LEAD_VALUES, get_latest_changes
from aulastat.operators.geography import with_reported_region
from aulastat.operators.sizes import broadcast_if_small
from aulastat.operators.stages import LOST, WON
from aulastat.plans import facts
from aulastat.plans.choices import partition_choices_by_school, unpack_categories
from aulastat.sources import Crm, Source

# Maps each foreign key used by the reports to the table it references.
FOREIGN_KEYS = {
    "place.parent_id": "place",
    "product.category_id": "category",
    "partner.place_id": "place",
    "partner.user_id": "app_user",
    "enrolment.partner_id": "partner",
    "enrolment.region_id": "place",
    "crm_lead.partner_id": "partner",
    "crm_lead.stage_id": "crm_stage",
    "own_adoption.lead_id": "crm_lead",
    "own_adoption.product_id": "product",
    "rival_adoption.lead_id": "crm_lead",
}


def broken_link_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Audit referential integrity by counting total, null and orphan rows per foreign key.

    Each table is scanned once. Foreign and primary key values are matched in a single aggregation,
    where map-side partial aggregation reduces a hot key to one row per task.
    """
    crm = Crm(spark, source)
    tables = sorted(
        {fk.split(".")[0] for fk in FOREIGN_KEYS} | set(FOREIGN_KEYS.values())
    )
    # Placeholder rows ensure that foreign keys with empty tables are reported with zero counts.
    placeholders = spark.range(len(FOREIGN_KEYS), numPartitions=1).select(
        F.inline(
            F.array(
                _key_occurrence_struct(F.col("id").cast("int"), F.lit(None), is_id=True)
            )
        )
    )
    occurrences = reduce(
        DataFrame.unionByName,
        (_key_occurrences(crm, name) for name in tables),
        placeholders,
    )
    value_counts = occurrences.groupBy("link", "value").agg(
        F.count_if(~F.col("is_id")).alias("rows"), F.bool_or("is_id").alias("is_known")
    )
    row_count = F.col("rows")
    is_null = F.col("value").isNull()
    is_orphan = ~is_null & ~F.col("is_known")
    audit = value_counts.groupBy("link").agg(
        F.sum(row_count).alias("total_rows"),
        F.sum(F.when(is_null, row_count).otherwise(0)).alias("null_rows"),
        F.sum(F.when(is_orphan, row_count).otherwise(0)).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_ids"),
    )
    return audit.withColumn("link", F.lit(list(FOREIGN_KEYS))[F.col("link")])


def _key_occurrences(crm: Crm, table: str) -> DataFrame:
    """Emit a row per foreign key value in the table, and per id for each key referencing it."""
    df = crm[table]
    occurrences = []
    for fk_index, (fk, parent_table) in enumerate(FOREIGN_KEYS.items()):
        child_table, column = fk.split(".")
        if child_table == table:
            occurrences.append(
                _key_occurrence_struct(F.lit(fk_index), df[column], is_id=False)
            )
        if parent_table == table:
            occurrences.append(
                _key_occurrence_struct(F.lit(fk_index), df[0], is_id=True)
            )
    return df.select(F.inline(F.array(*occurrences)))


def _key_occurrence_struct(fk_index: Column, value: Column, is_id: bool) -> Column:
    return F.struct(
        fk_index.alias("link"), value.alias("value"), F.lit(is_id).alias("is_id")
    )


def region_path_mismatch(spark: SparkSession, source: Source) -> DataFrame:
    """Find schools that report students in a region other than their address region.

    The stage report uses the reported region while the status reports use the address, so these
    schools appear under different regions. Places are compared by id, not by name.
    """
    crm = Crm(spark, source)
    reported = crm["enrolment"].groupBy("partner_id", "region_id")
    reported = with_reported_region(
        reported.agg(F.sum("students").alias("students")), crm["place"]
    )
    addresses = facts.partners_with_address(crm).select(
        "partner_id",
        F.col("region_id").alias("address_region_id"),
        F.col("region").alias("address_region"),
    )
    return (
        reported.join(addresses, "partner_id")
        .where(~F.col("region_id").eqNullSafe(F.col("address_region_id")))
        .select(
            "partner_id",
            "region_id",
            F.col("region").alias("reported_region"),
            "address_region_id",
            "address_region",
            "students",
        )
    )


def category_name_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Find this season's category names that differ only in case, accents or surrounding spaces.

    The reports compare names exactly, so these variants split one subject across several rows and
    are missed by filters. `partners` counts the schools under an exact name, and `subject_partners`
    counts the distinct schools across all its variants.
    """
    crm = facts.filter_recent_seasons(Crm(spark, source))
    adoptions = unpack_categories(crm, partition_choices_by_school(crm))
    first_variant = F.min("category").over(Window.partitionBy("partner_id", "subject"))
    subject_window = Window.partitionBy("subject")
    return (
        adoptions.withColumn("subject", lower_and_strip_accents(F.trim("category")))
        .withColumn("is_first", F.col("category") == first_variant)
        .groupBy("subject", "category")
        .agg(
            F.count("*").alias("partners"), F.count_if("is_first").alias("counted_here")
        )
        .withColumn("subject_partners", F.sum("counted_here").over(subject_window))
        .withColumn("variants", F.count("*").over(subject_window))
        .where(F.col("variants") > 1)
        .select("subject", "category", "partners", "subject_partners")
    )


def stage_outcome_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find this season's closed leads whose stage outcome contradicts their adoption status.

    A lead is listed if it is won but has no adoption that the status reports count, or if it is
    lost but has one.
    """
    crm = facts.filter_recent_seasons(Crm(spark, source))
    outcome = F.col("outcome")
    closed_stages = (
        crm["crm_stage"].where(outcome.isin(WON, LOST)).select("stage_id", outcome)
    )
    closed_leads = crm["crm_lead"].join(broadcast_if_small(closed_stages), "stage_id")
    return (
        facts.with_lead_status(crm, closed_leads)
        .where((outcome == WON) != is_adopted("status"))
        .select("lead_id", "partner_id", "stage_id", "outcome", "status")
    )


def lead_feed_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find leads whose snapshot has values that are missing from the change feed.

    Any table built only from the feed is incorrect for these leads. `reason` is `values_differ` if
    the snapshot is at least as recent as the lead's latest change but differs from it in the
    columns listed in `differs_in`. It is `never_delivered` if the lead was updated within the
    feed's time range but has no change records.
    """
    crm = Crm(spark, source)
    feed = crm["lead_change"]
    change = F.col("change")
    updated_at = F.col("updated_at")
    diff_cols = [
        F.when(~F.col(name).eqNullSafe(change[name]), name) for name in LEAD_VALUES
    ]
    is_mismatch = (updated_at >= change["changed_at"]) & (F.size("differs_in") > 0)
    feed_bounds = (
        feed.agg(agg_func("changed_at")).scalar() for agg_func in (F.min, F.max)
    )
    is_missing = change.isNull() & updated_at.between(*feed_bounds)
    reason = (
        F.when(is_mismatch, "values_differ")
        .when(is_missing, "never_delivered")
        .alias("reason")
    )
    change_cols = "change.change_id", "change.changed_at"
    return (
        crm["crm_lead"]
        .join(get_latest_changes(feed), "lead_id", "left")
        .withColumn("differs_in", F.array_compact(F.array(*diff_cols)))
        .select("lead_id", "updated_at", *change_cols, "differs_in", reason)
        .dropna(subset="reason")
    )
