"""Detect duplicate partner records, which split a school's adoption history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulastat.functions.filters import Filters
from aulastat.functions.text import folded, plain_name
from aulastat.operators.components import connected_components, link_by_key
from aulastat.operators.sizes import with_join_hint
from aulastat.operators.skew import skew_aware_join, with_group_totals
from aulastat.plans import facts
from aulastat.plans.reports import partner_report
from aulastat.sinks import materialize
from aulastat.sources import Crm, Source

# A name is generic if the places that use it exceed both this share and this count.
GENERIC_NAME_SHARE = 0.03
GENERIC_NAME_PLACES = 3


def duplicate_partner_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster partner records that are transitively linked by school code or e-mail.

    Matching ignores case and surrounding spaces. `cluster_id` is the lowest id in the cluster, and
    `cluster_status` is the current season's status across the leads of all its records.
    """
    crm = Crm(spark, source)
    records = _clustered_records(crm).join(
        facts.current_statuses(crm), "partner_id", "left"
    )
    return with_group_totals(
        materialize(records),
        "cluster_id",
        F.count("*").alias("cluster_size"),
        F.min("status").alias("cluster_status"),
    ).select("partner_id", "cluster_id", "cluster_size", "cluster_status")


def merged_school_status_change(
    spark: SparkSession, source: Source, filters: Filters = ()
) -> DataFrame:
    """Build the partner report with one row per duplicate cluster, keyed by its lowest id.

    A school that was re-entered between seasons appears in the standard report as one loss and
    one win. This report uses the best status across all its records in each season.
    """
    crm = Crm(spark, source)
    statuses = (
        _clustered_records(crm)
        .join(facts.status_pairs(crm, filters), "partner_id")
        .groupBy(F.col("cluster_id").alias("partner_id"))
        .agg(*(F.min(name).alias(name) for name in ("status_current", "status_prev")))
    )
    return partner_report(crm, statuses)


def _clustered_records(crm: Crm) -> DataFrame:
    """Map each `partner_id` to its `cluster_id`."""
    node_keys = (
        crm["partner"]
        .select("partner_id", F.explode(_match_keys()))
        .toDF("node", "key")
    )
    components = connected_components(link_by_key(node_keys)).withColumnRenamed(
        "node", "partner_id"
    )
    records = crm["partner"].join(components, "partner_id", "left")
    return records.select(
        "partner_id", F.coalesce("head", "partner_id").alias("cluster_id")
    )


def _match_keys() -> Column:
    """Return an array of the record's normalized school code and e-mail keys, omitting nulls."""
    keys = [
        F.concat(F.lit(f"{name}:"), folded(F.col(name)))
        for name in ("school_code", "email")
    ]
    return F.array_compact(F.array(*keys))


def partner_name_matching(
    spark: SparkSession, source: Source, min_score: float = 0.9
) -> DataFrame:
    """Fuzzy-match partner records by name within each commune.

    Case, accents, punctuation and remarks are ignored, and numbers must match. Names that differ by
    one deleted, inserted, substituted or moved character match if their similarity is at least
    `min_score`. A record with no known place inherits the commune of its matches, if it is unique.

    Returns one row per matched record; `match_id` is the lowest id in its group. `is_stock_name`
    flags generic names used in many communes, such as "rural school", which two schools in one
    commune may well share. These records must also share a code or e-mail, or have neither.
    """
    crm = Crm(spark, source)
    name = F.col("display_name")
    match_cols = (
        name.alias("name"),
        plain_name(name).alias("plain_name"),
        _match_keys().alias("marks"),
    )
    records = facts.partners_with_address(crm)
    records = materialize(
        records.select("partner_id", *match_cols, "commune_id", "commune", "region")
    )
    name_variants = materialize(
        _with_blocking_keys(records.dropna(subset="plain_name"))
    )
    max_places = max(GENERIC_NAME_PLACES, GENERIC_NAME_SHARE * crm["place"].count())
    match_attributes = _settings(name_variants, max_places, min_score)
    records = materialize(
        records.drop("commune_id").join(match_attributes, "partner_id")
    )
    components = connected_components(_name_match_edges(records, min_score))
    members = components.union(components.select("head", "head").distinct()).toDF(
        "partner_id", "match_id"
    )
    return with_group_totals(
        materialize(members.join(records, "partner_id")),
        "match_id",
        F.count("*").alias("match_size"),
        F.bool_or("is_widespread").alias("is_stock_name"),
    ).select(
        "partner_id",
        "match_id",
        "match_size",
        "is_stock_name",
        "name",
        "commune",
        "region",
    )


def _with_blocking_keys(records: DataFrame, *extra_cols: Column) -> DataFrame:
    """Hash each name and its single-character deletions, so names one edit apart share a key."""
    name = F.col("plain_name")
    deletion_pos = F.col("gap")
    variant = F.when(deletion_pos == 0, name).otherwise(
        F.overlay(name, F.lit(""), deletion_pos, 1)
    )
    return (
        records.withColumn("numbers", F.regexp_replace(name, r"\P{N}+", ""))
        .withColumn("gap", F.explode(F.sequence(F.lit(0), F.length(name))))
        .select(
            *("partner_id", "commune_id", *extra_cols),
            F.xxhash64("numbers", variant).alias("key"),
            F.length(variant).alias("common"),
            F.length(name).alias("letters"),
        )
    )


def _score(other_length_col: str) -> Column:
    """Return the fraction of characters shared by two names with the same blocking key."""
    return 2 * F.col("common") / (F.col("letters") + F.col(other_length_col))


def _settings(
    name_variants: DataFrame, max_places: float, min_score: float
) -> DataFrame:
    """Return each record's own or inferred `commune_id` and its name's `is_widespread` flag."""
    commune = F.col("commune_id")
    key_stats = name_variants.groupBy("key").agg(
        F.count_distinct(commune).alias("places"),
        F.min(commune).alias("lowest"),
        F.max(commune).alias("highest"),
        F.min(F.when(commune.isNotNull(), F.col("letters"))).alias("shortest"),
        (F.min("partner_id") < F.max("partner_id")).alias("is_shared"),
    )
    key_stats = with_join_hint(materialize(key_stats.where("is_shared")))

    def value_if_matched(column: str) -> Column:
        return F.when(_score("shortest") >= min_score, F.col(column))

    min_commune = F.min(value_if_matched("lowest"))
    max_commune = F.max(value_if_matched("highest"))
    return (
        skew_aware_join(name_variants, key_stats, "key", "left")
        .groupBy("partner_id")
        .agg(
            F.coalesce(
                F.min(commune), F.when(min_commune == max_commune, min_commune)
            ).alias("commune_id"),
            (F.zeroifnull(F.max(value_if_matched("places"))) > max_places).alias(
                "is_widespread"
            ),
        )
    )


def _name_match_edges(records: DataFrame, min_score: float) -> DataFrame:
    """Build edges to the shortest name per blocking key and commune, which maximizes the score."""
    match_key = F.explode_outer(F.when(F.col("is_widespread"), F.col("marks"))).alias(
        "mark"
    )
    keyed = _with_blocking_keys(records, match_key).withColumn(
        "key", F.xxhash64("key", "commune_id", "mark")
    )
    sort_key = F.struct("letters", "partner_id")
    hubs = keyed.groupBy("key").agg(
        F.min(sort_key).alias("hub"), F.max(sort_key).alias("last")
    )
    hubs = with_join_hint(materialize(hubs.where("hub < last").drop("last")))
    edges = skew_aware_join(keyed, hubs, "key").where(
        _score("hub.letters") >= min_score
    )
    endpoints = (func("partner_id", "hub.partner_id") for func in (F.greatest, F.least))
    return edges.select(*endpoints).toDF("high", "low").where("high > low").distinct()
