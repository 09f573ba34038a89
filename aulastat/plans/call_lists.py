"""Call lists of schools for sales outreach, cross-selling and status audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulastat.functions.status import NO_INFO
from aulastat.operators.joins import join_null_safe
from aulastat.operators.ranking import top_n_per_group
from aulastat.operators.sizes import broadcast_if_small
from aulastat.plans import facts
from aulastat.sinks import materialize
from aulastat.sources import Crm, Source


def largest_uninformed_partners(
    spark: SparkSession, source: Source, limit: int = 10
) -> DataFrame:
    """Return each sales user's largest schools with a lead this season but no information yet."""
    crm = Crm(spark, source)
    no_info_partners = facts.status_pairs(crm).where(F.col("status_current") == NO_INFO)
    schools = facts.with_school_size(
        crm, no_info_partners.join(crm["partner"], "partner_id")
    )
    order_by = [F.desc_nulls_last("students"), "partner_id"]
    name = F.col("display_name").alias("name")
    return top_n_per_group(schools, ["user_id"], order_by, limit).select(
        "user_id", "position", "partner_id", name, "students", "status_prev"
    )


def cross_sell_gaps(spark: SparkSession, source: Source, limit: int = 3) -> DataFrame:
    """For each adopting school, return its region's top categories that it has not adopted.

    Each region's ranking is one array, bounded by the size of the category table. It is filtered
    and sliced per school before being exploded, which avoids shuffling one row per candidate.
    """
    crm = facts.filter_recent_seasons(Crm(spark, source))
    adoptions = facts.join_leads(crm, facts.named_adoptions(crm))
    portfolios = adoptions.groupBy("partner_id").agg(
        F.collect_set("category").alias("adopted")
    )
    schools = materialize(facts.with_region(crm, portfolios))
    ranking_entry = F.struct((-F.col("count")).alias("negated"), "category")
    rankings = (
        schools.select("region", F.explode("adopted").alias("category"))
        .groupBy("region", "category")
        .count()
        .groupBy("region")
        .agg(F.sort_array(F.collect_list(ranking_entry)).alias("ranking"))
    )
    rankings = broadcast_if_small(rankings, crm["place"], crm["category"])
    gaps = F.filter(
        "ranking", lambda entry: ~F.array_contains("adopted", entry.category)
    )
    recommendations = join_null_safe(schools, rankings, "region").select(
        "partner_id",
        "region",
        F.posexplode(F.slice(gaps, 1, limit)).alias("index", "gap"),
    )
    return recommendations.select(
        "partner_id",
        (F.col("index") + 1).alias("position"),
        "region",
        "gap.category",
        (-F.col("gap.negated")).alias("region_adopters"),
    )


def status_audit_sample(
    spark: SparkSession, source: Source, size: int = 20, seed: int = 1
) -> DataFrame:
    """Return a reproducible sample of schools, stratified by region and status, for phone audits.

    Sampling uses a hash of the seed and id, so it does not depend on row order.
    `weight` is the number of schools that each sampled school represents.
    """
    crm = Crm(spark, source)
    schools = facts.with_region(crm, facts.current_statuses(crm))
    stratum_keys = ["region", "status"]
    sample_hash = F.xxhash64(F.lit(seed).cast("long"), "partner_id")
    sampled = top_n_per_group(schools, stratum_keys, [sample_hash, "partner_id"], size)
    stratum_sizes = schools.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(size))
    return join_null_safe(sampled, stratum_sizes, *stratum_keys).select(
        "partner_id", *stratum_keys, "stratum_size", weight.alias("weight")
    )
