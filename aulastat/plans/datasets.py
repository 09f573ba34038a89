"""Intermediate report steps exposed as standalone datasets, for charts and metric validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulastat.functions.filters import Filters
from aulastat.functions.status import (
    ADOPTED,
    NO_INFO,
    PARTNER_CHANGE_LABELS,
    change_label,
)
from aulastat.operators.adoptions import evidence, aggregate_season_flags
from aulastat.operators.grid import cross_join_axis
from aulastat.operators.seasons import in_seasons
from aulastat.operators.sizes import repartition_by_row_count
from aulastat.plans import facts
from aulastat.plans.portfolios import (
    build_portfolios,
    category_status,
    current_season_rows,
    has_current_leads,
    previous_season_only_rows,
)
from aulastat.sources import Crm, Source


def season_scope(spark: SparkSession, source: Source, back: int = 1) -> DataFrame:
    """Return the leads for the configured season and the `back` seasons before it."""
    crm = Crm(spark, source)
    leads = crm["crm_lead"].where(in_seasons(crm.season(), back))
    seasons_back = (crm.season() - F.col("season")).alias("seasons_back")
    return leads.select("lead_id", "partner_id", "season", "stage_id", seasons_back)


def geo_region(spark: SparkSession, source: Source) -> DataFrame:
    """Return each school's commune, city and region: its place and two nearest ancestors."""
    partners = facts.partners_with_address(Crm(spark, source))
    return partners.select("partner_id", "commune", "city", "region", "region_id")


def owner_label(spark: SparkSession, source: Source) -> DataFrame:
    """Return each school's sales owner, with a display name derived from the login."""
    crm = Crm(spark, source)
    return facts.with_owner(crm, crm["partner"]).select(
        "partner_id", "user_id", "owner_name"
    )


def sold_categories(
    spark: SparkSession, source: Source, filters: Filters = ()
) -> DataFrame:
    """Return the category filter options: names adopted this season, with lead and product counts."""
    crm = facts.filter_recent_seasons(Crm(spark, source))
    adoptions = facts.categorized_adoptions(crm, filters)
    product_ids = F.collect_set("product_id").alias("books")
    per_lead = adoptions.groupBy("lead_id", "category").agg(product_ids)
    # Count each lead under its first product only, so neither metric needs a distinct count.
    return (
        per_lead.join(crm["crm_lead"], "lead_id", "left_semi")
        .select("category", F.posexplode("books").alias("place", "product_id"))
        .groupBy("category", "product_id")
        .agg(F.count_if(F.col("place") == 0).alias("leads"))
        .groupBy("category")
        .agg(F.sum("leads").alias("leads"), F.count("*").alias("products"))
    )


def adoption_status(
    spark: SparkSession, source: Source, filters: Filters = ()
) -> DataFrame:
    """Return the lead count, all flags and the status code for each school and recorded season."""
    crm = facts.filter_non_null_season(Crm(spark, source))
    return facts.filter_known_partners(crm, facts.season_statuses(crm, filters))


def own_adoption_flag(
    spark: SparkSession, source: Source, filters: Filters = ()
) -> DataFrame:
    """Flag adoption per school for the current and previous season, where the school has leads."""
    crm = facts.filter_recent_seasons(Crm(spark, source), back=1)
    own_evidence = evidence(facts.named_adoptions(crm, filters), "has_adoption")
    return facts.filter_known_partners(
        crm, aggregate_season_flags(crm["crm_lead"], own_evidence)
    )


def rival_adoption_flag(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each school has a rival product recorded, for the current and previous season."""
    crm = facts.filter_recent_seasons(Crm(spark, source), back=1)
    rival_evidence = evidence(crm["rival_adoption"], "has_rival")
    return facts.filter_known_partners(
        crm, aggregate_season_flags(crm["crm_lead"], rival_evidence)
    )


def info_flag(spark: SparkSession, source: Source, filters: Filters = ()) -> DataFrame:
    """Flag whether each school has adoption information, for the current and previous season."""
    crm = facts.filter_recent_seasons(Crm(spark, source), back=1)
    flags = facts.season_statuses(crm, filters).select(
        "partner_id", "season", "has_info"
    )
    return facts.filter_known_partners(crm, flags)


def own_adoption_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Count the distinct products and total copies adopted per school, season and category name."""
    crm = facts.filter_non_null_season(Crm(spark, source))
    copies = F.sum("copies").alias("copies")
    keys = ("partner_id", "season", "category")
    adoption_count = crm["own_adoption"].count()
    # Pre-aggregate per lead to avoid skew from leads with very many rows.
    products = (
        facts.deduplicated_adoptions(crm, "copies")
        .groupBy("lead_id", "partner_id", "season", "product_id")
        .agg(copies)
    )
    totals = (
        repartition_by_row_count(
            facts.join_named_category(crm, products), adoption_count, *keys
        )
        .groupBy(*keys)
        .agg(F.count_distinct("product_id").alias("products"), copies)
    )
    return facts.filter_known_partners(
        crm, repartition_by_row_count(totals, adoption_count, "partner_id")
    )


def partner_category_grid(
    spark: SparkSession, source: Source, filters: Filters = ()
) -> DataFrame:
    """Return heat map flags per school, sold category and season with leads (current or previous)."""
    crm = Crm(spark, source)
    portfolios = build_portfolios(crm, filters)
    season_structs = [
        F.struct(
            crm.season(back).alias("season"),
            F.col(f"adopted_{suffix}").alias("adopted"),
            F.col(f"other_{suffix}").alias("other"),
        )
        for back, suffix in enumerate(("current", "prev"))
    ]
    school_seasons = (
        facts.filter_known_partners(crm, portfolios.schools)
        .select("partner_id", F.inline(F.array(*season_structs)))
        .where(F.col("other").isNotNull())
    )
    grid = cross_join_axis(school_seasons, portfolios.sold)
    status = category_status("adopted", "other")
    return grid.select(
        "partner_id",
        "season",
        "category",
        (status == ADOPTED).cast("int").alias("has_adoption"),
        (status != NO_INFO).cast("int").alias("has_info"),
    )


def season_pair(
    spark: SparkSession, source: Source, filters: Filters = ()
) -> DataFrame:
    """Return each school's status for the current and previous season.

    Unlike in the report, the id is always populated.
    """
    crm = Crm(spark, source)
    return facts.filter_known_partners(crm, facts.status_pairs(crm, filters))


def season_pair_by_category(
    spark: SparkSession, source: Source, filters: Filters = ()
) -> DataFrame:
    """Return each school's status per sold category for the current and previous season.

    The id and category are always populated.
    """
    crm = Crm(spark, source)
    portfolios = build_portfolios(crm, filters)
    active_schools = facts.filter_known_partners(
        crm, portfolios.schools.where(has_current_leads())
    )
    statuses = current_season_rows(cross_join_axis(active_schools, portfolios.sold))
    statuses = statuses.unionByName(previous_season_only_rows(crm, portfolios))
    return statuses.select("partner_id", "category", "status_current", "status_prev")


def status_transition(
    spark: SparkSession, source: Source, filters: Filters = ()
) -> DataFrame:
    """Count schools per status transition, labelled as in the partner report."""
    label = change_label(
        F.col("status_prev"), F.col("status_current"), PARTNER_CHANGE_LABELS
    )
    return (
        season_pair(spark, source, filters)
        .groupBy("status_prev", "status_current")
        .agg(label.alias("status_change"), F.count("*").alias("partners"))
    )
