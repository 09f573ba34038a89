"""Business rules shared by all reports and analyses, applied to the tables of a `Crm`.

A school *adopts* in a season if one of its leads for that season has an own adoption of a product
in a named category. Otherwise, it did *not adopt* if those leads have a rival adoption, and there
is *no information* if they have none.

Data is aggregated per school before it is joined to the partner table, because a central buyer
may hold a large share of all leads and skew the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulastat.functions.filters import Filters
from aulastat.functions.status import status_code
from aulastat.functions.text import UNASSIGNED, owner_name
from aulastat.operators.adoptions import (
    evidence,
    flag_leads,
    status_per_season,
    with_category,
)
from aulastat.operators.geography import with_address
from aulastat.operators.seasons import in_seasons, pair_seasons
from aulastat.operators.sizes import broadcast_if_small, fits_broadcast
from aulastat.operators.skew import skew_aware_join
from aulastat.sources import Crm

# Source tables used to derive a school's status.
STATUS_TABLES = (
    "company",
    "category",
    "product",
    "crm_lead",
    "own_adoption",
    "rival_adoption",
)


def filter_recent_seasons(crm: Crm, back: int = 0) -> Crm:
    """Filter leads to the current season and the `back` preceding seasons.

    The CRM assigns lead ids in creation order, so filtering on their range lets scans of both
    adoption tables skip most historical data. Unordered ids only make data skipping less
    effective. For a small lead table, computing the range would cost more than it saves.
    """
    crm = crm.where(in_seasons(crm.season(), back), "crm_lead")
    if fits_broadcast(crm["crm_lead"]):
        return crm
    min_id, max_id = crm["crm_lead"].agg(F.min("lead_id"), F.max("lead_id")).first()
    return crm.where(
        F.col("lead_id").between(min_id, max_id), "own_adoption", "rival_adoption"
    )


def filter_up_to_season(crm: Crm, back: int = 0) -> Crm:
    """Filter leads to seasons up to and including the current season minus `back` years."""
    return crm.where(F.col("season") <= crm.season(back), "crm_lead")


def filter_non_null_season(crm: Crm) -> Crm:
    """Filter leads to those with any non-null season, including future seasons."""
    return crm.where(F.col("season").isNotNull(), "crm_lead")


def filter_known_partners(crm: Crm, df: DataFrame) -> DataFrame:
    """Keep rows whose school is in the partner table. Aggregate per school before calling this."""
    return df.join(crm["partner"].select("partner_id"), "partner_id")


def partners_with_address(crm: Crm) -> DataFrame:
    """Return the partner table with each school's commune, city and region."""
    return with_address(crm["partner"], crm["place"])


def with_region(crm: Crm, df: DataFrame) -> DataFrame:
    """Filter like `filter_known_partners` and add the `region` of the school's address."""
    return df.join(
        partners_with_address(crm).select("partner_id", "region"), "partner_id"
    )


def with_owner(crm: Crm, partners: DataFrame, assigned_only: bool = False) -> DataFrame:
    """Add `owner_name`; with `assigned_only`, drop the schools whose user is null or unknown."""
    owners = broadcast_if_small(crm["app_user"])
    owners = owners.select("user_id", owner_name(F.col("login")).alias("owner_name"))
    joined = partners.join(owners, "user_id", "inner" if assigned_only else "left")
    return joined.fillna(UNASSIGNED, "owner_name")


def with_school_size(crm: Crm, schools: DataFrame) -> DataFrame:
    """Add `students`, summed over a school's enrolment rows, or null if it has no student count."""
    sizes = (
        crm["enrolment"].groupBy("partner_id").agg(F.sum("students").alias("students"))
    )
    return schools.join(sizes, "partner_id", "left")


def categorized_adoptions(crm: Crm, filters: Filters = ()) -> DataFrame:
    """Return own adoptions in a known `category` matching the filters, even if its name is null."""
    return with_category(crm["own_adoption"], crm["product"], crm["category"], filters)


def join_named_category(crm: Crm, df: DataFrame, filters: Filters = ()) -> DataFrame:
    """Add the product's `category`, keeping rows where it is non-null and matches the filters."""
    categorized = with_category(df, crm["product"], crm["category"], filters)
    return categorized.where(F.col("category").isNotNull())


def named_adoptions(crm: Crm, filters: Filters = ()) -> DataFrame:
    """Return own adoptions in a named category, which qualify a school as an adopter."""
    return join_named_category(crm, crm["own_adoption"], filters)


def product_adoptions(crm: Crm) -> DataFrame:
    """Return own adoptions of a known product, regardless of category."""
    products = broadcast_if_small(crm["product"].select("product_id"))
    return crm["own_adoption"].join(products, "product_id", "left_semi")


def join_leads(
    crm: Crm, df: DataFrame, source_table: DataFrame | None = None
) -> DataFrame:
    """Inner join to the leads to add `partner_id` and `season`.

    `source_table` is the stored table that `df` derives from, and is sampled to detect skew. It
    defaults to `own_adoption`.
    """
    sample = crm["own_adoption"] if source_table is None else source_table
    return skew_aware_join(df, _lead_keys(crm), "lead_id", sample=sample)


def deduplicated_adoptions(crm: Crm, *columns: str) -> DataFrame:
    """Return distinct own adoptions on known leads, with school, season, product and `columns`."""
    # Including `lead_id` lets deduplication of redelivered rows reuse the join's partitioning.
    adoptions = crm["own_adoption"].select(
        "lead_id", "adoption_id", "product_id", *columns
    )
    return skew_aware_join(
        adoptions, _lead_keys(crm), "lead_id", then=lambda df: df.distinct()
    )


def _lead_keys(crm: Crm) -> DataFrame:
    return crm["crm_lead"].select("lead_id", "partner_id", "season")


def adopting_leads(crm: Crm) -> DataFrame:
    """Return leads with at least one own adoption in a named category."""
    return crm["crm_lead"].join(
        named_adoptions(crm).select("lead_id").distinct(), "lead_id"
    )


def with_adopter_flag(crm: Crm, schools: DataFrame) -> DataFrame:
    """Add an `adopts` flag indicating whether the school adopts in the current season."""
    adopters = (
        adopting_leads(filter_recent_seasons(crm)).select("partner_id").distinct()
    )
    flagged = schools.join(
        adopters.withColumn("adopts", F.lit(True)), "partner_id", "left"
    )
    return flagged.fillna(False, "adopts")


def with_lead_status(crm: Crm, leads: DataFrame, filters: Filters = ()) -> DataFrame:
    """Add each lead's `has_adoption`, `has_rival` and `status`.

    Filters apply only to own adoptions, because rival products have no category.
    """
    flagged = flag_leads(
        leads,
        evidence(named_adoptions(crm, filters), "has_adoption"),
        evidence(crm["rival_adoption"], "has_rival"),
    )
    return flagged.withColumn(
        "status", status_code(F.col("has_adoption"), F.col("has_rival"))
    )


def flagged_leads(crm: Crm, filters: Filters = ()) -> DataFrame:
    """Return the lead table with the columns added by `with_lead_status`."""
    return with_lead_status(crm, crm["crm_lead"], filters)


def season_statuses(crm: Crm, filters: Filters = ()) -> DataFrame:
    """Return the flags and `status` for each `partner_id` and `season` with leads."""
    return status_per_season(flagged_leads(crm, filters))


def current_statuses(crm: Crm) -> DataFrame:
    """Return the `status` of each `partner_id` with leads in the current season."""
    return (
        flagged_leads(filter_recent_seasons(crm))
        .groupBy("partner_id")
        .agg(F.min("status").alias("status"))
    )


def status_pairs(crm: Crm, filters: Filters = ()) -> DataFrame:
    """Return `status_current` and `status_prev` per `partner_id` with leads in either season."""
    return pair_seasons(
        flagged_leads(filter_recent_seasons(crm, back=1), filters), crm.season()
    )
