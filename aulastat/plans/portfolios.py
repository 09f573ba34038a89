"""Per-category statuses, packed into one row per school and expanded to a dense grid on demand."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulastat.functions import bitsets
from aulastat.functions.filters import Filters, matches_filters
from aulastat.functions.status import ADOPTED, status_code
from aulastat.operators.adoptions import (
    evidence,
    flag_leads,
    category_bitmask_columns,
    index_category_names,
    join_categories_via_product,
)
from aulastat.operators.grid import cross_join_axis
from aulastat.operators.seasons import pair_seasons
from aulastat.plans import facts
from aulastat.session import catalogue_limit
from aulastat.sinks import Output, Table, materialize
from aulastat.sources import Crm


@dataclass(frozen=True)
class SchoolPortfolios:
    """Each school's adopted categories in the current and previous seasons, stored as bitsets.

    Attributes:
        schools: One row per `partner_id` with leads in either season, including null or unknown
            ids. `adopted_current` and `adopted_prev` are bitsets of its adopted category names.
            `other_current` and `other_prev` hold its status in all other categories, since a
            rival adoption applies to all of them.
        sold: Each `category`, including null, that matches the filters and has an adoption in the
            current season, with its bit index in `number`.
        counted: Bitset of the names that match the filters and qualify a school as an adopter.
    """

    schools: DataFrame
    sold: DataFrame
    counted: list[Column]


def build_portfolios(
    crm: Crm, filters: Filters = (), store: Output = None
) -> SchoolPortfolios:
    """Build and materialize the portfolios in a single scan of the leads and adoptions.

    If `store` is set, portfolios for all categories are cached in that directory. Later calls with
    any filters then skip reading the leads and adoptions until an input file changes.
    """
    # Compute the cache key first, so that a file arriving mid-run invalidates the cache.
    cache_key = _cache_key(crm) if store else None
    categories = (
        crm["category"]
        if store
        else crm["category"].where(matches_filters(F.col("name"), filters))
    )
    names = index_category_names(categories)
    words = category_bitmask_columns(names)
    build = partial(_school_portfolios, crm, names, words)
    if store:
        schools = Table(crm.spark, f"{store}/portfolios").refresh(cache_key, build)
    else:
        schools = materialize(build())

    selected = (
        names.where(matches_filters(F.col("category"), filters))
        .select("category", "number")
        .distinct()
    )
    union_exprs = [
        F.bit_or(F.col("adopted_current")[index]) for index in range(len(words))
    ]
    sold_bitset = F.lit(list(schools.agg(*union_exprs).first())).cast("array<long>")
    return SchoolPortfolios(
        schools,
        sold=selected.where(bitsets.contains(sold_bitset, F.col("number"))),
        counted=[
            selected.dropna().agg(F.bit_or(word)).scalar() for word in words.values()
        ],
    )


def _cache_key(crm: Crm) -> str | None:
    """Fingerprint the portfolio inputs, including the catalogue limit, which affects indexing."""
    return crm.fingerprint(
        facts.STATUS_TABLES, crm.current_season, catalogue_limit(crm.spark)
    )


def _school_portfolios(
    crm: Crm, names: DataFrame, words: dict[str, Column]
) -> DataFrame:
    crm = facts.filter_recent_seasons(crm, back=1)
    adoptions = join_categories_via_product(
        crm["own_adoption"], crm["product"], names
    ).withColumns(words)
    leads = flag_leads(
        crm["crm_lead"],
        adoptions.select("lead_id", *words),
        evidence(crm["rival_adoption"], "has_rival"),
    )

    def aggregate_bitset(back: int) -> Column:
        in_season = F.col("season") == crm.season(back)
        return F.array(*(F.bit_or(F.when(in_season, F.col(word))) for word in words))

    pairs = pair_seasons(
        leads.withColumn("status", status_code(F.lit(0), F.col("has_rival"))),
        crm.season(),
        aggregate_bitset(back=0).alias("adopted_current"),
        aggregate_bitset(back=1).alias("adopted_prev"),
    )
    rename_map = {"status_current": "other_current", "status_prev": "other_prev"}
    return pairs.withColumnsRenamed(rename_map)


def overall_statuses(portfolios: SchoolPortfolios) -> DataFrame:
    """Return the same rows as `facts.status_pairs` without rescanning the leads and adoptions."""

    def derive_status(suffix: str) -> Column:
        adopts_any = bitsets.intersects(F.col(f"adopted_{suffix}"), portfolios.counted)
        return (
            F.when(adopts_any, ADOPTED)
            .otherwise(F.col(f"other_{suffix}"))
            .alias(f"status_{suffix}")
        )

    return portfolios.schools.select(
        "partner_id", derive_status("current"), derive_status("prev")
    )


def has_current_leads() -> Column:
    """Check whether a portfolio's school has leads in the current season."""
    return F.col("other_current").isNotNull()


def adopts_category(adopted_col: str) -> Column:
    """Check whether a grid cell's category is non-null and in the `adopted_col` bitset."""
    return F.col("category").isNotNull() & bitsets.contains(
        F.col(adopted_col), F.col("number")
    )


def category_status(adopted_col: str, other_col: str) -> Column:
    """Derive a grid cell's status from one season's adoption bitset and fallback status."""
    return F.when(adopts_category(adopted_col), ADOPTED).otherwise(F.col(other_col))


def adopted_cells(schools: DataFrame, sold_categories: DataFrame) -> DataFrame:
    """Return only the grid cells whose school adopts the category in either season."""
    words = F.zip_with(
        "adopted_prev",
        "adopted_current",
        lambda a, b: F.zeroifnull(a).bitwiseOR(F.zeroifnull(b)),
    )
    bit_index = bitsets.WORD_BITS * F.col("word") + bitsets.nth_set_bit(
        "bits", "ordinal"
    )
    return (
        schools.select("*", F.posexplode(words).alias("word", "bits"))
        .where(F.col("bits") != 0)
        .withColumn("ordinal", F.explode(F.sequence(F.lit(1), F.bit_count("bits"))))
        .withColumn("number", bit_index)
        .join(sold_categories, "number")
    )


def current_season_rows(grid: DataFrame) -> DataFrame:
    """Add `status_current` and `status_prev` to the school-by-category grid.

    `grid` crosses the schools that have current leads with the sold categories. A null category
    cannot be matched across seasons, so its previous status is reported in a separate row.
    """
    previous = F.when(
        F.col("category").isNotNull(), category_status("adopted_prev", "other_prev")
    )
    current = category_status("adopted_current", "other_current")
    return grid.withColumns({"status_current": current, "status_prev": previous})


def previous_season_only_rows(crm: Crm, portfolios: SchoolPortfolios) -> DataFrame:
    """Return rows with only `status_prev`, for null categories or schools with no current leads."""
    schools = portfolios.schools.where(F.col("other_prev").isNotNull())
    return (
        cross_join_axis(facts.filter_known_partners(crm, schools), portfolios.sold)
        .where(~has_current_leads() | F.col("category").isNull())
        .withColumn("status_current", F.lit(None).cast("int"))
        .withColumn("status_prev", category_status("adopted_prev", "other_prev"))
    )
