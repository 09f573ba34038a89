"""Saved dashboard views: reports and datasets with predefined category filters."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulastat.functions.filters import Filters, In, Like, matches_filters
from aulastat.operators.adoptions import (
    evidence,
    aggregate_season_flags,
    join_categories_via_product,
)
from aulastat.plans import datasets, facts, reports
from aulastat.sources import Crm, Source

CORE_SUBJECTS = (
    In("Matemática", "Lenguaje", "Química", "Reader's Corner", "Atlas impresos"),
    Like("%e%"),
)
MATHS_AND_READING = (In("Matemática", "Reader's Corner"),)
SCIENCES = (Like("Ciencias%"),)

# Equivalent predicates for the plain SQL queries.
CORE_SUBJECTS_SQL = (
    "name IN ('Matemática', 'Lenguaje', 'Química', 'Reader''s Corner', 'Atlas impresos')"
    " AND contains(name, 'e')"
)
MATHS_AND_READING_SQL = "name IN ('Matemática', 'Reader''s Corner')"
SCIENCES_SQL = "starts_with(name, 'Ciencias')"

PRESETS: Mapping[str, Filters] = {
    "none": (),
    "list": (In("Lenguaje", "Reader's Corner"),),
    "prefix": SCIENCES,
    "escaped": (Like(r"%100\%%"),),
    "both": (In("Física", "Música", "Artes"), Like("__sica")),
    "absent": (In("Latín"),),
}


def category_status_change_filtered(spark: SparkSession, source: Source) -> DataFrame:
    """Build the category report for the core subjects, combining an IN and a LIKE filter."""
    return reports.category_status_change(spark, source, CORE_SUBJECTS)


def partner_status_change_filtered(spark: SparkSession, source: Source) -> DataFrame:
    """Build the partner report with own adoptions restricted to science books."""
    return reports.partner_status_change(spark, source, SCIENCES)


def partner_season_flags_filtered(spark: SparkSession, source: Source) -> DataFrame:
    """Build the chart dataset with own adoptions restricted to maths and reading books."""
    return reports.partner_season_flags_assigned(spark, source, MATHS_AND_READING)


def own_adoption_flag_filtered(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each school adopted a science book, for the current and previous seasons."""
    return datasets.own_adoption_flag(spark, source, SCIENCES)


def sold_categories_in(spark: SparkSession, source: Source) -> DataFrame:
    """Return this season's reach for the maths and reading categories, using an IN filter."""
    return datasets.sold_categories(spark, source, MATHS_AND_READING)


def sold_categories_like(spark: SparkSession, source: Source) -> DataFrame:
    """Return this season's reach for the science categories, using a LIKE filter."""
    return datasets.sold_categories(spark, source, SCIENCES)


def status_counts_by_filter(
    spark: SparkSession, source: Source, presets: Mapping[str, Filters] = PRESETS
) -> DataFrame:
    """Count schools by status and filter preset for the current and previous seasons in one pass.

    Each preset becomes a flag column on the category table, so patterns are evaluated once per
    category and the large tables are scanned once for all presets.
    """
    if not presets:
        raise ValueError("give at least one preset")
    crm = facts.filter_recent_seasons(Crm(spark, source), back=1)
    flags = {preset: f"passes_{index}" for index, preset in enumerate(presets)}
    name = F.col("name")
    categories = crm["category"].where(name.isNotNull())
    categories = categories.select(
        "category_id",
        *(
            matches_filters(name, presets[preset]).cast("int").alias(flag)
            for preset, flag in flags.items()
        ),
    )
    own = join_categories_via_product(crm["own_adoption"], crm["product"], categories)
    schools = aggregate_season_flags(
        crm["crm_lead"],
        own.select("lead_id", *flags.values()),
        evidence(crm["rival_adoption"], "has_rival"),
    )
    count_structs = [
        _status_counts(preset, flag, crm.season(offset))
        for preset, flag in flags.items()
        for offset in (0, 1)
    ]
    totals = facts.filter_known_partners(crm, schools).agg(
        F.array(*count_structs).alias("lines")
    )
    return totals.select(F.inline("lines")).where(F.col("season").isNotNull())


def _status_counts(preset: str, flag: str, season: Column) -> Column:
    in_season = F.col("season") == season
    has_adoption = F.col(flag) == 1
    has_rival = F.col("has_rival") == 1
    return F.struct(
        F.lit(preset).alias("preset"),
        season.alias("season"),
        F.count_if(in_season & has_adoption).alias("adopted"),
        F.count_if(in_season & ~has_adoption & has_rival).alias("not_adopted"),
        F.count_if(in_season & ~has_adoption & ~has_rival).alias("no_info"),
    )
