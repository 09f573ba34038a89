"""The four dashboard reports.

Each report uses the current season configured in `company`. It fails if that table has multiple
rows and returns an empty result if the table is empty.

Dashboards request the three adoption reports repeatedly with different filters. When the calls
share a `store` directory, only the first one scans the leads and adoptions.

Names are sorted by code point unless a `collation` such as "es" is given.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulastat.functions.filters import Filters
from aulastat.functions.status import (
    ADOPTED,
    CATEGORY_CHANGE_LABELS,
    NO_INFO,
    PARTNER_CHANGE_LABELS,
    ChangeLabels,
    change_label,
)
from aulastat.functions.text import text_order
from aulastat.operators.adoptions import evidence
from aulastat.operators.grid import cross_join_axis_sorted
from aulastat.operators.seasons import in_seasons
from aulastat.operators.skew import skew_aware_join
from aulastat.operators.stages import (
    filter_known_stages,
    unpivot_stage_totals,
    stage_totals,
    students_by_region,
)
from aulastat.plans import facts
from aulastat.plans.portfolios import (
    SchoolPortfolios,
    build_portfolios,
    category_status,
    has_current_leads,
    overall_statuses,
)
from aulastat.sinks import Output
from aulastat.sources import Crm, Source

_CHART_DIMENSIONS = ("name", "region", "partner_id", "adm_dep", "season", "owner_name")


def category_status_change(
    spark: SparkSession,
    source: Source,
    filters: Filters = (),
    store: Output = None,
    collation: str | None = None,
) -> DataFrame:
    """Build the category report: current vs. previous season status per school and sold category.

    Includes categories that any school adopted this season and whose name matches all `filters`.
    Rows with no current status have a null school and category, so they can appear as duplicates.
    Rows are sorted by name, then category, nulls last.
    """
    crm = Crm(spark, source)
    return category_report(crm, build_portfolios(crm, filters, store), collation)


def partner_status_change(
    spark: SparkSession,
    source: Source,
    filters: Filters = (),
    store: Output = None,
    collation: str | None = None,
) -> DataFrame:
    """Build the partner report: current vs. previous season status and sales owner per school.

    Own adoptions count only if their category matches all `filters`. Schools with no leads this
    season have null identifying columns, so their rows can appear as duplicates. Rows are sorted
    by name, nulls last.
    """
    crm = Crm(spark, source)
    return partner_report(crm, _status_pairs(crm, filters, store), collation)


def partner_season_flags_assigned(
    spark: SparkSession, source: Source, filters: Filters = (), store: Output = None
) -> DataFrame:
    """Build the chart dataset: current and previous season flags for schools with a sales user.

    `filters` restrict which own adoptions set the flags; they do not drop output rows.
    """
    crm = Crm(spark, source)
    return chart_dataset(crm, _status_pairs(crm, filters, store), assigned_only=True)


def partner_season_flags_all(
    spark: SparkSession, source: Source, filters: Filters = (), store: Output = None
) -> DataFrame:
    """Build the chart dataset, including schools with no sales user."""
    crm = Crm(spark, source)
    return chart_dataset(crm, _status_pairs(crm, filters, store), assigned_only=False)


def partner_season_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Build the chart dataset with an adopted `categories` array for dashboards that filter in SQL.

    A school counts as an adopter if any of its categories matches the filter. Otherwise,
    `has_rival` indicates whether adoption information is available.
    """
    crm = facts.filter_recent_seasons(Crm(spark, source), back=1)
    own = facts.named_adoptions(crm).select("lead_id", "category")
    rival = evidence(crm["rival_adoption"], "has_rival")
    partner_seasons = (
        crm["crm_lead"]
        .join(
            own.unionByName(rival, allowMissingColumns=True).distinct(),
            "lead_id",
            "left",
        )
        .groupBy("partner_id", "season")
        .agg(
            F.sort_array(F.collect_set("category")).alias("categories"),
            F.zeroifnull(F.max("has_rival")).alias("has_rival"),
        )
    )
    schools = partner_seasons.join(_partner_details(crm), "partner_id")
    return schools.select(*_CHART_DIMENSIONS, "categories", "has_rival")


def stage_report_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Build the stage report: this season's students and schools by reported region and stage.

    Each region has one row for students and one for schools. A school's students are counted once
    per lead; use `stage_students_once` to count them only once.
    """
    return stage_report(Crm(spark, source))


def stage_students_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Return the student counts from the stage report."""
    return _stage_totals(Crm(spark, source)).select("region", "students.*")


def stage_partners_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Return the school counts from the stage report."""
    return _stage_totals(Crm(spark, source)).select("region", "schools.*")


def stage_report(crm: Crm) -> DataFrame:
    """Build the `stage_report_by_region` output from any view of the CRM tables."""
    return unpivot_stage_totals(_stage_totals(crm))


def category_report(
    crm: Crm, portfolios: SchoolPortfolios, collation: str | None = None
) -> DataFrame:
    """Build the `category_status_change` output from precomputed portfolios."""
    # A school's rows with no current status are sorted as one extra row with a null name.
    season_flags = F.when(has_current_leads(), True), F.when(
        F.col("other_prev").isNotNull(), False
    )
    is_current = F.col("is_current")
    has_category = F.col("category").isNotNull()
    school_rows = (
        portfolios.schools.join(_partners_with_duplicate_name_flag(crm), "partner_id")
        .withColumn("is_current", F.explode(F.array_compact(F.array(*season_flags))))
        .withColumns(
            {name: F.when(is_current, F.col(name)) for name in ("name", "region")}
        )
    )
    grid = cross_join_axis_sorted(
        school_rows,
        portfolios.sold,
        by="name",
        interleave=is_current & (F.col("has_namesake") | F.col("name").isNull()),
        tiebreak="partner_id",
        collation=collation,
        cells=portfolios.schools.count() * portfolios.sold.count(),
    )
    current, prev = (
        category_status(f"adopted_{period}", f"other_{period}")
        for period in ("current", "prev")
    )
    statuses = {
        "status_current": F.when(is_current, current),
        "status_prev": F.when(has_category | ~is_current, prev),
    }
    masked_columns = (
        F.when(is_current, F.col(name)).alias(name)
        for name in ("category", "partner_id")
    )
    report = grid.where(is_current | ~has_current_leads() | ~has_category).withColumns(
        statuses
    )
    return report.select(
        "name", "region", *masked_columns, *_status_columns(CATEGORY_CHANGE_LABELS)
    )


def partner_report(
    crm: Crm, status_pairs: DataFrame, collation: str | None = None
) -> DataFrame:
    """Build the `partner_status_change` output from precomputed status pairs."""
    schools = status_pairs.join(_partner_details(crm), "partner_id")
    name, *details = (
        F.when(F.col("status_current").isNotNull(), F.col(column)).alias(column)
        for column in ("name", "region", "owner_name", "partner_id", "adm_dep")
    )
    # Sorting by ID as well avoids skew by spreading null or very common names across tasks.
    sort_keys = [*text_order(F.col("name"), collation), "partner_id"]
    sorted_schools = schools.withColumn("name", name).orderBy(sort_keys)
    return sorted_schools.select(
        "name", *details, *_status_columns(PARTNER_CHANGE_LABELS)
    )


def chart_dataset(crm: Crm, status_pairs: DataFrame, assigned_only: bool) -> DataFrame:
    """Build the chart dataset from status pairs, joining each school once for both seasons."""
    season_structs = [
        F.struct(crm.season(offset).alias("season"), F.col(status).alias("status"))
        for offset, status in enumerate(("status_current", "status_prev"))
    ]
    status = F.col("status")
    return (
        status_pairs.join(_partner_details(crm, assigned_only), "partner_id")
        .select("*", F.inline(F.array(*season_structs)))
        .where(status.isNotNull())
        .select(
            *_CHART_DIMENSIONS,
            (status == ADOPTED).cast("int").alias("has_adoption"),
            (status != NO_INFO).cast("int").alias("has_info"),
        )
    )


def _status_pairs(crm: Crm, filters: Filters, store: Output) -> DataFrame:
    if store:
        return overall_statuses(build_portfolios(crm, filters, store))
    return facts.status_pairs(crm, filters)


def _stage_totals(crm: Crm) -> DataFrame:
    leads = filter_known_stages(
        crm["crm_lead"].where(in_seasons(crm.season())), crm["crm_stage"]
    )
    return stage_totals(leads, students_by_region(crm["enrolment"], crm["place"]))


def _partner_details(crm: Crm, assigned_only: bool = False) -> DataFrame:
    partners = facts.with_owner(crm, facts.partners_with_address(crm), assigned_only)
    return partners.withColumnRenamed("display_name", "name")


def _partners_with_duplicate_name_flag(crm: Crm) -> DataFrame:
    """Flag schools with duplicate names. False positives only affect performance."""
    name_hash = F.xxhash64("display_name").alias("name_hash")
    hashes = crm["partner"].select(name_hash)
    duplicate_hashes = hashes.groupBy("name_hash").count().where(F.col("count") > 1)
    partners = facts.partners_with_address(crm).select("*", name_hash)
    partners = skew_aware_join(
        partners, duplicate_hashes, "name_hash", "left", sample=hashes
    )
    flagged = partners.withColumn("has_namesake", F.col("count").isNotNull())
    return flagged.withColumnRenamed("display_name", "name")


def _status_columns(labels: ChangeLabels) -> list[Column]:
    current = F.col("status_current")
    previous = F.col("status_prev")
    return [
        current,
        previous,
        change_label(previous, current, labels).alias("status_change"),
    ]
