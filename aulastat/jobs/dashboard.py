"""Serving table that lets a dashboard query both status reports in SQL, with any filter.

It is a single table, so updates are atomic. Rows with `is_school` hold a school's display columns,
its adopted category names in each season, its status in all other categories, and its offset when
sorted by name. The few remaining rows each hold a sold `category`.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulastat.functions.filters import Filters
from aulastat.functions.status import (
    CATEGORY_CHANGE_LABELS,
    PARTNER_CHANGE_LABELS,
    flatten_labels,
    status_code,
)
from aulastat.operators.adoptions import evidence
from aulastat.operators.seasons import pair_seasons
from aulastat.operators.skew import skew_aware_join
from aulastat.operators.timelines import Timelines, apply_over_timelines
from aulastat.plans import facts
from aulastat.plans.saved_views import CORE_SUBJECTS, SCIENCES
from aulastat.sinks import Output, Table, materialize, output_folder
from aulastat.sources import Crm, Source

# In both queries, {passes} is a predicate on `category`. Rows without a current-season status
# have a null school and category, so they tie for the last position.
CATEGORY_REPORT_SQL = """
WITH chosen AS (
    SELECT array_sort(flatten(collect_list(array(category)))) AS names, count(category) AS named
    FROM {publication} WHERE NOT is_school AND {passes}
),
cell AS (
    SELECT * EXCEPT (category), posexplode((SELECT names FROM chosen)) AS (place, category)
    FROM {publication} WHERE is_school
),
line AS (
    SELECT *, explode(CASE
        WHEN other_current IS NULL THEN array(FALSE)
        WHEN category IS NULL AND other_prev IS NOT NULL THEN array(TRUE, FALSE)
        ELSE array(TRUE) END) AS is_current
    FROM cell
)
SELECT
    1 + if(is_current, schools_before, named_schools) * (SELECT size(names) FROM chosen)
        + if(is_current, namesakes * place, nameless_schools * (SELECT named FROM chosen))
        AS position,
    if(is_current, name, NULL) AS name,
    if(is_current, region, NULL) AS region,
    if(is_current, category, NULL) AS category,
    if(is_current, partner_id, NULL) AS partner_id,
    CASE WHEN is_current THEN if(array_contains(adopted_current, category), 1, other_current) END
        AS status_current,
    CASE WHEN NOT is_current OR category IS NOT NULL
        THEN if(array_contains(adopted_prev, category), 1, other_prev) END AS status_prev,
    get(:labels, 4 * zeroifnull(status_prev) + zeroifnull(status_current)) AS status_change
FROM line
ORDER BY position, line.school_id
"""
PARTNER_REPORT_SQL = """
SELECT
    1 + schools_before AS position, name, region, owner_name, partner_id, adm_dep,
    if(exists(adopted_current, category -> {passes}), 1, other_current) AS status_current,
    if(exists(adopted_prev, category -> {passes}), 1, other_prev) AS status_prev,
    get(:labels, 4 * zeroifnull(status_prev) + zeroifnull(status_current)) AS status_change
FROM {publication}
WHERE is_school
ORDER BY position, school_id
"""
REPORTS = {
    "category_status_change": (CATEGORY_REPORT_SQL, CATEGORY_CHANGE_LABELS),
    "partner_status_change": (PARTNER_REPORT_SQL, PARTNER_CHANGE_LABELS),
}
SAVED_REQUESTS: Mapping[str, tuple[str, Filters]] = {
    "category_status_change": ("category_status_change", ()),
    "category_status_change_filtered": ("category_status_change", CORE_SUBJECTS),
    "partner_status_change": ("partner_status_change", ()),
    "partner_status_change_filtered": ("partner_status_change", SCIENCES),
}

_DISPLAY_COLUMNS = ("name", "region", "owner_name", "partner_id", "adm_dep")


def dashboard_sql_reports(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    view_schema: str | None = None,
) -> DataFrame:
    """Publish the `dashboard` table and run the four saved requests against it in pure SQL.

    The table is unfiltered and is reused until an input file changes. With `view_schema`, it is
    also exposed as the view `dashboard` in that schema. `position` is a row's 1-based rank within
    its request, ordered by name and category.
    """
    crm = Crm(spark, source)
    table = Table(spark, f"{output_folder(spark, output)}/dashboard")
    fingerprint = crm.fingerprint(
        [*facts.STATUS_TABLES, "partner", "place", "app_user"]
    )
    table.refresh(
        fingerprint,
        lambda: _build_dashboard_table(facts.filter_recent_seasons(crm, back=1)),
    )
    if view_schema:
        table.expose_as(f"{view_schema}.dashboard")
    results = (
        spark.sql(*build_report_query(table.relation(), *request)).withColumn(
            "request", F.lit(name)
        )
        for name, request in SAVED_REQUESTS.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), results
    ).select(
        *(
            "request",
            "position",
            "name",
            "region",
            "category",
            "owner_name",
            "partner_id",
        ),
        *("adm_dep", "status_current", "status_prev", "status_change"),
    )


def build_report_query(
    publication: str, report: str, filters: Filters = ()
) -> tuple[str, dict]:
    """Return the SQL and parameter values for one of the `REPORTS` over the published view."""
    template, labels = REPORTS[report]
    conditions = ["TRUE"]
    params = {"labels": flatten_labels(labels)}
    for index, filter_ in enumerate(filters):
        condition, filter_params = filter_.sql("category", f"filter_{index}")
        conditions.append(condition)
        params |= filter_params
    return (
        template.format(publication=publication, passes=" AND ".join(conditions)),
        params,
    )


def _build_dashboard_table(crm: Crm) -> DataFrame:
    sales = facts.categorized_adoptions(crm).select(
        "lead_id", F.struct("category").alias("sale")
    )
    adoptions = sales.unionByName(
        evidence(crm["rival_adoption"], "has_rival"), allowMissingColumns=True
    )
    leads = crm["crm_lead"].join(adoptions.distinct(), "lead_id", "left")
    leads = leads.withColumn("status", status_code(F.lit(0), F.zeroifnull("has_rival")))

    def collect_categories(back: int) -> Column:
        return F.collect_set(
            F.when(F.col("season") == crm.season(back), F.col("sale"))
        )["category"]

    aggs = collect_categories(back=0).alias("current"), collect_categories(
        back=1
    ).alias("prev")
    statuses = materialize(pair_seasons(leads, crm.season(), *aggs))
    categories = statuses.select(
        F.lit(False).alias("is_school"), F.explode("current").alias("category")
    )
    partners = facts.with_owner(crm, facts.partners_with_address(crm))
    partners = partners.withColumnRenamed("display_name", "name")
    has_current_leads = F.col("status_current").isNotNull()
    schools = statuses.join(partners, "partner_id").select(
        F.lit(True).alias("is_school"),
        F.col("partner_id").alias("school_id"),
        *(
            F.when(has_current_leads, F.col(name)).alias(name)
            for name in _DISPLAY_COLUMNS
        ),
        *(
            F.array_compact(period).alias(f"adopted_{period}")
            for period in ("current", "prev")
        ),
        *(
            F.col(f"status_{period}").alias(f"other_{period}")
            for period in ("current", "prev")
        ),
    )
    return _with_position_counts(materialize(schools)).unionByName(
        categories.distinct(), allowMissingColumns=True
    )


def _with_position_counts(schools: DataFrame) -> DataFrame:
    """Add the current-season school counts that report queries use to compute `position`."""
    name = F.col("name")
    has_current_leads = F.col("other_current").isNotNull()
    schools = schools.withColumn(
        "order", F.struct(name.isNull().alias("is_last"), name)
    )
    name_groups = schools.groupBy(F.lit(0).alias("all"), "order")
    name_groups = materialize(
        name_groups.agg(F.count_if(has_current_leads).alias("namesakes"))
    )

    def add_offsets(df: DataFrame, timelines: Timelines) -> DataFrame:
        df = timelines.annotate(df, running={"reached": F.col("namesakes")})
        return df.withColumn("schools_before", F.col("reached") - F.col("namesakes"))

    offsets = apply_over_timelines(
        name_groups, ["all"], ["order"], add_offsets, sample=name_groups
    )
    num_named, num_unnamed = schools.agg(
        F.count(name), F.count_if(has_current_leads & name.isNull())
    ).first()
    totals = {"named_schools": F.lit(num_named), "nameless_schools": F.lit(num_unnamed)}
    schools, offsets = (
        df.withColumn("order", F.to_json("order")) for df in (schools, offsets)
    )
    joined = skew_aware_join(schools, offsets.drop("all", "reached"), "order").drop(
        "order"
    )
    return joined.withColumns(
        {column: total.cast("long") for column, total in totals.items()}
    )
