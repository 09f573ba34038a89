"""Publish the four dashboard reports and diff their published versions."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulastat.functions.filters import Filters
from aulastat.operators.sizes import repartition_by_row_count, task_count
from aulastat.operators.stages import STAGE_COLUMNS
from aulastat.plans import reports
from aulastat.plans.portfolios import (
    SchoolPortfolios,
    build_portfolios,
    overall_statuses,
)
from aulastat.session import overridden, run_concurrently
from aulastat.sinks import Output, Table, materialize, output_folder
from aulastat.sources import REPORT_TABLES, Crm, InputError, Source

STATUS_REPORTS = (
    "category_status_change",
    "partner_status_change",
    "partner_season_flags_assigned",
)
STAGE_REPORT = "stage_report_by_region"
# Union of the columns of all four reports.
REPORT_COLUMNS = (
    *("name", "region", "category", "owner_name", "partner_id", "adm_dep", "season"),
    *("status_current", "status_prev", "status_change", "has_adoption", "has_info"),
    *("kind", *STAGE_COLUMNS),
)


def report_refresh(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    filters: Filters = (),
    view_schema: str | None = None,
    collation: str | None = None,
) -> DataFrame:
    """Publish the four reports as tables under `output` and return one summary row per report.

    Nothing is written unless all inputs have their declared columns and `company` has one row.
    Readers see a report's previous version until the new one is complete. Reports already
    published from the same files and filters are skipped, so an interrupted run can resume. If
    `view_schema` names an existing schema in Spark's catalog, each report is also registered as a
    view there, which gives dashboards a stable name to query.

    Leads and adoptions are read once for all three status reports. `output` also serves as the
    `store` from which these reports can be computed with other filters.
    """
    crm = Crm(spark, source)
    tables = _publish_reports(crm, output_folder(spark, output), filters, collation)
    if view_schema:
        for name, table in tables.items():
            table.expose_as(f"{view_schema}.{name}")
    totals = [
        _summarize_report(name, table.read(), crm.season())
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, totals)


def report_changes(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Publish the reports for the earlier and later extracts and return the rows that differ.

    The diff runs on the stored versions, and both remain readable. An updated row appears with
    both its old and new values, each with its row counts before and after. Existing versions are
    reused, so a rerun returns the same rows.
    """
    crm = Crm(spark, source)
    folder = output_folder(spark, output)
    fingerprint = crm.fingerprint(REPORT_TABLES, None)
    tables = _get_report_tables(spark, folder)
    versions = {
        name: table.version_labelled(fingerprint) for name, table in tables.items()
    }
    if None in versions.values():
        versions = {
            name: table.version()
            for name, table in _publish_reports(crm, folder).items()
        }
    diffs = []
    for name, table in _publish_reports(crm.later(), folder).items():
        diff_df = diff_stored_reports(
            table.read(before=versions[name] + 1), table.read()
        )
        diffs.append(diff_df.withColumn("report", F.lit(name)))
    union_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), diffs)
    return union_df.select("report", *REPORT_COLUMNS, "rows_before", "rows_after")


def diff_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct report rows whose `rows_before` and `rows_after` counts differ."""
    union_df = before.withColumn("is_after", F.lit(False)).unionByName(
        after.withColumn("is_after", F.lit(True))
    )
    if "partner_id" not in union_df.columns:
        return _find_count_mismatches(union_df)
    # Each school has only a few rows, all distinct, so aggregate them after the shuffle. Rows
    # without a school are heavily duplicated, so they benefit from map-side aggregation.
    has_school = F.col("partner_id").isNotNull()
    school_df = repartition_by_row_count(
        union_df.where(has_school), union_df.count(), "partner_id"
    )
    return _find_count_mismatches(school_df).unionByName(
        _find_count_mismatches(union_df.where(~has_school))
    )


def diff_stored_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Run `diff_reports` on two stored reports, with read parallelism based on row count.

    A stored row can take less than a byte, so splitting by file size would give a single task
    millions of rows.
    """
    diff_df = diff_reports(before, after)
    num_tasks = task_count(after, before.unionByName(after).count())
    if num_tasks <= 1:
        return diff_df
    with overridden(
        after.sparkSession, {"spark.sql.files.minPartitionNum": str(num_tasks)}
    ):
        return materialize(diff_df)


def _find_count_mismatches(df: DataFrame) -> DataFrame:
    is_after = F.col("is_after")
    return (
        df.groupBy(*df.drop("is_after").columns)
        .agg(
            F.count_if(~is_after).alias("rows_before"),
            F.count_if(is_after).alias("rows_after"),
        )
        .where(F.col("rows_before") != F.col("rows_after"))
    )


def _get_report_tables(spark: SparkSession, folder: str) -> dict[str, Table]:
    return {
        name: Table(spark, f"{folder}/{name}")
        for name in (*STATUS_REPORTS, STAGE_REPORT)
    }


def _publish_reports(
    crm: Crm, folder: str, filters: Filters = (), collation: str | None = None
) -> dict[str, Table]:
    crm.check_schemas(REPORT_TABLES)
    if crm.current_season is None:
        raise InputError("company has no row, so there is no season to report on")
    fingerprint = crm.fingerprint(REPORT_TABLES, collation, *filters)
    tables = _get_report_tables(crm.spark, folder)
    stale = {
        name: table for name, table in tables.items() if not table.holds(fingerprint)
    }
    report_dfs = {STAGE_REPORT: reports.stage_report(crm)}
    if stale.keys() & STATUS_REPORTS:
        report_dfs |= _build_status_reports(
            crm, build_portfolios(crm, filters, store=folder), collation
        )
    run_concurrently(
        crm.spark,
        lambda name: stale[name].replace(report_dfs[name], label=fingerprint),
        stale,
    )
    return tables


def _build_status_reports(
    crm: Crm, portfolios: SchoolPortfolios, collation: str | None
) -> dict[str, DataFrame]:
    statuses = overall_statuses(portfolios)
    report_dfs = (
        reports.category_report(crm, portfolios, collation),
        reports.partner_report(crm, statuses, collation),
        reports.chart_dataset(crm, statuses, assigned_only=True),
    )
    return dict(zip(STATUS_REPORTS, report_dfs))


def _summarize_report(name: str, report_df: DataFrame, season: Column) -> DataFrame:
    return report_df.agg(
        F.lit(name).alias("report"),
        season.alias("season"),
        F.count("*").alias("row_count"),
        F.count_distinct("region").alias("regions"),
        F.count_if(F.col("region").isNull()).alias("rows_without_region"),
    )
