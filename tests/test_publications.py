"""Tests for queries on the published dashboard view and change capture between snapshots."""

from collections import Counter

import pytest

from aulastat.functions import In, Like
from aulastat.jobs.dashboard import dashboard_sql_reports, build_report_query
from aulastat.jobs.refresh import STAGE_REPORT, STATUS_REPORTS, report_changes
from aulastat.jobs.snapshots import COMPARED_COLUMNS, snapshot_change_capture
from aulastat.plain_sql import load_plain_sql
from aulastat.plans import reports
from aulastat.plans.saved_views import CORE_SUBJECTS_SQL, SCIENCES_SQL
from aulastat.sinks import Table
from aulastat.sources import LATER_TABLES, Crm, InputError
from tests.comparing import assert_same_rows, sorted_rows, run_sql
from tests.stopping import get_file_mtimes, stopped_at_commit
from tests.tables import generate_edge_case_tables, write_tables


def run_reference_report(source, name, condition="TRUE"):
    return run_sql(source, load_plain_sql(getattr(reports, name), condition))


def assert_in_report_order(df):
    rows = df.toArrow().to_pylist()
    columns = "name", "category"
    sort_keys = [
        [(row[column] is None, row[column]) for column in columns] for row in rows
    ]
    assert sort_keys == sorted(sort_keys)
    assert [row["position"] for row in rows] == [
        1 + sort_keys.index(key) for key in sort_keys
    ]


def test_saved_queries_return_sorted_reports(spark, awkward, at_either_size):
    dashboard_df = dashboard_sql_reports(spark, awkward)
    for report, condition in zip(STATUS_REPORTS, (CORE_SUBJECTS_SQL, SCIENCES_SQL)):
        for request, predicate in ((report, "TRUE"), (f"{report}_filtered", condition)):
            result_df = dashboard_df[dashboard_df.request == request]
            expected = run_reference_report(awkward, report, predicate)
            assert_same_rows(result_df.select(expected.column_names), expected)
            assert_in_report_order(result_df)


def test_new_session_queries_view_with_ad_hoc_filters(spark, awkward, tmp_path):
    dashboard_sql_reports(spark, awkward, tmp_path, view_schema="default")
    filter_cases = {
        "FALSE": [In()],
        "name = 'Aula 100% digital'": [Like(r"%0\%%"), Like(r"\A%")],
        "name = 'Reader''s Corner'": [In("Reader's Corner", "') OR TRUE --")],
    }
    for condition, filters in filter_cases.items():
        for report in STATUS_REPORTS[:2]:
            result_df = spark.newSession().sql(
                *build_report_query("default.dashboard", report, filters)
            )
            assert_same_rows(
                result_df.drop("position"),
                run_reference_report(awkward, report, condition),
            )


def test_dashboard_allows_at_most_one_company_row(spark, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    no_company_source = write_tables(tmp_path / "a", company=[], **tables)
    assert dashboard_sql_reports(spark, no_company_source).isEmpty()
    with pytest.raises(InputError):
        dashboard_sql_reports(
            spark, write_tables(tmp_path / "b", company=[(1, 2025), (2, 2026)])
        )


def test_report_changes_resumes_and_is_idempotent(spark, awkward, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    output = tmp_path / "out"
    updated_tables = {
        name: tables[later_name] for name, later_name in LATER_TABLES.items()
    }
    updated_source = write_tables(tmp_path / "later", **tables | updated_tables)
    with stopped_at_commit(8):
        report_changes(spark, awkward, output)
    changes_df = report_changes(spark, awkward, output)
    mtimes = get_file_mtimes(output)
    for name in (*STATUS_REPORTS, STAGE_REPORT):
        old_report, new_report = (
            run_reference_report(source, name) for source in (awkward, updated_source)
        )
        old_counts, new_counts = Counter(sorted_rows(old_report)), Counter(
            sorted_rows(new_report)
        )
        changed_rows = (old_counts - new_counts) | (new_counts - old_counts)
        expected = {(*row, old_counts[row], new_counts[row]) for row in changed_rows}
        columns = *old_report.column_names, "rows_before", "rows_after"
        actual_df = changes_df[changes_df.report == name].select(*columns)
        assert expected and Counter(sorted_rows(actual_df)) == Counter(expected)
    assert sorted_rows(report_changes(spark, awkward, output)) == sorted_rows(
        changes_df
    )
    assert get_file_mtimes(output) == mtimes


@pytest.mark.parametrize("commits", [1, 5])
def test_captured_tables_match_latest_snapshot(spark, awkward, tmp_path, commits):
    with stopped_at_commit(commits):
        snapshot_change_capture(spark, awkward, tmp_path)
    snapshot_change_capture(spark, awkward, tmp_path)
    mtimes = get_file_mtimes(tmp_path)
    expected = run_sql(awkward, load_plain_sql(snapshot_change_capture))
    assert_same_rows(snapshot_change_capture(spark, awkward, tmp_path), expected)
    assert get_file_mtimes(tmp_path) == mtimes
    for name, columns in COMPARED_COLUMNS.items():
        latest_df = Crm(spark, awkward).later()[name].select(*columns)
        assert sorted_rows(
            Table(spark, tmp_path / "captured" / name).read()
        ) == sorted_rows(latest_df)
