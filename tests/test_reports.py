"""Tests for the four reports, using a few fictional schools and hand-computed expected rows."""

from collections import Counter

import pytest

from aulastat.functions import In, Like
from aulastat.plain_sql import load_plain_sql
from aulastat.plans import datasets, reports
from aulastat.sinks import Table
from aulastat.sources import SCHEMAS, Crm, InputError
from tests.comparing import assert_same_rows, run_sql
from tests.tables import append_table_file, write_tables

TABLES = {
    "place": [
        (1, "Norte"),
        (2, "Norte"),
        (3, "Sur"),
        (10, "Ciudad", 1),
        (100, "Comuna", 10),
    ],
    "app_user": [(1, "ana.rep@x.example"), (2, None), (3, "idle.user@x.example")],
    "crm_stage": [(1,), (3,), (4,), (5,)],
    "category": [(1, "Artes"), (2, "Ciencias"), (3, "Latín"), (4, None)],
    "product": [(1, "a", 1), (2, "c", 2), (3, "l", 3), (4, "n", 4)],
    "partner": [
        (1, "Alfa", "public", 100, 1),
        (2, "Beta", None, 10, None),
        (3, "Gone", "private", 100, 2),
    ],
    "crm_lead": [
        (11, 1, 2026, 4),
        (12, 1, 2026, 5),
        (13, 1, 2025, 4),
        (21, 2, 2026, 1),
        (22, 2, 2025, 1),
        (31, 3, 2025, 4),
        (91, 9, 2026, 15),
    ],
    # Alfa switches from Latín to Artes, Gone had Artes, and only an unknown school adopts Ciencias.
    "own_adoption": [(1, 11, 1), (1, 11, 1), (2, 13, 3), (3, 31, 1), (4, 91, 2)],
    "rival_adoption": [(1, 21)],
    "enrolment": [
        (1, 1, 1, 10),
        (1, 2, 2, 5),
        (1, 2, 3, None),
        (2, 3, 1, 7),
        (9, 1, 1, 99),
    ],
}

REPORTS = [
    reports.category_status_change,
    reports.partner_status_change,
    reports.partner_season_flags_assigned,
    reports.stage_report_by_region,
    datasets.season_scope,
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("reports"), **TABLES)


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def test_category_report(spark, tables):
    rows = collect_tuples(reports.category_status_change(spark, tables))
    assert rows[:4] == [
        ("Alfa", "Norte", "Artes", 1, 1, 3, "De no adoptado a adoptado"),
        ("Alfa", "Norte", "Ciencias", 1, 3, 3, "Se mantiene sin info"),
        ("Beta", None, "Artes", 2, 2, 3, "De sin info a con info"),
        ("Beta", None, "Ciencias", 2, 2, 3, "De sin info a con info"),
    ]
    assert Counter(rows[4:]) == {
        (None, None, None, None, None, 1, "De adoptado a sin info"): 1,
        (None, None, None, None, None, 3, "Se mantiene sin info"): 1,
    }


def test_null_category_name_is_never_adopted_or_joined_across_seasons(spark, tmp_path):
    source = write_tables(tmp_path, **{**TABLES, "own_adoption": [(1, 11, 4)]})
    report_df = reports.category_status_change(spark, source)
    statuses_df = report_df.select("name", "status_current", "status_prev")
    assert collect_tuples(statuses_df) == [
        ("Alfa", 3, None),
        ("Beta", 2, None),
        *[(None, None, 3)] * 3,
    ]


def test_reports_handle_hundreds_of_categories(spark, tmp_path):
    ids = range(200)
    catalogue = {
        "category": [(i, f"Tema {i}") for i in ids],
        "product": [(i, None, i) for i in ids],
        "own_adoption": [(i, (11, 13, 21, 31)[i % 4], i % 199) for i in range(450)],
    }
    source = write_tables(tmp_path, **TABLES | catalogue)
    report = reports.category_status_change
    assert_same_rows(report(spark, source), run_sql(source, load_plain_sql(report)))
    report = reports.partner_status_change
    filtered_df = report(spark, source, [In("Tema 99")], store=tmp_path / "store")
    assert_same_rows(
        filtered_df, run_sql(source, load_plain_sql(report, "name = 'Tema 99'"))
    )


@pytest.mark.parametrize("report", [*REPORTS[:3], reports.partner_season_flags_all])
def test_materialized_portfolios_are_reused_across_filters(
    spark, awkward, tmp_path, report
):
    filter_cases = {
        "name LIKE '%ica'": [Like("%ica")],
        "TRUE": [],
        "FALSE": [In()],
        "name = ''": [In("")],
    }
    for condition, filters in filter_cases.items():
        result_df = report(spark, awkward, filters, store=tmp_path)
        assert not any(
            "adoption" in path or "lead" in path for path in result_df.inputFiles()
        )
        assert_same_rows(result_df, run_sql(awkward, load_plain_sql(report, condition)))
    assert Table(spark, tmp_path / "portfolios").version() == 0


def test_materialized_portfolios_refresh_on_new_adoption(spark, tmp_path):
    def get_current_statuses():
        report_df = reports.partner_status_change(
            spark, source, store=tmp_path / "store"
        )
        return [row.status_current for row in report_df.collect()]

    source = write_tables(tmp_path / "in", **TABLES)
    assert get_current_statuses() == [1, 2, None]
    append_table_file(source, "own_adoption", [(5, 21, 1)])
    assert get_current_statuses() == [1, 1, None]


def test_category_report_is_empty_when_filters_match_nothing(spark, tables):
    assert reports.category_status_change(
        spark, tables, [In("Artes"), Like("C%")]
    ).isEmpty()


def test_partner_report(spark, tables):
    assert collect_tuples(reports.partner_status_change(spark, tables)) == [
        ("Alfa", "Norte", "ana rep", 1, "public", 1, 1, "Se mantiene adoptado"),
        ("Beta", None, "(no asignado)", 2, None, 2, 3, "De sin info a no adoptado"),
        (None, None, None, None, None, None, 1, "De adoptado a sin info"),
    ]


def test_filters_apply_to_own_but_not_rival_adoptions(spark, tables):
    report_df = reports.partner_status_change(spark, tables, [In("Latín")])
    assert collect_tuples(report_df.select("status_current", "status_prev")) == [
        (3, 1),
        (2, 3),
        (None, 3),
    ]


def test_chart_dataset_excludes_unassigned_schools(spark, tables):
    assigned = set(collect_tuples(reports.partner_season_flags_assigned(spark, tables)))
    assert assigned == {
        ("Alfa", "Norte", 1, "public", 2026, "ana rep", 1, 1),
        ("Alfa", "Norte", 1, "public", 2025, "ana rep", 1, 1),
        ("Gone", "Norte", 3, "private", 2025, "(no asignado)", 1, 1),
    }
    assert set(
        collect_tuples(reports.partner_season_flags_all(spark, tables))
    ) == assigned | {
        ("Beta", None, 2, None, 2026, "(no asignado)", 0, 1),
        ("Beta", None, 2, None, 2025, "(no asignado)", 0, 0),
    }


def test_stage_report_counts_students_per_lead_and_distinct_schools(spark, tables):
    assert set(collect_tuples(reports.stage_report_by_region(spark, tables))) == {
        ("Matrículas", "Norte", 15, 15, None, None, 30),
        ("Colegios", "Norte", 1, 1, 0, 0, 1),
        ("Matrículas", "Sur", None, None, None, None, None),
        ("Colegios", "Sur", 0, 0, 0, 0, 0),
    }


@pytest.mark.parametrize(
    ("report", "keys"),
    [
        (reports.category_status_change, ["name", "category"]),
        (reports.partner_status_change, ["name"]),
    ],
)
def test_rows_are_sorted_with_nulls_last(spark, awkward, at_either_size, report, keys):
    rows = report(spark, awkward).collect()
    sort_keys = [[(row[key] is None, row[key] or "") for key in keys] for row in rows]
    assert sort_keys == sorted(sort_keys)


def test_names_are_sorted_by_collation(spark, tmp_path, at_either_size):
    names = ["Álamo", "beta", "Nube", "Ñandú", "Oso"]
    ids = range(10)
    source = write_tables(
        tmp_path,
        partner=[(i, names[-i % 5] if i < 7 else None) for i in ids],
        category=[(i, names[-i % 5]) for i in ids],
        product=[(i, None, i) for i in ids],
        crm_lead=[(i, i, 2026) for i in ids],
        own_adoption=[(i, i, i) for i in ids],
    )
    partner_rows = reports.partner_status_change(
        spark, source, collation="es"
    ).collect()
    assert [row.name for row in partner_rows] == [
        "Álamo",
        *names,
        "Oso",
        None,
        None,
        None,
    ]
    category_rows = reports.category_status_change(
        spark, source, collation="es"
    ).collect()
    sort_keys = [
        ([*names, None].index(row.name), names.index(row.category))
        for row in category_rows
    ]
    assert len(sort_keys) == 50 and sort_keys == sorted(sort_keys)


@pytest.mark.parametrize("report", REPORTS)
def test_empty_company_table_returns_empty_report(spark, tmp_path, report):
    assert report(spark, write_tables(tmp_path, **TABLES, company=[])).isEmpty()


@pytest.mark.parametrize("report", REPORTS)
def test_multiple_company_rows_raise_input_error(spark, tmp_path, report):
    with pytest.raises(InputError, match="several rows"):
        report(spark, write_tables(tmp_path, **TABLES, company=[(1, 2026), (2, 2026)]))


def test_accepts_dataframes_as_source_tables(spark, tables):
    source_dfs = {name: Crm(spark, tables)[name] for name in SCHEMAS}
    report = reports.partner_status_change
    assert collect_tuples(report(spark, source_dfs)) == collect_tuples(
        report(spark, tables)
    )
