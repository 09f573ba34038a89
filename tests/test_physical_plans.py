"""Tests for the physical plan properties that let jobs scale to very large tables."""

import re

import pytest

from aulastat.operators.adoptions import category_bitmask_columns, index_category_names
from aulastat.plans import (
    call_lists,
    datasets,
    facts,
    portfolios,
    quality,
    reports,
    sales,
)
from aulastat.sources import Crm
from tests.comparing import sorted_rows


@pytest.fixture
def plan_of(spark, awkward, capsys):
    def explain(job):
        job(spark, awkward).explain("formatted")
        return capsys.readouterr().out

    return explain


def find_table_scans(plan, table):
    return [block for block in plan.split("\n\n") if f"/{table}.parquet]" in block]


@pytest.mark.parametrize(
    "job",
    [
        reports.category_status_change,
        datasets.partner_category_grid,
        sales.category_transition_matrix,
    ],
)
def test_grids_avoid_cross_joins_and_python_udfs(plan_of, at_either_size, job):
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan_of(job))


def test_lead_scan_pushes_down_season_filter_and_prunes_note_column(plan_of):
    [lead_scan] = find_table_scans(plan_of(reports.partner_status_change), "crm_lead")
    assert "GreaterThanOrEqual(season,2025)" in lead_scan
    assert "note" not in lead_scan


def test_season_filter_prunes_lead_partitions(spark, awkward, tmp_path, capsys):
    Crm(spark, awkward)["crm_lead"].write.partitionBy("season").parquet(
        f"{tmp_path}/leads"
    )
    source = {"company": f"{awkward}/company.parquet", "crm_lead": f"{tmp_path}/leads"}
    scoped_df = datasets.season_scope(spark, source)
    scoped_df.explain("formatted")
    assert re.search(r"PartitionFilters: .*season#\d+ >= 2025", capsys.readouterr().out)
    assert sorted_rows(scoped_df) == sorted_rows(datasets.season_scope(spark, awkward))


def test_deduplicates_before_union_of_skewed_and_regular_leads(
    spark, awkward, as_if_large, capsys
):
    facts.deduplicated_adoptions(Crm(spark, awkward)).explain()
    assert re.search(r"isFinalPlan=false\s+\+- Union", capsys.readouterr().out)


def school_portfolios(spark, source):
    """Build the category report's expensive step, materialized before the rest is planned."""
    crm = Crm(spark, source)
    category_index = index_category_names(crm["category"])
    return portfolios._school_portfolios(
        crm, category_index, category_bitmask_columns(category_index)
    )


def test_portfolios_scan_once_and_aggregate_adoptions_before_lead_join(
    plan_of, at_either_size
):
    plan = plan_of(school_portfolios)
    [lead_scan], [own_adoption_scan] = find_table_scans(
        plan, "crm_lead"
    ), find_table_scans(plan, "own_adoption")
    assert len(find_table_scans(plan, "rival_adoption")) == 1
    assert "GreaterThanOrEqual(season,2025)" in lead_scan
    assert "note" not in lead_scan and "recorded_at" not in own_adoption_scan
    assert re.search(r"Keys \[1\]: \[lead_id#\w+\]\nFunctions .*partial_bit_or", plan)
    assert not re.search("Expand|CartesianProduct|NestedLoopJoin", plan)


@pytest.mark.parametrize(
    "job", [reports.partner_status_change, quality.broken_link_audit, sales.rival_gains]
)
def test_large_tables_are_scanned_once(plan_of, job):
    plan = plan_of(job)
    for table in ("partner", "crm_lead", "own_adoption", "rival_adoption"):
        assert len(find_table_scans(plan, table)) == 1


def test_stage_report_scans_once_and_avoids_expand_for_distinct_counts(plan_of):
    plan = plan_of(reports.stage_report_by_region)
    assert (
        len(find_table_scans(plan, "enrolment"))
        == len(find_table_scans(plan, "crm_lead"))
        == 1
    )
    assert "Expand" not in plan


def test_oversized_lookup_tables_are_not_broadcast(plan_of, as_if_large):
    assert "Broadcast" not in plan_of(reports.partner_status_change)


@pytest.mark.parametrize(
    "job", [call_lists.largest_uninformed_partners, call_lists.status_audit_sample]
)
def test_partial_top_n_runs_before_shuffle(plan_of, job):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(job))
