"""Tests for batch job output layout, idempotency and recovery from interrupted runs."""

import csv
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from aulastat.functions import Like
from aulastat.jobs import loads, merges
from aulastat.jobs.backfill import season_status_backfill
from aulastat.jobs.exports import lost_partner_export
from aulastat.jobs.refresh import report_refresh
from aulastat.plain_sql import load_plain_sql
from aulastat.plans import datasets, reports
from aulastat.session import overridden
from aulastat.sinks import Table
from aulastat.sources import LATER_TABLES, InputError
from tests.comparing import assert_same_rows, sorted_rows, run_sql
from tests.stopping import get_file_mtimes, stopped_at_commit
from tests.tables import (
    SEASON,
    EDGE_CASE_STRINGS,
    append_table_file,
    generate_edge_case_tables,
    season_timestamp,
    write_tables,
)

PUBLISHED_REPORTS = [
    reports.category_status_change,
    reports.partner_status_change,
    reports.partner_season_flags_assigned,
    reports.stage_report_by_region,
]


def assert_job_matches_sql(job, spark, source, output, **options):
    assert_same_rows(
        job(spark, source, output, **options), run_sql(source, load_plain_sql(job))
    )


def test_report_refresh_resumes_is_idempotent_and_applies_filters(
    spark, awkward, tmp_path
):
    tables = {
        report: Table(spark, tmp_path / report.__name__) for report in PUBLISHED_REPORTS
    }
    portfolios = Table(spark, tmp_path / "portfolios")
    with stopped_at_commit(3):
        report_refresh(spark, awkward, tmp_path)
    assert portfolios.exists()
    assert sum(table.exists() for table in tables.values()) == 2

    assert_job_matches_sql(report_refresh, spark, awkward, tmp_path)
    for report, table in tables.items():
        assert table.version() == 0
        assert_same_rows(table.read(), run_sql(awkward, load_plain_sql(report)))

    mtimes = get_file_mtimes(tmp_path)
    assert_job_matches_sql(
        report_refresh, spark, awkward, tmp_path, view_schema="default"
    )
    assert get_file_mtimes(tmp_path) == mtimes

    report_refresh(spark, awkward, tmp_path, [Like("Len%")], view_schema="default")
    for report in PUBLISHED_REPORTS:
        expected = run_sql(awkward, load_plain_sql(report, "name LIKE 'Len%'"))
        assert_same_rows(spark.table(report.__name__), expected)
    assert portfolios.version() == 0


@pytest.mark.parametrize(
    ("name", "content", "complaint"),
    [
        (
            "company",
            {"company_id": [1], "season": ["2026"]},
            "company.season is string",
        ),
        ("app_user", {"user_id": [1]}, "app_user.login is missing"),
    ],
)
def test_report_refresh_validates_schemas_before_writing(
    spark, tmp_path, name, content, complaint
):
    source = write_tables(tmp_path / "in")
    pq.write_table(pa.table(content), source / f"{name}.parquet" / "part-000.parquet")
    with pytest.raises(InputError, match=complaint):
        report_refresh(spark, source, tmp_path / "out")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("company", [[], [(1, 2025), (2, 2026)]])
def test_report_refresh_requires_exactly_one_company_row(spark, tmp_path, company):
    with pytest.raises(InputError, match="company has"):
        report_refresh(
            spark, write_tables(tmp_path / "in", company=company), tmp_path / "out"
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "job",
    [
        loads.lead_extract_load,
        loads.adoption_extract_load,
        merges.lead_stage_history,
        lost_partner_export,
    ],
)
def test_rerun_does_not_rewrite_files(spark, awkward, tmp_path, job):
    with stopped_at_commit(0):
        job(spark, awkward, tmp_path)
    assert_job_matches_sql(job, spark, awkward, tmp_path)
    mtimes = get_file_mtimes(tmp_path)
    assert_job_matches_sql(job, spark, awkward, tmp_path)
    assert get_file_mtimes(tmp_path) == mtimes


def test_lead_load_partitions_by_zone_and_season_and_detects_new_files(spark, tmp_path):
    leads = [(1, 1, 2025, 4), (2, 1, 2026, 4), (3, 9, 2026, 4)]
    source = write_tables(
        tmp_path / "in", partner=[(1,)], crm_stage=[(4,)], crm_lead=leads
    )
    loads.lead_extract_load(spark, source, tmp_path / "out")
    [data_dir] = map(Path, Table(spark, tmp_path / "out" / "leads").folders())
    assert {str(path.relative_to(data_dir)) for path in data_dir.glob("*/*")} == {
        "zone=accepted/season=2025",
        "zone=accepted/season=2026",
        "zone=quarantine/season=2026",
    }
    append_table_file(source, "partner", [(9,)])
    reloaded_df = loads.lead_extract_load(spark, source, tmp_path / "out")
    assert sorted_rows(reloaded_df.select("verdict")) == [("accepted",)] * 3


def test_merge_recovers_from_repeated_interruptions(spark, awkward, tmp_path):
    for _ in range(2):
        with stopped_at_commit(0):
            merges.lead_change_merge(spark, awkward, tmp_path)
        assert_job_matches_sql(merges.lead_change_merge, spark, awkward, tmp_path)


def test_large_merge_output_is_read_without_shuffle(
    spark, awkward, tmp_path, as_if_large, capsys
):
    for _ in range(2):
        merges.lead_change_merge(spark, awkward, tmp_path).explain()
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [merges.lead_change_merge, merges.partner_status_upsert, season_status_backfill],
)
def test_rerun_on_updated_source_matches_fresh_run(spark, awkward, tmp_path, job):
    tables = generate_edge_case_tables(seed=1)
    updated_tables = {
        name: tables[later_name] for name, later_name in LATER_TABLES.items()
    }
    source = write_tables(tmp_path / "newer", **tables | updated_tables)
    job(spark, awkward, tmp_path / "rerun")
    for output in ("rerun", "fresh"):
        assert_job_matches_sql(job, spark, source, tmp_path / output)
    if job is merges.partner_status_upsert:
        table_dirs = (
            tmp_path / output / "partner_status" for output in ("rerun", "fresh")
        )
        rerun_table, fresh_table = (Table(spark, table_dir) for table_dir in table_dirs)
        assert sorted_rows(rerun_table.read()) == sorted_rows(fresh_table.read())


def test_merges_change_feed_incrementally(spark, tmp_path):
    tables = generate_edge_case_tables(seed=2)
    change_feed = tables.pop("lead_change")
    source = write_tables(tmp_path / "in", **tables)
    for batch in (change_feed[::3], change_feed[1::3], change_feed[2::3]):
        append_table_file(source, "lead_change", batch)
        assert_job_matches_sql(
            merges.lead_change_merge, spark, source, tmp_path / "out"
        )


def test_merges_small_out_of_order_batches(spark, awkward, tmp_path):
    change_feed = generate_edge_case_tables(seed=1)["lead_change"]
    leads_df = spark.read.parquet(f"{awkward}/crm_lead.parquet")
    # Pad with leads that have no change events so the table is too large to broadcast.
    padding_df = spark.range(10**6, 10**6 + 100_000).toDF("lead_id")
    padded_df = leads_df.unionByName(padding_df, allowMissingColumns=True)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        for batch_id in range(3):
            batch_dir = tmp_path / f"piece-{batch_id}"
            append_table_file(batch_dir, "lead_change", change_feed[batch_id::3])
            source = {
                "crm_lead": padded_df,
                "lead_change": f"{batch_dir}/lead_change.parquet",
            }
            merged_df = merges.lead_change_merge(spark, source, tmp_path / "out")
    expected = run_sql(awkward, load_plain_sql(merges.lead_change_merge))
    assert_same_rows(merged_df.join(padding_df, "lead_id", "left_anti"), expected)
    assert merged_df.count() == expected.num_rows + 100_000


def test_status_upsert_tracks_lead_reassignment_and_reversal(spark, tmp_path):
    source = write_tables(
        tmp_path / "in",
        partner=[(1,), (2,)],
        crm_lead=[(1, 1, SEASON), (2, 1, SEASON), (3, 1, SEASON - 1)],
        rival_adoption=[(1, 1)],
        lead_change=[
            (1, 1, "update", season_timestamp(1), 2, SEASON),
            (2, 3, "delete", season_timestamp(1)),
        ],
    )
    table = Table(spark, tmp_path / "out" / "partner_status")
    changes_df = merges.partner_status_upsert(spark, source, tmp_path / "out")
    assert sorted_rows(changes_df) == [
        (1, SEASON - 1, 3, None, "delete"),
        (1, SEASON, 2, 3, "update"),
        (2, SEASON, None, 2, "insert"),
    ]
    assert sorted_rows(table.read(before=1)) == [(1, SEASON - 1, 3), (1, SEASON, 2)]
    merges.apply_status_changes(table, changes_df)
    rerun_df = merges.partner_status_upsert(spark, source, tmp_path / "out")
    assert sorted_rows(rerun_df) == sorted_rows(changes_df)
    assert sorted_rows(table.read()) == [(1, SEASON, 3), (2, SEASON, 2)]

    append_table_file(
        source, "lead_change", [(3, 1, "update", season_timestamp(2), 1, SEASON)]
    )
    merges.partner_status_upsert(spark, source, tmp_path / "out")
    assert sorted_rows(table.read()) == [(1, SEASON, 2)]


def test_status_upsert_resumes_after_interruption(spark, awkward, tmp_path):
    with stopped_at_commit(1):
        merges.partner_status_upsert(spark, awkward, tmp_path)
    snapshot = run_sql(awkward, load_plain_sql(datasets.adoption_status))
    stored_df = Table(spark, tmp_path / "partner_status").read()
    assert_same_rows(stored_df, snapshot.select(stored_df.columns))
    for _ in range(2):
        assert_job_matches_sql(merges.partner_status_upsert, spark, awkward, tmp_path)


def test_backfill_writes_only_incomplete_or_requested_seasons(spark, awkward, tmp_path):
    def get_partition_versions():
        partition_dirs = (tmp_path / "status_by_season").iterdir()
        return {path.name: Table(spark, path).version() for path in partition_dirs}

    with stopped_at_commit(3):
        season_status_backfill(spark, awkward, tmp_path)
    assert list(get_partition_versions().values()).count(0) == 3
    assert_job_matches_sql(season_status_backfill, spark, awkward, tmp_path)
    assert set(get_partition_versions().values()) == {0}
    assert_job_matches_sql(
        season_status_backfill, spark, awkward, tmp_path, redo=[2024]
    )
    assert [name for name, version in get_partition_versions().items() if version] == [
        "season=2024"
    ]
    with pytest.raises(ValueError):
        season_status_backfill(spark, awkward, tmp_path, redo=[SEASON + 1])


def test_call_list_text_round_trips_through_spark_and_csv_readers(spark, tmp_path):
    text_by_id = dict(enumerate(EDGE_CASE_STRINGS))
    source = write_tables(
        tmp_path / "in",
        category=[(1, "Artes")],
        product=[(1, "a", 1)],
        partner=[
            (i, text, None, None, i % 3 or None) for i, text in text_by_id.items()
        ],
        crm_lead=[(i, i, SEASON - 1, 4, None, text) for i, text in text_by_id.items()],
        own_adoption=[(i, i, 1) for i in text_by_id],
    )
    exported_df = lost_partner_export(spark, source, tmp_path / "out")
    assert sorted_rows(exported_df.select("partner_id", "name", "note")) == [
        (i, text or None, text or None) for i, text in text_by_id.items()
    ]
    [data_dir] = map(Path, Table(spark, tmp_path / "out" / "call_lists").folders())
    assert len(list(data_dir.glob("user_id=*"))) == 3
    notes = {}
    for path in data_dir.glob("*/*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            notes |= {
                int(row["partner_id"]): row["note"] for row in csv.DictReader(file)
            }
    assert notes == {i: text or "" for i, text in text_by_id.items()}
