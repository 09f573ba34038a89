"""Tests that streams match batch results regardless of arrival order, batch size or restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from aulastat.operators.joins import make_batch_key_filter
from aulastat.plain_sql import load_plain_sql
from aulastat.session import HOT_KEY_ROWS_SETTING, overridden
from aulastat.sinks import Table, materialize, tables
from aulastat.sources import SCHEMAS
from aulastat.streaming import Pace, adoptions, leads
from tests.comparing import assert_same_rows, sorted_rows, run_sql
from tests.stopping import rows_scanned, stopped_at_commit
from tests.tables import (
    SEASON,
    append_table_file,
    generate_edge_case_tables,
    season_timestamp,
    write_tables,
)

# Maps each job to the number of tables it commits per micro-batch.
STREAMS = {
    adoptions.stream_partner_status: 2,
    adoptions.stream_sold_categories: 3,
    adoptions.stream_weekly_adoptions: 2,
    adoptions.stream_contested_leads: 2,
    leads.stream_lead_state: 1,
    leads.stream_stage_report: 3,
    leads.stream_stalled_leads: 4,
}
STREAMED_TABLES = ("own_adoption", "rival_adoption", "lead_change")
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize("job", STREAMS)
def test_recovers_from_mid_batch_failure_with_out_of_order_data(
    spark, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 3)
    static_tables = generate_edge_case_tables(seed=3)
    streamed_tables = {name: static_tables.pop(name) for name in STREAMED_TABLES}
    initial_rows = {name: rows[::4] for name, rows in streamed_tables.items()}
    source = write_tables(tmp_path / "in", **static_tables, **initial_rows)

    def run_and_check():
        result_df = job(spark, source, tmp_path / "out", ONE_FILE_PER_BATCH)
        assert_same_rows(result_df, run_sql(source, load_plain_sql(job)))

    run_and_check()
    for name, rows in streamed_tables.items():
        for start in (1, 2, 3):
            append_table_file(source, name, rows[start::4])
    with stopped_at_commit(2 * STREAMS[job] - 1):
        job(spark, source, tmp_path / "out", ONE_FILE_PER_BATCH)
    run_and_check()


@pytest.mark.parametrize(
    "job",
    [
        adoptions.stream_weekly_adoptions,
        adoptions.stream_contested_leads,
        leads.stream_stage_report,
    ],
)
def test_replaying_completed_batch_is_idempotent(spark, awkward, tmp_path, job):
    job(spark, awkward, tmp_path)
    # Spark treats a batch with no commit log entry as incomplete and replays it.
    commit_files = list(tmp_path.glob("*/_checkpoint/commits/*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    assert_same_rows(
        job(spark, awkward, tmp_path), run_sql(awkward, load_plain_sql(job))
    )


@pytest.mark.parametrize("job", STREAMS)
def test_result_has_expected_columns_before_any_file_arrives(spark, tmp_path, job):
    input_dir = write_tables(tmp_path / "in")
    source = {name: input_dir / f"{name}.parquet" for name in SCHEMAS}
    for name in STREAMED_TABLES:
        source[name] = tmp_path / name
        source[name].mkdir()
    assert_same_rows(job(spark, source), run_sql(input_dir, load_plain_sql(job)))


def test_late_change_retracts_alert_and_new_change_advances_event_time(spark, tmp_path):
    def process_change(change_id, lead_id, day):
        append_table_file(
            source,
            "lead_change",
            [(change_id, lead_id, "update", season_timestamp(day), 1, SEASON, 4)],
        )
        return sorted_rows(leads.stream_stalled_leads(spark, source, tmp_path / "out"))

    source = write_tables(tmp_path / "in")
    assert process_change(1, 7, day=0) == []
    assert process_change(2, 7, day=50) == [
        (1, 7, 4, season_timestamp(0), season_timestamp(50))
    ]
    assert process_change(3, 7, day=30) == []
    assert process_change(4, 8, day=81) == [(2, 7, 4, season_timestamp(50), None)]


def test_alerts_are_raised_and_retracted_across_micro_batches(spark, tmp_path):
    source = write_tables(tmp_path / "in")
    for change_id, day in enumerate([0, 50, 25]):
        append_table_file(
            source,
            "lead_change",
            [(change_id, 7, "update", season_timestamp(day), 1, SEASON, 4)],
        )
    for age, file in enumerate(
        sorted((source / "lead_change.parquet").iterdir(), reverse=True)
    ):
        os.utime(file, (time.time() - 10 * age,) * 2)
    leads.stream_stalled_leads(spark, source, tmp_path / "out", ONE_FILE_PER_BATCH)
    alerts_table = Table(spark, tmp_path / "out" / "stalled_leads_720h" / "alerts")
    batch_snapshots = [
        sorted_rows(alerts_table.read(before=version + 1)) for version in (2, 3, 4)
    ]
    assert batch_snapshots == [
        [],
        [(0, 7, 4, season_timestamp(0), season_timestamp(50))],
        [],
    ]


def test_partner_status_handles_lead_arriving_after_its_adoption(spark, tmp_path):
    source = write_tables(
        tmp_path / "in",
        partner=[(1,)],
        rival_adoption=[(1, 7, None, season_timestamp(1))],
    )
    assert adoptions.stream_partner_status(spark, source, tmp_path / "out").isEmpty()
    append_table_file(source, "crm_lead", [(7, 1, SEASON), (8, 1, SEASON - 1)])
    status_df = adoptions.stream_partner_status(spark, source, tmp_path / "out")
    assert sorted_rows(status_df) == [
        (1, SEASON - 1, 3, None),
        (1, SEASON, 2, season_timestamp(1)),
    ]


@pytest.mark.parametrize(
    "job", [job for job in STREAMS if job is not leads.stream_lead_state]
)
def test_small_batch_scans_only_a_fraction_of_large_state(spark, tmp_path, job):
    def build_stream_rows(lead_ids, first_id, day):
        id_pairs = list(enumerate(lead_ids, first_id))
        return {
            "own_adoption": [
                (row_id, lead_id, 1, 1, season_timestamp(day))
                for row_id, lead_id in id_pairs
            ],
            "rival_adoption": [
                (row_id, lead_id, None, season_timestamp(day))
                for row_id, lead_id in id_pairs
            ],
            "lead_change": [
                (
                    row_id,
                    lead_id,
                    "update",
                    season_timestamp(day),
                    lead_id,
                    SEASON,
                    4 + day,
                )
                for row_id, lead_id in id_pairs
            ],
        }

    ids = range(100_000)
    source = write_tables(
        tmp_path / "in",
        **{"place": [(1,)], "category": [(1, "Artes")], "product": [(1, None, 1)]},
        crm_stage=[(4,), (5,)],
        partner=[(i,) for i in ids],
        crm_lead=[(i, i, SEASON) for i in ids],
        enrolment=[(i, 1, 1, 20) for i in ids],
        **build_stream_rows(ids, first_id=0, day=0),
    )
    job(spark, source, tmp_path / "out")
    for name, rows in build_stream_rows(
        [ids[0], ids[-1]], first_id=len(ids), day=1
    ).items():
        append_table_file(source, name, rows)
    with rows_scanned(spark) as scan_row_counts:
        job(spark, source, tmp_path / "out")
    assert 0 < max(scan_row_counts) <= len(ids) / 4


def test_contested_leads_skips_hot_key_detection_without_skew(spark, tmp_path):
    ids = range(5000)
    source = write_tables(
        tmp_path / "in",
        own_adoption=[(i, i, 1, 1, season_timestamp(0)) for i in ids],
        rival_adoption=[(i, i, None, season_timestamp(i % 400)) for i in ids],
    )
    job = adoptions.stream_contested_leads
    with overridden(spark, {**NO_BROADCAST_CONF, HOT_KEY_ROWS_SETTING: "100"}):
        with rows_scanned(spark) as scan_row_counts:
            contested_df = job(spark, source, tmp_path / "out")
    assert_same_rows(contested_df, run_sql(source, load_plain_sql(job)))
    # One scan materializes the batch, two find matches and two write it sorted to the history.
    assert sum(scan_row_counts) < 5.5 * 2 * len(ids)


def test_contested_leads_handles_duplicates_nulls_and_hot_keys(
    spark, tmp_path, as_if_large
):
    own_adoptions = [
        (1, season_timestamp(0)),
        (1, None),
        (None, season_timestamp(0)),
        (3, season_timestamp(0)),
        *[(2, season_timestamp(0)), (4, season_timestamp(0))] * 30,
    ]
    rival_adoptions = [
        (1, season_timestamp(7)),
        (1, None),
        (None, season_timestamp(0)),
        (3, season_timestamp(7.01)),
        (4, season_timestamp(-1)),
        (4, season_timestamp(1)),
    ]
    source = write_tables(
        tmp_path / "in",
        own_adoption=[
            (row_id, lead_id, None, None, ts)
            for row_id, (lead_id, ts) in enumerate(own_adoptions)
        ]
        * 2,
        rival_adoption=[
            (row_id, lead_id, None, ts)
            for row_id, (lead_id, ts) in enumerate(rival_adoptions)
        ]
        * 2,
    )
    contested_df = adoptions.stream_contested_leads(spark, source, tmp_path / "out")
    assert sorted_rows(contested_df) == [
        (1, 1, season_timestamp(7)),
        (4, 60, season_timestamp(0)),
    ]


def test_key_filter_scans_large_batch_once_and_uses_range_predicates_without_join(
    spark, as_if_large
):
    batch_df = materialize(
        spark.range(100 * 1024).union(spark.range(200 * 1024, 201 * 1024))
    )
    with rows_scanned(spark) as scan_row_counts:
        filtered_df = make_batch_key_filter(batch_df, "id", exact=False)(
            spark.range(-5000, 300_000)
        )
    assert filtered_df.count() == 101 * 1024
    assert sum(scan_row_counts) == 101 * 1024
    plan = filtered_df._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count(">=") == 2


def test_sold_categories_handles_duplicates_nulls_and_unknown_leads(
    spark, tmp_path, at_either_size
):
    sales = [
        (1, 1, season_timestamp(1)),
        (1, 2, season_timestamp(3)),
        (2, 1, None),
        (5, 3, None),
        (1, None, season_timestamp(0)),
    ]
    sales += [(lead_id, 1, season_timestamp(9)) for lead_id in (None, 4, 6)]
    source = write_tables(
        tmp_path / "in",
        category=[(1, "Artes"), (2, "Artes"), (3, None)],
        product=[(i, None, i) for i in (1, 2, 3)],
        crm_lead=[
            (1, 7, SEASON),
            (2, None, SEASON),
            (3, 8, SEASON),
            (4, 9),
            (5, 7, SEASON),
        ],
        own_adoption=[
            (row_id, lead_id, product_id, 1, ts)
            for row_id, (lead_id, product_id, ts) in enumerate(sales)
        ]
        * 2,
    )
    sold_categories_df = adoptions.stream_sold_categories(
        spark, source, tmp_path / "out"
    )
    assert sorted_rows(sold_categories_df) == [
        (None, 1, 1, None, None),
        ("Artes", 3, 1, season_timestamp(1), season_timestamp(3)),
    ]


def test_stage_with_no_remaining_leads_is_deleted_from_stored_report(spark, tmp_path):
    source = write_tables(
        tmp_path / "in",
        place=[(1, "Norte")],
        crm_stage=[(4,), (5,)],
        enrolment=[(1, 1, 1, 30)],
    )
    table = Table(spark, tmp_path / "out" / f"stage_report_{SEASON}" / "report")
    for change_id, stage_id in enumerate([4, 5, 4]):
        append_table_file(
            source,
            "lead_change",
            [(change_id, 7, "update", season_timestamp(1), 1, SEASON, stage_id)],
        )
        leads.stream_stage_report(spark, source, tmp_path / "out")
        assert sorted_rows(table.read().drop("sized_partners")) == [
            ("Norte", stage_id, 1, 30)
        ]


def test_late_change_in_old_file_is_processed_without_restoring_deleted_lead(
    spark, tmp_path
):
    source = write_tables(
        tmp_path / "in", lead_change=[(2, 7, "delete", season_timestamp(2))]
    )
    assert leads.stream_lead_state(spark, source, tmp_path / "out").isEmpty()
    append_table_file(
        source,
        "lead_change",
        [(1, 7, "insert", season_timestamp(1)), (3, 8, "update", season_timestamp(1))],
    )
    one_year_ago = time.time() - 365 * 86_400
    os.utime(
        source / "lead_change.parquet" / "part-001.parquet",
        (one_year_ago, one_year_ago),
    )
    lead_state_df = leads.stream_lead_state(spark, source, tmp_path / "out")
    assert sorted_rows(lead_state_df.select("lead_id")) == [(8,)]


def test_interval_trigger_processes_new_files_until_stopped(spark, tmp_path):
    source = write_tables(
        tmp_path / "in", lead_change=[(1, 7, "insert", season_timestamp(1))]
    )
    table = Table(spark, tmp_path / "out" / "lead_state" / "leads")

    def wait_for_version(version):
        deadline = time.monotonic() + 120
        while table.version() != version:
            assert time.monotonic() < deadline and not job_future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        pace = Pace(interval="1 second")
        job_future = pool.submit(
            leads.stream_lead_state, spark, source, tmp_path / "out", pace
        )
        try:
            wait_for_version(1)
            append_table_file(
                tmp_path, "lead_change", [(2, 8, "insert", season_timestamp(2))]
            )
            [staged_file] = (tmp_path / "lead_change.parquet").iterdir()
            staged_file.rename(source / "lead_change.parquet" / "new.parquet")
            wait_for_version(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert sorted_rows(table.read().select("lead_id")) == [(7,), (8,)]
