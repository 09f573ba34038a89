"""Test the command-line interface."""

import pytest

from aulastat.catalog import JOBS
from aulastat.cli import main
from aulastat.plain_sql import load_plain_sql
from aulastat.plans import reports
from aulastat.sinks import Table
from aulastat.sources import Crm
from tests.comparing import assert_same_rows, sorted_rows, run_sql
from tests.tables import write_tables


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_report_refresh_applies_all_filters(spark, awkward, tmp_path, capsys):
    filter_args = ["--in", "Reader's Corner", "Lenguaje", "Química", "--like", "%e%"]
    filter_args += ["--filters", '[{"op": "LIKE", "val": "%\'%"}]']
    main(["report_refresh", f"--input={awkward}", f"--output={tmp_path}", *filter_args])
    assert "partner_status_change" in capsys.readouterr().out
    reference_sql = load_plain_sql(
        reports.category_status_change, "name = 'Reader''s Corner'"
    )
    published_df = Table(spark, tmp_path / "category_status_change").read()
    assert_same_rows(published_df, run_sql(awkward, reference_sql))


def test_numeric_parameters_become_options(spark, awkward, tmp_path):
    main(
        [
            "top_products_by_region",
            f"--input={awkward}",
            f"--output={tmp_path}",
            "--limit=2",
        ]
    )
    positions_df = (
        Table(spark, tmp_path / "top_products_by_region").read().select("position")
    )
    assert sorted_rows(positions_df.distinct()) == [(1,), (2,)]


def test_presets_option_accepts_json(spark, awkward, capsys):
    presets = '{"mine": [{"op": "IN", "val": []}]}'
    main(["status_counts_by_filter", f"--input={awkward}", f"--presets={presets}"])
    assert capsys.readouterr().out.count("mine") == 2


def test_streaming_job_accepts_files_per_batch_option(spark, awkward, tmp_path):
    main(
        [
            "stream_lead_state",
            f"--input={awkward}",
            f"--output={tmp_path}",
            "--files-per-batch=1",
        ]
    )
    assert Table(spark, tmp_path / "lead_state" / "leads").exists()


def test_reads_input_tables_from_catalog_schema(spark, awkward, tmp_path):
    spark.sql("CREATE SCHEMA crm")
    for name in ("partner", "app_user"):
        Crm(spark, awkward)[name].write.saveAsTable(f"crm.{name}")
    main(["owner_label", "--input-schema=crm", f"--output={tmp_path}"])
    labels_df = Table(spark, tmp_path / "owner_label").read()
    assert_same_rows(labels_df, run_sql(awkward, load_plain_sql(JOBS["owner_label"])))


def test_registered_view_supports_dashboard_sql_filters(spark, awkward, tmp_path):
    main(
        [
            "partner_season_categories",
            f"--input={awkward}",
            f"--output={tmp_path}",
            "--view=own",
        ]
    )
    flags_df = spark.sql("""
        SELECT * EXCEPT (categories, has_rival),
            int(exists(categories, category -> category LIKE 'Ciencias%')) AS has_adoption,
            greatest(has_adoption, has_rival) AS has_info
        FROM own
    """)
    reference_sql = load_plain_sql(
        reports.partner_season_flags_all, "name LIKE 'Ciencias%'"
    )
    assert_same_rows(flags_df, run_sql(awkward, reference_sql))


def test_invalid_input_exits_with_error_message(spark, tmp_path, capsys):
    source = write_tables(tmp_path, company=[(1, 2025), (2, 2026)])
    with pytest.raises(SystemExit) as exit_info:
        main(["season_scope", f"--input={source}"])
    assert exit_info.value.code == 1
    assert "several rows" in capsys.readouterr().err
