"""Tests that larger inputs produce more tasks, not larger ones, despite partition coalescing."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aulastat.jobs.loads import adoption_extract_load
from aulastat.jobs.refresh import diff_reports, diff_stored_reports
from aulastat.models.segments import _category_share_features
from aulastat.operators.adoptions import index_category_names
from aulastat.plain_sql import load_plain_sql
from aulastat.plans.datasets import own_adoption_by_category
from aulastat.plans.estimates import approx_frequent_products
from aulastat.plans.reports import category_status_change
from aulastat.session import TASK_ROWS_SETTING, overridden
from aulastat.sources import Crm
from tests.comparing import assert_same_rows, sorted_rows, run_sql
from tests.tables import SEASON, create_df, write_tables

ROWS_PER_TASK = 100
TOTAL_ROWS = 20 * ROWS_PER_TASK


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with overridden(spark, {TASK_ROWS_SETTING: str(ROWS_PER_TASK)}):
        yield


@pytest.fixture(scope="module")
def one_adoption_each(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("even"),
        category=[(1, "Artes")],
        product=[(1, "a", 1)],
        partner=[(i,) for i in range(TOTAL_ROWS)],
        crm_lead=[(i, i, SEASON) for i in range(TOTAL_ROWS)],
        own_adoption=[(i, i, 1) for i in range(TOTAL_ROWS)],
    )


def get_max_partition_rows(df, partition_col):
    return max(
        count
        for _, count in sorted_rows(
            df.select(partition_col.alias("p")).groupBy("p").count()
        )
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_adoption_load_bounds_rows_per_file(spark, one_adoption_each, threshold):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        loaded_df = adoption_extract_load(spark, one_adoption_each)
    assert get_max_partition_rows(loaded_df, F.input_file_name()) < 1.5 * ROWS_PER_TASK


def test_partitioned_load_counts_every_delivery(spark, awkward, as_if_large):
    expected = run_sql(awkward, load_plain_sql(adoption_extract_load))
    assert_same_rows(adoption_extract_load(spark, awkward), expected)


def test_categories_are_aggregated_in_bounded_partitions(
    spark, one_adoption_each, awkward, as_if_large
):
    totals_df = own_adoption_by_category(spark, one_adoption_each)
    assert (
        get_max_partition_rows(totals_df, F.spark_partition_id()) < 1.5 * ROWS_PER_TASK
    )
    expected = run_sql(awkward, load_plain_sql(own_adoption_by_category))
    assert_same_rows(own_adoption_by_category(spark, awkward), expected)


def test_category_share_features_deduplicate_in_bounded_partitions(
    spark, one_adoption_each, capsys
):
    crm = Crm(spark, one_adoption_each)
    features_df = _category_share_features(crm, index_category_names(crm["category"]))
    features_df.explain()
    assert re.search(
        r"\(lead_id#\w+, 20\), REPARTITION_BY_NUM", capsys.readouterr().out
    )
    assert sorted_rows(features_df.select("partner_id", "adoptions")) == [
        (i, 1) for i in range(TOTAL_ROWS)
    ]


def test_frequent_products_deduplicate_in_bounded_partitions(
    spark, one_adoption_each, capsys
):
    frequent_products_df = approx_frequent_products(spark, one_adoption_each)
    frequent_products_df.explain()
    assert re.search(
        r"\(lead_id#\w+, 20\), REPARTITION_BY_NUM", capsys.readouterr().out
    )
    assert sorted_rows(frequent_products_df) == [(SEASON, 1, TOTAL_ROWS, TOTAL_ROWS)]


def test_report_rows_are_compared_in_bounded_partitions(spark):
    schema = "partner_id long, status int"
    null_key_rows = [(None, 3)]
    before_df = create_df(
        spark, schema, [(i, 1) for i in range(TOTAL_ROWS)] + null_key_rows * 500
    )
    after_df = create_df(
        spark, schema, [(i, 2) for i in range(TOTAL_ROWS)] + null_key_rows * 400
    )
    diff_df = diff_reports(before_df, after_df)
    assert get_max_partition_rows(diff_df, F.spark_partition_id()) < 1.5 * ROWS_PER_TASK
    changed_rows = [
        (i, *rest) for i in range(TOTAL_ROWS) for rest in [(1, 1, 0), (2, 0, 1)]
    ]
    assert sorted_rows(diff_df) == [(None, 3, 500, 400), *changed_rows]


def test_schools_with_duplicate_names_are_sorted_in_bounded_partitions(
    spark, tmp_path, at_either_size
):
    school_ids = range(TOTAL_ROWS // 10)
    category_ids = range(10)
    source = write_tables(
        tmp_path,
        category=[(i, f"Artes {i}") for i in category_ids],
        product=[(i, "a", i) for i in category_ids],
        partner=[(i, f"Escuela {i % 7}") for i in school_ids],
        crm_lead=[(i, i, SEASON) for i in school_ids],
        own_adoption=[(i, i, i % 10) for i in school_ids],
    )
    report_df = category_status_change(spark, source)
    rows = report_df.select(
        "name", "category", "partner_id", F.spark_partition_id()
    ).collect()
    assert max(Counter(row[-1] for row in rows).values()) < 1.5 * ROWS_PER_TASK
    expected = [
        (f"Escuela {school_id % 7}", f"Artes {category_id}", school_id)
        for school_id in school_ids
        for category_id in category_ids
    ]
    assert [row[:-1] for row in rows] == sorted(expected)


def test_stored_report_rows_are_scanned_in_bounded_partitions(spark, tmp_path):
    report_df = spark.range(
        0, 4 * TOTAL_ROWS, numPartitions=4 * TOTAL_ROWS // ROWS_PER_TASK
    ).toDF("partner_id")
    report_df.write.parquet(report_path := str(tmp_path / "lines"))
    after_df = spark.read.parquet(report_path).withColumn(
        "scan_task", F.spark_partition_id()
    )
    diff_df = diff_stored_reports(after_df.limit(0), after_df)
    assert get_max_partition_rows(diff_df, F.col("scan_task")) < 1.5 * ROWS_PER_TASK
    assert sorted_rows(diff_df.drop("scan_task")) == [
        (i, 0, 1) for i in range(4 * TOTAL_ROWS)
    ]
