"""Test that every job with an exact result matches its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor
from itertools import cycle

import pytest

from aulastat.catalog import JOBS
from aulastat.plain_sql import has_plain_sql, load_plain_sql
from aulastat.plans.saved_views import (
    CORE_SUBJECTS_SQL,
    MATHS_AND_READING_SQL,
    SCIENCES_SQL,
)
from aulastat.session import overridden
from tests.comparing import assert_same_rows, run_sql
from tests.conftest import LARGE_DATA_SETTINGS
from tests.tables import (
    generate_edge_case_tables,
    generate_boundary_value_tables,
    write_tables,
)

MAX_CONCURRENT_JOBS = 5
NON_UTC_TIME_ZONE_CONF = {"spark.sql.session.timeZone": "America/Santiago"}
REFERENCE_QUERIES = {
    name: load_plain_sql(job) for name, job in JOBS.items() if has_plain_sql(job)
}
SAVED_VIEWS = {
    "category_status_change_filtered": ("category_status_change", CORE_SUBJECTS_SQL),
    "partner_status_change_filtered": ("partner_status_change", SCIENCES_SQL),
    "partner_season_flags_filtered": (
        "partner_season_flags_assigned",
        MATHS_AND_READING_SQL,
    ),
    "own_adoption_flag_filtered": ("own_adoption_flag", SCIENCES_SQL),
    "sold_categories_in": ("sold_categories", MATHS_AND_READING_SQL),
    "sold_categories_like": ("sold_categories", SCIENCES_SQL),
}


def check(spark, name, folder):
    expected = run_sql(folder, REFERENCE_QUERIES[name])
    assert_same_rows(JOBS[name](spark, folder), expected)
    return expected


def check_jobs_concurrently(request, spark, folder):
    """Check the jobs of all selected tests using the calling fixture; return one future per job.

    Spark query planning dominates runtime on small tables, so concurrent runs are much faster.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        return {name: pool.submit(check, spark, name, folder) for name in job_names}


@pytest.fixture(scope="module")
def on_samples(request, spark, data_root):
    return check_jobs_concurrently(request, spark, data_root / "sf0.01")


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward):
    with overridden(spark, NON_UTC_TIME_ZONE_CONF):
        return check_jobs_concurrently(request, spark, awkward)


@pytest.fixture(scope="module")
def on_awkward_as_if_large(request, spark, awkward):
    with overridden(spark, NON_UTC_TIME_ZONE_CONF | LARGE_DATA_SETTINGS):
        return check_jobs_concurrently(request, spark, awkward)


@pytest.fixture(scope="module")
def on_extremes(request, spark, tmp_path_factory):
    folder = write_tables(
        tmp_path_factory.mktemp("extreme"), **generate_boundary_value_tables(seed=11)
    )
    return check_jobs_concurrently(request, spark, folder)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_matches_sql_on_sample_tables(on_samples, name):
    assert on_samples[name].result().num_rows


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_matches_sql_on_edge_cases_in_non_utc_time_zone(on_awkward, name):
    assert on_awkward[name].result().num_rows


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_matches_sql_on_edge_cases_with_large_data_settings(
    on_awkward_as_if_large, name
):
    assert on_awkward_as_if_large[name].result().num_rows


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_matches_sql_on_boundary_values(on_extremes, name):
    on_extremes[name].result()


@pytest.mark.parametrize(
    "name", ["category_retention", "adoption_streaks", "category_portfolio_change"]
)
def test_matches_sql_when_categories_span_multiple_bitset_words(spark, tmp_path, name):
    tables = generate_edge_case_tables(seed=4)
    category_ids = range(150)
    tables["category"] = [
        (category_id, f"Tema {category_id:03d}") for category_id in category_ids
    ]
    word_boundary_ids = cycle([0, 62, 63, 64, 65, 127, 128, 149])
    tables["product"] = [
        (product_id, None, next(word_boundary_ids))
        for product_id, *_ in tables["product"]
    ]
    assert check(spark, name, write_tables(tmp_path, **tables)).num_rows


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(spark, tmp_path, name):
    folder = write_tables(tmp_path)
    if name in REFERENCE_QUERIES:
        check(spark, name, folder)
    else:
        assert JOBS[name](spark, folder).isEmpty()


@pytest.mark.parametrize("view", SAVED_VIEWS)
def test_saved_views_match_filtered_sql(spark, awkward, view):
    base_job_name, category_filter = SAVED_VIEWS[view]
    expected = run_sql(awkward, load_plain_sql(JOBS[base_job_name], category_filter))
    assert expected.num_rows
    assert_same_rows(JOBS[view](spark, awkward), expected)
