"""Test that estimates and samples stay within their stated error bounds of the exact results."""

from collections import Counter, defaultdict

import pytest

from aulastat.plain_sql import load_plain_sql
from aulastat.plans import estimates
from aulastat.plans.call_lists import status_audit_sample
from aulastat.sinks import Table
from tests.comparing import sorted_rows, run_sql
from tests.tables import SEASON, write_tables


@pytest.fixture(params=["awkward", "sf0.1"])
def folder(request):
    if request.param == "awkward":
        return request.getfixturevalue("awkward")
    return request.getfixturevalue("data_root") / request.param


def compute_exact_results(folder, query_name):
    return sorted_rows(
        run_sql(
            folder, load_plain_sql(estimates.approx_stage_partners, name=query_name)
        )
    )


def test_stage_partners(spark, folder):
    actual = sorted_rows(estimates.approx_stage_partners(spark, folder))
    assert actual == compute_exact_results(folder, "exact_stage_partners")


def test_category_reach_and_persisted_sketches(spark, folder, tmp_path):
    actual = sorted_rows(estimates.approx_category_reach(spark, folder, tmp_path))
    expected = compute_exact_results(folder, "exact_category_reach")
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    for approx_row, exact_row in zip(actual, expected):
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.03, abs=1)

    sketches_df = Table(spark, tmp_path / "category_sketches").read()
    three_season_reach = {(row[0], row[3]) for row in actual if row[1] == SEASON}
    assert three_season_reach <= set(
        sorted_rows(estimates.reach_between(sketches_df, SEASON - 2, SEASON))
    )


def test_frequent_products(spark, folder):
    expected = [
        row
        for row in compute_exact_results(folder, "exact_product_counts")
        if 400 * row[2] >= row[3]
    ]
    assert sorted_rows(estimates.approx_frequent_products(spark, folder)) == expected


def test_school_size_quantiles(spark, folder):
    groups = defaultdict(list)
    for _, region, status, students in compute_exact_results(folder, "school_strata"):
        if students is not None:
            groups[region, status].append(students)
    actual = sorted_rows(estimates.approx_school_size_quantiles(spark, folder))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(sizes) for key, sizes in groups.items()
    }
    for region, status, count, *quantiles in actual:
        sizes = groups[region, status]
        for probability, quantile in zip((0.25, 0.5, 0.9), quantiles, strict=True):
            assert quantile in sizes
            assert (
                sum(size < quantile for size in sizes) <= (probability + 0.002) * count
            )
            assert (
                sum(size <= quantile for size in sizes) >= (probability - 0.002) * count
            )


def test_audit_sample_meets_quota_for_every_stratum(spark, folder):
    strata = {
        row[0]: row[1:3] for row in compute_exact_results(folder, "school_strata")
    }
    sizes = Counter(strata.values())
    sample = sorted_rows(status_audit_sample(spark, folder))
    assert len({row[0] for row in sample}) == len(sample)
    assert Counter(row[1:3] for row in sample) == {
        key: min(sizes[key], 20) for key in sizes
    }
    for school_id, region, status, size, weight in sample:
        assert strata[school_id] == (region, status)
        assert (size, weight) == (sizes[region, status], size / min(size, 20))


def test_audit_sample_depends_on_seed_and_is_unbiased_by_order_or_id(spark, tmp_path):
    def sample_partner_ids(ids, seed):
        partners = [(i,) for i in ids]
        leads = [(i, i, SEASON) for i in ids]
        folder = write_tables(
            tmp_path / f"{ids[0]}-{seed}", partner=partners, crm_lead=leads
        )
        return {
            row.partner_id
            for row in status_audit_sample(spark, folder, 500, seed).collect()
        }

    ids = range(2000)
    sample = sample_partner_ids(ids, seed=1)
    assert sample_partner_ids(ids[::-1], seed=1) == sample
    assert 90 < len(sample_partner_ids(ids, seed=2) & sample) < 160
    assert all(
        90 < count < 160
        for count in Counter(partner_id // 500 for partner_id in sample).values()
    )
