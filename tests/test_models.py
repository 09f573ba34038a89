"""Tests for ML model accuracy on held-out data and for target leakage."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS

from aulastat.models import recommendations
from aulastat.models.attrition import _build_season_features, adoption_loss_model
from aulastat.models.factors import ItemFactors, run_als_iteration, with_recommendations
from aulastat.models.forecasts import compute_win_probabilities
from aulastat.models.head_counts import missing_students_model
from aulastat.models.recommendations import product_recommendations
from aulastat.models.segments import partner_segments
from aulastat.plain_sql import load_plain_sql
from aulastat.sources import Crm
from tests.comparing import assert_same_rows, sorted_rows, run_sql
from tests.tables import SEASON, generate_edge_case_tables, create_df, write_tables


def query_features(source, name):
    return run_sql(source, load_plain_sql(partner_segments, name=name))


@pytest.fixture(scope="module")
def awkward_without_this_season(tmp_path_factory):
    tables = generate_edge_case_tables(seed=1)
    tables["crm_lead"] = [lead for lead in tables["crm_lead"] if lead[2] != SEASON]
    return write_tables(tmp_path_factory.mktemp("earlier"), **tables)


def validate_risk_scores(spark, source):
    scores = adoption_loss_model(spark, source)
    assert_same_rows(scores.drop("risk"), query_features(source, "lost_adopters"))
    scores = scores.toArrow().to_pandas().set_index("partner_id").sort_index()
    assert scores.risk.between(0, 1).all()
    return scores


def test_risk_scores_meet_auc_and_calibration_thresholds(spark, data_root):
    scores = validate_risk_scores(spark, data_root / "sf0.1")
    churned, retained = (
        scores.risk[scores.lost == label].to_numpy() for label in (1, 0)
    )
    auc = (np.sign(churned[:, None] - retained).mean() + 1) / 2
    assert auc >= 0.7
    assert scores.risk.mean() == pytest.approx(scores.lost.mean(), abs=0.04)


def test_current_season_does_not_leak_into_risk_scores(
    spark, awkward, awkward_without_this_season
):
    with_current = validate_risk_scores(spark, awkward)
    without_current = validate_risk_scores(spark, awkward_without_this_season)
    assert list(with_current.risk) == list(without_current.risk)


def test_models_handle_single_adoption(spark, tmp_path):
    source = write_tables(
        tmp_path,
        category=[(1, "Artes")],
        product=[(1, "a", 1)],
        partner=[(1,)],
        crm_lead=[(1, 1, SEASON - 1)],
        own_adoption=[(1, 1, 1)],
    )
    assert sorted_rows(adoption_loss_model(spark, source)) == [(1, 0.5, 1)]
    assert sorted_rows(partner_segments(spark, source)) == [(1, 1, 0, 0.0)]
    assert product_recommendations(spark, source).isEmpty()


def validate_head_count_estimates(spark, source):
    estimates = missing_students_model(spark, source)
    assert_same_rows(
        estimates.drop("estimate"), query_features(source, "reported_head_counts")
    )
    estimates = estimates.toArrow().to_pandas()
    assert (np.isfinite(estimates.estimate) & (estimates.estimate >= 0)).all()
    return estimates


def test_head_count_estimates_outperform_grade_median_baseline(spark, data_root):
    estimates = validate_head_count_estimates(spark, data_root / "sf0.01").dropna()
    baseline = estimates.groupby("grade").reported.transform("median")
    median_abs_error = (estimates.estimate - estimates.reported).abs().median()
    assert median_abs_error <= 0.35 * (baseline - estimates.reported).abs().median()


def test_head_count_estimates_on_edge_case_tables(spark, awkward, at_either_size):
    assert len(validate_head_count_estimates(spark, awkward))


def test_reported_head_count_does_not_leak_into_its_estimate(spark, tmp_path):
    def estimate_head_count(reported_count):
        head_counts = {
            (n, grade): (10 + n) * (1 + grade) for n in range(200) for grade in range(3)
        }
        head_counts[100, 0] = reported_count
        source = write_tables(
            tmp_path / str(reported_count),
            enrolment=[
                (school, 1, grade, count)
                for (school, grade), count in head_counts.items()
            ],
            partner=[(school,) for school in range(200)],
        )
        estimates_df = missing_students_model(spark, source)
        return estimates_df.where("partner_id = 100 AND grade = 0").first().estimate

    assert [estimate_head_count(None), estimate_head_count(900)] == pytest.approx(
        [110, 110], rel=0.02
    )


def evaluate_recommendations(spark, source):
    """Validate recommendations and return hit counts for the model and a popularity baseline."""
    history = defaultdict(set)
    held_out = set()
    recs_by_school = defaultdict(list)
    for school, product, is_current in sorted_rows(
        query_features(source, "adopted_products")
    ):
        if is_current:
            held_out.add((school, product))
        else:
            history[school].add(product)
    schools_per_product = Counter(
        product for products in history.values() for product in products
    )
    popular_products = sorted(
        schools_per_product, key=lambda item: (-schools_per_product[item], item)
    )
    for school, *rec in sorted_rows(product_recommendations(spark, source)):
        recs_by_school[school].append(rec)
    assert set(recs_by_school) <= set(history)
    hits = baseline_hits = 0
    for school, adopted in history.items():
        baseline_recs = [
            item
            for item in popular_products[: 10 + len(adopted)]
            if item not in adopted
        ][:10]
        assert len(recs_by_school[school]) == len(baseline_recs)
        positions, products, scores, hit_flags = (
            zip(*recs_by_school[school]) if baseline_recs else [()] * 4
        )
        assert len(set(products) - adopted) == len(products)
        assert all(product in schools_per_product for product in products)
        assert positions == tuple(range(1, len(baseline_recs) + 1))
        assert np.isfinite(scores).all() and list(scores) == sorted(
            scores, reverse=True
        )
        assert hit_flags == tuple((school, product) in held_out for product in products)
        hits += sum(hit_flags)
        baseline_hits += sum((school, product) in held_out for product in baseline_recs)
    return hits, baseline_hits


def test_recommendations_outperform_popularity_baseline(spark, data_root):
    hits, baseline_hits = evaluate_recommendations(spark, data_root / "sf0.1")
    assert hits >= 3 * baseline_hits


def test_recommendations_on_edge_case_tables(spark, awkward, at_either_size):
    assert evaluate_recommendations(spark, awkward)[0]


def test_current_season_does_not_leak_into_recommendations(
    spark, awkward, awkward_without_this_season
):
    with_current, without_current = (
        sorted_rows(product_recommendations(spark, source).drop("hit"))
        for source in (awkward, awkward_without_this_season)
    )
    assert with_current == without_current


def test_blockwise_scoring_avoids_cross_join(spark, awkward, monkeypatch, capsys):
    monkeypatch.setattr(recommendations, "SCHOOLS_PER_BLOCK", 20)
    product_recommendations(spark, awkward).explain()
    assert not re.search("CartesianProduct|NestedLoopJoin", capsys.readouterr().out)
    assert evaluate_recommendations(spark, awkward)[0]


def test_broadcast_als_factors_and_scores_match_spark_als(spark):
    rng, rank = np.random.default_rng(3), 6
    histories = [
        (
            user,
            [
                (int(item), rng.uniform(1, 11))
                for item in 3 * rng.permutation(40)[: 1 + user]
            ],
        )
        for user in range(20)
    ]
    schema = "user int, history array<struct<item: int, rating: double>>"
    users_df = spark.createDataFrame(histories, schema)
    als = ALS(rank=rank, regParam=0.05, implicitPrefs=True, seed=1).setNumBlocks(1)
    ratings_df = users_df.selectExpr("user", "inline(history)")
    one_iter_model, two_iter_model = (
        als.setMaxIter(max_iter).fit(ratings_df) for max_iter in (1, 2)
    )

    def to_arrays(factors_df):
        return [np.array(column) for column in zip(*sorted_rows(factors_df))]

    items, values = to_arrays(one_iter_model.itemFactors)
    factors = run_als_iteration(
        users_df.repartition(2), ItemFactors(np.int32(items), values, 0.05)
    )
    np.testing.assert_allclose(
        factors.values, to_arrays(two_iter_model.itemFactors)[1], atol=1e-4
    )
    scores = to_arrays(two_iter_model.userFactors)[1] @ factors.values.T
    for user, top_recs in with_recommendations(users_df, factors, 30).collect():
        seen = dict(histories[user][1])
        candidates = [
            (score, item)
            for score, item in zip(scores[user], items)
            if item not in seen
        ]
        actual = [(rating, item) for item, rating in top_recs]
        np.testing.assert_allclose(
            actual, sorted(candidates, reverse=True)[:30], atol=1e-4
        )


def evaluate_segments(spark, source):
    """Validate segments and return their IDs and the within-cluster share of total variance."""
    counts = query_features(source, "adoptions_per_category").to_pandas()
    counts = counts.pivot(
        index="partner_id", columns="category", values="adoptions"
    ).fillna(0)
    shares = counts.div(counts.sum(axis=1), axis=0)
    actual = (
        partner_segments(spark, source).toPandas().set_index("partner_id").sort_index()
    )
    assert list(actual.adoptions.items()) == list(counts.sum(axis=1).items())
    centroids = shares.groupby(actual.segment).transform("mean")
    np.testing.assert_allclose(
        actual.distance, ((shares - centroids) ** 2).sum(axis=1), atol=1e-12
    )
    assert actual.segment.groupby(shares.apply(tuple, axis=1)).nunique().max() == 1
    return (
        set(actual.segment),
        actual.distance.sum() / ((shares - shares.mean()) ** 2).sum().sum(),
    )


def test_segments_meet_explained_variance_threshold(spark, data_root):
    segments, unexplained_variance_ratio = evaluate_segments(
        spark, data_root / "sf0.01"
    )
    assert segments == set(range(6))
    assert unexplained_variance_ratio <= 0.75


def test_segments_on_edge_case_tables(spark, awkward, at_either_size):
    segments, unexplained_variance_ratio = evaluate_segments(spark, awkward)
    assert segments <= set(range(6))
    assert unexplained_variance_ratio < 1


def test_segments_separate_groups_differing_only_in_rare_categories(spark, tmp_path):
    schools, category_ids = range(60), range(606)
    adoptions = [
        (school, product)
        for school in schools
        for product in [*range(6, 606), *[school % 6] * 99]
    ]
    source = write_tables(
        tmp_path,
        category=[(category_id, f"Tema {category_id}") for category_id in category_ids],
        product=[(category_id, None, category_id) for category_id in category_ids],
        partner=[(school,) for school in schools],
        crm_lead=[(school, school) for school in schools],
        own_adoption=[
            (adoption_id, *adoption) for adoption_id, adoption in enumerate(adoptions)
        ],
    )
    assert evaluate_segments(spark, source) == (set(range(6)), pytest.approx(0))


def test_risk_features_include_all_products_and_prior_seasons(spark, tmp_path):
    products_per_lead = {1: 65, 2: 1000, 3: 1}
    adoptions = [
        (lead, product)
        for lead, count in products_per_lead.items()
        for product in range(count)
    ]
    source = write_tables(
        tmp_path,
        category=[(1, "Artes")],
        product=[(product, None, 1) for product in range(1000)],
        partner=[(1,), (2,)],
        crm_lead=[(1, 1, SEASON - 1), (2, 2, SEASON - 1), (3, 2, SEASON - 30)],
        own_adoption=[
            (adoption_id, *adoption)
            for adoption_id, adoption in enumerate(2 * adoptions)
        ],
    )
    features_df = _build_season_features(Crm(spark, source)).where(
        f"season = {SEASON - 1}"
    )
    actual = sorted_rows(
        features_df.selectExpr("partner_id", "round(exp(breadth))", "adopting_share")
    )
    assert actual == [(1, 65, 0.5), (2, 1000, 0.67)]


def test_recommendations_use_cooccurrence_across_full_history(spark, tmp_path):
    histories = [[100 + n % 2, *range(12), 200 + n % 2] for n in range(40)] + [
        [100],
        [101],
    ]
    adoptions = [
        (school, product, SEASON - 1 - age)
        for school, products in enumerate(histories)
        for age, product in enumerate(products)
    ]
    source = write_tables(
        tmp_path,
        product=[(product,) for product in range(202)],
        partner=[(school,) for school in range(len(histories))],
        crm_lead=[
            (lead, school, season) for lead, (school, _, season) in enumerate(adoptions)
        ],
        own_adoption=[
            (lead, lead, product) for lead, (_, product, _) in enumerate(adoptions)
        ],
    )
    recs_df = product_recommendations(spark, source, limit=20, rank=4).where(
        "product_id >= 200"
    )
    scores = {
        (school, product): score
        for school, _, product, score, _ in sorted_rows(recs_df)
    }
    assert scores[40, 200] > scores[40, 201] and scores[41, 201] > scores[41, 200]


def chances(spark, transitions, outcomes):
    transitions = create_df(
        spark, "from_stage long, to_stage long, count long", transitions
    )
    stages_df = create_df(
        spark, "stage_id long, outcome string", list(enumerate(outcomes))
    )
    return [
        probability
        for _, probability in sorted_rows(
            compute_win_probabilities(transitions, stages_df)
        )
    ]


def test_win_probabilities_with_cycles_dead_ends_and_exits_from_terminal_stages(spark):
    outcomes = [None, None, "won", "lost", None, None, None]
    transitions = [
        (*edge, 2) for edge in [(0, 1), (0, 3), (1, 0), (1, 2), (3, 2), (4, 5), (5, 4)]
    ]
    assert chances(spark, transitions, outcomes) == pytest.approx(
        [1 / 3, 2 / 3, 1, 0, 0, 0, 0]
    )


def test_win_probabilities_with_thousands_of_stages(spark):
    forward_transitions = [(stage, stage - 1, 9999) for stage in range(2, 4002)]
    transitions = forward_transitions + [
        (stage, 0, 1) for stage, *_ in forward_transitions
    ]
    expected = [0, *(0.9999**steps for steps in range(4001))]
    assert chances(
        spark, transitions, ["lost", "won", *[None] * 4000]
    ) == pytest.approx(expected)
