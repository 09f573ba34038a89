"""Tests that compare job output on a small synthetic CRM dataset with hand-computed results."""

from datetime import date

import pytest

from aulastat.catalog import JOBS
from tests.comparing import sorted_rows
from tests.tables import SEASON, season_timestamp, write_tables

S = SEASON

# School 1 adopts Artes in S-3, S-1 and S, and has only a rival adoption in S-2.
# School 2 adopts Artes and Música in S-1, and has only rival adoptions in S.
# School 3 adopts a book with a null category name in S.
TABLES = {
    "place": [
        (1, "Norte"),
        (2, None, 1),
        (3, "Puerto", 2),
        (4, "Ida", 5),
        (5, "Vuelta", 4),
    ],
    "category": [(1, "Artes"), (2, "Artes"), (3, "Música"), (4, None)],
    "product": [(1, "a", 1), (2, "b", 2), (3, "c", 3), (4, "d", 4), (5, "e", 99)],
    "crm_stage": [(4,), (5,)],
    "partner": [
        (1, "Uno", "public", 3),
        (2, "Dos", "private", 2),
        (3, "Tres", "private", 4),
        (4, "Cuatro", None, 99),
    ],
    "crm_lead": [
        *(
            (10, 1, S - 3),
            (11, 1, S - 2),
            (12, 1, S - 1),
            (13, 1, S, 5, season_timestamp(40)),
        ),
        *(
            (20, 2, S - 1, 4, season_timestamp(-9)),
            (21, 2, S, 4, season_timestamp(20)),
            (30, 3, S),
            (40, 99, S, 4, season_timestamp(80)),
        ),
    ],
    "own_adoption": [
        *(
            (1, 10, 1),
            (2, 12, 2),
            (3, 13, 1, 1, season_timestamp(40)),
            (3, 13, 1, 1, season_timestamp(40)),
        ),
        *(
            (4, 13, 2, 1, season_timestamp(39)),
            (5, 20, 1),
            (6, 20, 3),
            (7, 30, 4),
            (8, 30, 5),
        ),
        (9, 40, 1, 1, season_timestamp(70)),
    ],
    "rival_adoption": [
        (1, 11, "Otra"),
        (2, 21, " OTRA ", season_timestamp(30)),
        (3, 21, None),
    ],
    "enrolment": [(1, 1, 1, 30), (1, 1, 2, None), (1, 99, 3, 500)],
    "lead_change": [
        (1, 13, "insert", season_timestamp(5), 1, S, 4),
        (2, 40, "insert", season_timestamp(6), 1, S, 4),
        (3, 13, "update", season_timestamp(40), 1, S, 5),
        (4, 40, "delete", season_timestamp(65)),
    ],
}

EXPECTED = {
    "geo_region": [
        (1, "Puerto", None, "Norte", 1),
        (2, None, "Norte", None, None),
        (3, "Ida", "Vuelta", "Ida", 4),
        (4, None, None, None, None),
    ],
    "sold_categories": [(None, 1, 1), ("Artes", 2, 2)],
    "partner_category_grid": [
        *((1, S - 1, None, 0, 0), (1, S - 1, "Artes", 1, 1)),
        *((1, S, None, 0, 0), (1, S, "Artes", 1, 1)),
        *((2, S - 1, None, 0, 0), (2, S - 1, "Artes", 1, 1)),
        *((2, S, None, 0, 1), (2, S, "Artes", 0, 1)),
        *((3, S, None, 0, 0), (3, S, "Artes", 0, 0)),
    ],
    "category_transition_matrix": [
        ("Artes", None, 3, 1, 1.0),
        ("Artes", 1, 1, 1, 0.5),
        ("Artes", 1, 2, 1, 0.5),
    ],
    "rival_gains": [(None, None, 1, 0, 1), (None, "otra", 1, 0, 1)],
    "stage_report_monthly": [
        (date(S, 1, 1), "Norte", 4, 1, 60),
        (date(S, 2, 1), "Norte", 4, 1, 30),
        (date(S, 2, 1), "Norte", 5, 1, 30),
        (date(S, 3, 1), "Norte", 5, 1, 30),
    ],
    "adoption_streaks": [
        (1, "Artes", S - 3, S - 3, 1, "rival"),
        (1, "Artes", S - 1, S, 2, "running"),
        (2, "Artes", S - 1, S - 1, 1, "rival"),
        (2, "Música", S - 1, S - 1, 1, "rival"),
    ],
    "category_retention": [
        ("Artes", S - 3, 0, 0, 1, 0, None),
        ("Artes", S - 2, 0, 0, 0, 1, 0.0),
        ("Artes", S - 1, 0, 1, 1, 0, None),
        ("Artes", S, 1, 0, 0, 1, 0.5),
        ("Música", S - 1, 0, 0, 1, 0, None),
        ("Música", S, 0, 0, 0, 1, 0.0),
    ],
    "lead_feed_gaps": [
        (
            21,
            season_timestamp(20),
            None,
            None,
            ["partner_id", "season", "stage_id"],
            "never_delivered",
        ),
        (
            40,
            season_timestamp(80),
            4,
            season_timestamp(65),
            ["partner_id", "season", "stage_id"],
            "values_differ",
        ),
    ],
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, source, name):
    assert sorted_rows(JOBS[name](spark, source)) == EXPECTED[name]


def test_stage_at_adoption_returns_stage_as_of_recorded_time(spark, source):
    assert sorted_rows(
        JOBS["stage_at_adoption"](spark, source).dropna(subset="recorded_at")
    ) == [
        ("own", 3, 13, season_timestamp(40), "known", 3, 1, S, 5),
        ("own", 4, 13, season_timestamp(39), "known", 1, 1, S, 4),
        ("own", 9, 40, season_timestamp(70), "deleted", 4, None, None, None),
        ("rival", 2, 21, season_timestamp(30), "unknown", None, None, None, None),
    ]


def test_status_forecast_for_public_school(spark, source):
    """State history 0, 0, 1, 2, 1, 1 gives transition probabilities P(1->1) = 0.5, P(2->1) = 1."""
    forecast_df = (
        JOBS["status_forecast"](spark, source)
        .where("adm_dep = 'public'")
        .drop("adm_dep")
    )
    assert sorted_rows(forecast_df) == [
        (horizon, state, expected)
        for horizon, adoption_prob in enumerate(
            [1 / 2, 3 / 4, 5 / 8, 11 / 16, 21 / 32], 1
        )
        for state, expected in enumerate([0, adoption_prob, 1 - adoption_prob, 0])
    ]
