"""Tests for label, status, filter and date column expressions. Logins and names are fictional."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from aulastat.functions import In, Like, parse_filters
from aulastat.functions.dates import utc_date, utc_month_start, utc_week_start
from aulastat.functions.filters import matches_filters
from aulastat.functions.status import (
    CATEGORY_CHANGE_LABELS,
    PARTNER_CHANGE_LABELS,
    change_label,
    status_code,
)
from aulastat.functions.text import UNASSIGNED, folded, owner_name, plain_name
from aulastat.session import overridden
from tests.tables import create_df


def apply_column_function(spark, function, values, data_type="string"):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def test_owner_name_parses_login(spark):
    expected = {
        "ana.rep@x.example": "ana rep",
        "Ana.María.Rep@x.example": "Ana María.Rep",
        ".rep@x.example": " rep",
        "ana.@x.example": "ana ",
        " ana.rep@x@y ": " ana rep",
        "📚.rep@x": "📚 rep",
        "rep@x.example": UNASSIGNED,
        "rep@a.b@x.example": UNASSIGNED,
        "ana.rep": UNASSIGNED,
        "": UNASSIGNED,
        None: UNASSIGNED,
    }
    assert apply_column_function(spark, owner_name, expected) == list(expected.values())


def test_folded_lowercases_and_trims_only_spaces(spark):
    values = [" ÑU  Libros ", "\tx", "  ", None]
    assert apply_column_function(spark, folded, values) == [
        "ñu  libros",
        "\tx",
        None,
        None,
    ]


def test_plain_name_normalizes_text(spark):
    values = [
        "ESCUELA  Ñandú, N° 12 (anexo)",
        "Li\N{COMBINING ACUTE ACCENT}ceo",
        "(?)",
        None,
    ]
    assert apply_column_function(spark, plain_name, values) == [
        "escuela nandu n 12",
        "liceo",
        None,
        None,
    ]


def test_status_codes(spark):
    flags_df = create_df(
        spark, "own int, rival int", [(1, 1), (1, 0), (0, 1), (0, 0), (None, None)]
    )
    codes = flags_df.select(status_code(F.col("own"), F.col("rival"))).collect()
    assert [code for (code,) in codes] == [1, 1, 2, 3, None]


@pytest.mark.parametrize("labels", [PARTNER_CHANGE_LABELS, CATEGORY_CHANGE_LABELS])
def test_change_label_covers_all_status_pairs(spark, labels):
    pairs_df = create_df(spark, "before int, now int", list(labels))
    labelled_rows = pairs_df.select(
        "*", change_label(F.col("before"), F.col("now"), labels)
    ).collect()
    assert len(labelled_rows) == 16
    assert {
        (previous, current): label for previous, current, label in labelled_rows
    } == labels


def test_category_and_partner_labels_differ_for_one_transition():
    assert set(CATEGORY_CHANGE_LABELS.items()) ^ set(PARTNER_CHANGE_LABELS.items()) == {
        ((3, 2), "De sin info a con info"),
        ((3, 2), "De sin info a no adoptado"),
    }


NAMES = [
    "Física",
    "Música",
    "música",
    "Reader's",
    "100%",
    "1000",
    "a_b",
    "a\\b",
    "a\nb",
    "",
    None,
]


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        ([], NAMES),
        ([In("Reader's", "Música", "x') OR ('1'='1")], ["Música", "Reader's"]),
        ([In()], []),
        ([Like("%'s")], ["Reader's"]),
        ([Like("100%")], ["100%", "1000"]),
        ([Like(r"100\%")], ["100%"]),
        ([Like("a_b")], ["a_b", "a\\b", "a\nb"]),
        ([Like(r"a\_b")], ["a_b"]),
        ([Like(r"a\\b")], ["a\\b"]),
        ([Like(r"\Física")], ["Física"]),
        ([In("Física", "música", "1000"), Like("__sica"), Like("F%")], ["Física"]),
    ],
)
def test_value_must_match_all_filters(spark, filters, expected):
    matches = apply_column_function(
        spark, lambda name: matches_filters(name, filters), NAMES
    )
    assert [name for name, is_match in zip(NAMES, matches) if is_match] == expected


def test_parses_dashboard_filter_specs():
    specs = [
        {"op": "IN", "val": ["a", "b"]},
        {"op": "IN", "val": "ab"},
        {"op": "LIKE", "val": "a%"},
    ]
    assert parse_filters(specs) == [In("a", "b"), In("ab"), Like("a%")]


@pytest.mark.parametrize(
    "spec", [{"op": "NOT IN", "val": ["a"]}, {"op": "LIKE", "val": "a\\"}, {}]
)
def test_rejects_invalid_filter_specs(spec):
    with pytest.raises(ValueError):
        parse_filters([spec])


def test_dates_use_utc_regardless_of_session_timezone(spark):
    timestamps = [
        datetime(2026, 6, 1, 0, 30, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
    ]
    with overridden(spark, {"spark.sql.session.timeZone": "America/Santiago"}):
        days, weeks, months = (
            apply_column_function(spark, function, timestamps, "timestamp")
            for function in (utc_date, utc_week_start, utc_month_start)
        )
    assert days == [date(2026, 6, 1), date(1969, 12, 31)]
    assert weeks == [date(2026, 6, 1), date(1969, 12, 29)]
    assert months == [date(2026, 6, 1), date(1969, 12, 1)]
