"""Test school similarity, basket analysis and name matching against brute-force results."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

from aulastat.operators import similarity
from aulastat.operators.baskets import frequent_itemsets
from aulastat.plain_sql import load_plain_sql
from aulastat.plans.affinities import similar_partners
from aulastat.plans.duplicates import duplicate_partner_clusters, partner_name_matching
from aulastat.session import TASK_ROWS_SETTING, overridden
from aulastat.sinks import materialize
from tests.comparing import sorted_rows, run_sql
from tests.tables import create_df, write_tables


def assert_high_recall_no_false_positives(actual, expected):
    assert len(actual) == len(set(actual))
    assert set(actual) <= set(expected)
    assert len(actual) >= 0.95 * len(expected) > 0


def test_similar_partners_recall_on_sample_tables(spark, data_root):
    folder = data_root / "sf0.01"
    expected = run_sql(
        folder, load_plain_sql(similar_partners, name="exact_similar_partners")
    )
    assert_high_recall_no_false_positives(
        sorted_rows(similar_partners(spark, folder)), sorted_rows(expected)
    )


def test_tiling_preserves_recall_for_skewed_buckets_and_identical_sets(
    spark, at_either_size, monkeypatch
):
    monkeypatch.setattr(similarity, "TILE_SIZE", 7)
    rng = random.Random(6)
    sets = [set(range(8))] * 40 + [set(range(7))] * 20 + [{-1, 2**40}, set(range(500))]
    sets += [set(rng.sample(range(12), rng.randint(5, 9))) for _ in range(60)]
    rng.shuffle(sets)
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if 5 * len(x & y) >= 3 * len(x | y)
    ]
    sets_df = create_df(
        spark, "id long, items array<long>", list(enumerate(map(sorted, sets)))
    )
    assert_high_recall_no_false_positives(
        sorted_rows(similarity.find_similar_pairs(sets_df, 0.6)), expected
    )


def test_lsh_parameters_are_capped_and_bound_false_negative_rate():
    hashes_per_band, num_bands = similarity._choose_lsh_parameters(10**9, 0.6)
    assert (hashes_per_band, num_bands) == similarity._choose_lsh_parameters(10**4, 0.6)
    assert (1 - 0.6**hashes_per_band) ** num_bands <= 0.02


def test_band_entries_are_shuffled_once(spark, monkeypatch, capsys):
    monkeypatch.setattr(similarity, "TILE_SIZE", 20)
    sets = [(set_id, [*range(30), 100 + set_id]) for set_id in range(90)]
    sets_df = materialize(create_df(spark, "shape long, items array<long>", sets))
    with overridden(spark, {TASK_ROWS_SETTING: "500"}):
        candidates_df = similarity._candidate_pairs(sets_df, 0.6)
    assert sorted(candidates_df.collect()) == list(combinations(range(90), 2))
    candidates_df.explain()
    assert "ReusedExchange [cell" in capsys.readouterr().out


def test_frequent_itemsets_with_baskets_containing_all_items(spark):
    rng = random.Random(7)
    baskets = [sorted(rng.sample(range(9), rng.randint(1, 4))) for _ in range(97)]
    baskets += [list(range(40))] * 3
    counts = Counter(
        subset
        for basket in baskets
        for size in range(4)
        for subset in combinations(basket, size)
    )
    expected = sorted(
        (list(items), count) for items, count in counts.items() if count >= 4
    )
    baskets_df = create_df(
        spark, "items array<int>", [(basket[::-1],) for basket in baskets]
    )
    assert sorted_rows(frequent_itemsets(baskets_df, Fraction(1, 25))) == expected


def test_names_match_within_commune_despite_typos(spark, tmp_path, at_either_size):
    # The school names and typos are synthetic.
    records = {
        1: ("Escuela Ñandú de Olveleña", 1),
        2: ("ESCUELA NANDU DE OLVELENA (anexo)", 1),
        3: (" Escuela Ñandú de Olvleña.", 1),
        4: ("Escuela Ñandú de Ovleleña", 1),
        5: ("Escuela Ñandú de Olveleña", 2),
        6: ("Escuela Ñandú de Olveleña", None),
        7: ("Escuela Básica N° 12", 1),
        8: ("Escuela Básica N° 13", 1),
        9: ("Liceo Sol", 1),
        10: ("Liceo Sal", 1),
        11: ("liceo  sol", 1),
        12: ("", 1),
        13: (" ", 1),
        14: (None, 1),
        15: ("Colegio " + "largo " * 200 + "norte", 1),
        16: ("Colegio " + "largo " * 200 + "sur", 1),
        17: ('Liceo Sol, sede "Centro"', None),
        **{20 + n: ("Escuela Rural", 1 + n // 2) for n in range(8)},
    }
    partners = [
        (partner_id, name, None, place) for partner_id, (name, place) in records.items()
    ]
    folder = write_tables(tmp_path, partner=partners, place=[(1,), (2,), (3,), (4,)])
    matches_df = partner_name_matching(spark, folder).drop("name", "commune", "region")
    distinctive = [(1, 2, 3, 4), (9, 11, 17)]
    generic = [(20, 21), (22, 23), (24, 25), (26, 27)]
    assert sorted_rows(matches_df) == [
        (partner_id, group[0], len(group), group in generic)
        for group in distinctive + generic
        for partner_id in group
    ]


def test_matching_handles_short_names_null_places_and_generic_names(spark, tmp_path):
    # The school names, codes and email addresses are synthetic.
    records = {
        1: ("Liceo Luz", 1),
        2: ("Lico Luz", 1),
        3: ("Colegio Olveleña", 2),
        4: ("Colegio Olvleña", None),
        5: ("Escuela Truomel", None),
        6: ("Escuela Troumel", None),
        7: ("Escuela Rural", 1, None, None, "a1", "a@school.example"),
        8: ("Escuela Rural", 1, None, None, "b2", "b@school.example"),
        9: ("Escuela Rurl", 1, None, None, "c3", "B@school.example"),
        **{10 + place: ("Escuela Rural", place) for place in (2, 3, 4)},
    }
    partners = [
        (partner_id, name, None, *rest) for partner_id, (name, *rest) in records.items()
    ]
    folder = write_tables(tmp_path, partner=partners, place=[(1,), (2,), (3,), (4,)])
    assert get_matched_pairs(spark, folder) == {(1, 2), (3, 4), (5, 6), (8, 9)}


def pairs_within_groups(rows):
    groups = defaultdict(list)
    for member, group in rows:
        groups[group].append(member)
    return {
        pair for members in groups.values() for pair in combinations(sorted(members), 2)
    }


def get_matched_pairs(spark, folder):
    matches_df = partner_name_matching(spark, folder)
    return pairs_within_groups(sorted_rows(matches_df.select("partner_id", "match_id")))


def test_name_matching_recall_on_records_linked_by_code_or_email(spark, data_root):
    """Check recall only, because many duplicates share neither a code nor an email address."""
    folder = data_root / "sf0.1"
    clusters = run_sql(folder, load_plain_sql(duplicate_partner_clusters))
    linked_pairs = pairs_within_groups(
        sorted_rows(clusters.select(["partner_id", "cluster_id"]))
    )
    assert len(get_matched_pairs(spark, folder) & linked_pairs) >= 0.9 * len(
        linked_pairs
    )


def test_name_matching_precision_and_recall_against_ground_truth(spark, tmp_path):
    # The school names and typos are synthetic.
    rng = random.Random(8)
    syllables = "bra cor dal esk fen gal hul ivo jor kel lum mir nal ome pru ril sor tal".split()
    partners, ground_truth = [], []
    for school_id in range(2000):
        words = ["".join(rng.sample(syllables, 2)).title() for _ in range(2)]
        name, place = f"Escuela {words[0]} de {words[1]}", rng.randrange(20)
        typo_index = rng.randrange(len(name))
        variants = [
            name.upper(),
            f"{name} (anexo)",
            name[:typo_index] + name[typo_index + 1 :],
        ]
        for spelling in [name, *rng.sample(variants, rng.choice([0] * 8 + [1, 2]))]:
            ground_truth.append((len(partners), school_id))
            partners.append((len(partners), spelling, None, place))
    folder = write_tables(
        tmp_path, partner=partners, place=[(place,) for place in range(20)]
    )
    actual = get_matched_pairs(spark, folder)
    expected = pairs_within_groups(ground_truth)
    assert expected <= actual
    assert len(expected) >= 0.98 * len(actual)
