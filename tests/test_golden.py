"""Reports on a small hand-made table whose answers were worked out by hand.

The table pins namesakes (ids 1 and 5 share a name), a relay medal counted per member,
ties, decade bin edges (1906 opens a bin, 2016 closes the last), a missing age, the
'Participated' placeholder and Art Competitions rows without medals. All names and places
are made up for the test.
"""

from __future__ import annotations

import pytest

from podium.plans import athletes, medals, participation, physique, programme
from podium.schema import ENTRIES_SCHEMA

# (athlete_id, name, sex, age, height, weight, noc, country, year, season, city, sport, event, medal)
ROWS = [
    (1, "Al Reed", "M", 20.0, 190.0, 85.0, "AAA", "Aland", 1896, "Summer", "Alpha", "Swimming", "100m", "Gold"),
    (1, "Al Reed", "M", 20.0, 190.0, 85.0, "AAA", "Aland", 1896, "Summer", "Alpha", "Swimming", "Relay", "Gold"),
    (2, "Bo Kay", "M", 14.0, 180.0, 60.0, "AAA", "Aland", 1896, "Summer", "Alpha", "Swimming", "Relay", "Gold"),
    (1, "Al Reed", "M", 30.0, 190.0, 85.0, "AAA", "Aland", 1906, "Summer", "Alpha", "Rowing", "Pair", "Silver"),
    (3, 'Cy "Ace" Lane', "F", 19.0, 160.0, 55.0, "BBB", "Bland", 1906, "Summer", "Alpha", "Swimming", "100m", "Bronze"),
    (4, "Di Moss", "F", 80.0, 160.0, 60.0, "BBB", "Bland", 1936, "Summer", "Beta", "Art Competitions", "Painting", "Silver"),
    (5, "Al Reed", "M", 25.0, 170.0, 110.0, "BB2", "Bland", 1936, "Summer", "Beta", "Weightlifting", "Heavy", "Gold"),
    (6, "Ed Fox", "M", 24.0, 155.0, 56.0, "BBB", "Bland", 1936, "Summer", "Beta", "Weightlifting", "Light", "Bronze"),
    (7, "Flo Ray", "F", 22.0, 165.0, 58.0, "AAA", "Aland", 1936, "Winter", "Gamma", "Skating", "Singles", "Gold"),
    (8, "Gus Orr", "M", 60.0, 175.0, 80.0, "CCC", "Cland", 2016, "Summer", "Delta", "Shooting", "Trap", "Participated"),
    (9, "Hal Poe", "M", None, 171.0, 70.0, "CCC", "Cland", 2006, "Winter", "Gamma", "Skating", "Singles", None),
    (10, "Ida Vale", "F", 70.0, 158.0, 55.0, "CCC", "Cland", 1948, "Summer", "Delta", "Art Competitions", "Music", None),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [
        (a, n, s, age, h, w, c, noc, c, f"{y} {season}", y, season, city, sport, event, medal)
        for (a, n, s, age, h, w, noc, c, y, season, city, sport, event, medal) in ROWS
    ]
    return spark.createDataFrame(rows, ENTRIES_SCHEMA).repartition(3)


def collect(df):
    return [tuple(r) for r in df.collect()]


def test_medal_extremes_counts_each_member_and_skips_countries_without_medals(golden):
    got = sorted(collect(medals.medal_extremes(golden)))
    assert got == [("highest", "Aland", 5), ("highest", "Bland", 4), ("lowest", "Aland", 5), ("lowest", "Bland", 4)]


def test_sex_ratio_by_year_zero_fills_and_nulls(golden):
    got = {(r.season, r.year): r for r in participation.sex_ratio_by_year(golden).collect()}
    summer = {y: (got[("Summer", y)].males, got[("Summer", y)].females) for s, y in got if s == "Summer"}
    assert summer == {1896: (3, 0), 1906: (1, 1), 1936: (2, 1), 1948: (0, 1), 2016: (1, 0)}
    assert got[("Summer", 1948)].female_to_male is None
    assert got[("Summer", 1948)].female_pct == 100.0
    assert got[("Summer", 1936)].female_pct == 33.33
    both = {(r.season, r.year) for r in participation.sex_ratio_by_year_both(golden).collect()}
    assert both == {("Summer", 1906), ("Summer", 1936)}


def test_representation_counts_distinct_tuples(golden):
    got = dict((c, n) for _, c, n in collect(participation.representation_extremes(golden, k=3)) if _ == "highest")
    assert got == {"Aland": 4, "Bland": 4, "Cland": 3}


def test_single_entry_extremes_drop_repeated_tuples(golden):
    assert sorted(collect(participation.single_entry_extremes(golden))) == [
        ("highest", "Bland", 4),
        ("lowest", "Aland", 3),
    ]


def test_physique_extremes_means_over_rows(golden):
    got = {(m, c): v for m, s, c, v in collect(physique.physique_extremes(golden)) if s == "highest"}
    assert got[("height", "Aland")] == 183.0
    assert got[("weight", "Aland")] == 74.6
    assert got[("height", "Bland")] == 161.25
    assert got[("weight", "Bland")] == 70.25
    assert got[("weight", "Cland")] == 68.33


def test_top_medalists_and_top_gold_merge_namesakes(golden):
    assert collect(medals.top_medalists(golden))[0] == ("Al Reed", 3, 1, 0, 4)
    assert collect(medals.top_gold(golden)) == [("Al Reed", 3), ("Bo Kay", 1), ("Flo Ray", 1)]


def test_careers_by_name_and_by_id_differ(golden):
    assert collect(athletes.longest_careers(golden, k=1)) == [("Al Reed", 3, [1896, 1906, 1936])]
    assert collect(athletes.longest_careers_by_id(golden, k=1)) == [("Al Reed", 2, [1896, 1906])]


def test_age_extremes_skip_missing_age_and_art_for_oldest(golden):
    got = collect(athletes.age_extremes(golden, k=1))
    assert got == [("youngest", "Bo Kay", 14.0, 1896, "Swimming"), ("oldest", "Gus Orr", 60.0, 2016, "Shooting")]


def test_most_sports_leaves_out_namesake_sports(golden):
    assert collect(athletes.most_sports(golden, k=1)) == [("Al Reed", 2, ["Rowing", "Swimming"])]


def test_tall_swimmers_against_table_and_cohort_means(golden):
    assert sorted(r.name for r in physique.tall_swimmers(golden).collect()) == ["Al Reed", "Bo Kay"]
    assert collect(physique.tall_swimmers_share(golden)) == [(3, 2, 66.67)]
    assert [r.name for r in physique.tall_swimmers_vs_cohort(golden).collect()] == ["Al Reed"]


def test_heavy_lifters(golden):
    assert [r.name for r in physique.heavy_lifters(golden).collect()] == ["Al Reed"]
    assert collect(physique.heavy_lifters_share(golden)) == [(2, 1, 50.0)]


def test_top_hosts_ties_by_city(golden):
    assert collect(athletes.top_hosts(golden, k=4)) == [
        ("Alpha", 2, [1896, 1906]),
        ("Delta", 2, [1948, 2016]),
        ("Gamma", 2, [1936, 2006]),
        ("Beta", 1, [1936]),
    ]


def test_physique_by_decade_bins(golden):
    assert collect(physique.physique_by_decade(golden)) == [
        (1896, 1906, 185.0, 72.5),
        (1906, 1916, 160.0, 55.0),
        (1936, 1946, 162.5, 71.0),
        (1946, 1956, 158.0, 55.0),
        (2006, 2016, 173.0, 75.0),
    ]


def test_sport_years_and_diversity(golden):
    assert collect(medals.sport_years(golden)) == [(1936,)]
    assert collect(programme.summer_diversity(golden)) == [
        (1896, 1, 2),
        (1906, 2, 2),
        (1936, 2, 3),
        (1948, 1, 1),
        (2016, 1, 1),
    ]


def test_sport_year_medals_law(golden):
    for _, gold, silver, bronze, total in collect(medals.sport_year_medals(golden, sport="Weightlifting", year=1936)):
        assert gold + silver + bronze == total
