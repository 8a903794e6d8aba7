"""Which athlete ids are one person, on small made-up entries."""

from __future__ import annotations

import pytest

from podium.plans.persons import link_athletes

SCHEMA = "athlete_id long, name string, sex string, age double, year int"


def people(spark, rows):
    return {r.athlete_id: (r.person_id, r.ids) for r in link_athletes(spark.createDataFrame(rows, SCHEMA)).collect()}


@pytest.mark.parametrize(
    "one,other,same",
    [
        ('Ann "Annie" Lee', "ann  lee ", True),
        ("Ann Lee (Smith-)", "Ann Lee", True),
        ('Ann "(" Lee', "Ann Lee", True),
        ("Ann Lee, Jr.", "Ann Lee", False),
        ("Änn Lee", "Ann Lee", False),
        ('"Annie"', "(Annie)", False),
        ('Ann "Lee', 'ann "lee', True),
        (None, None, False),
    ],
)
def test_names(spark, one, other, same):
    got = people(spark, [(7, one, "F", 20.0, 2000), (3, other, "F", 24.0, 2004)])
    assert got == ({7: (3, 2), 3: (3, 2)} if same else {7: (7, 1), 3: (3, 1)})


def test_birth_years_link_in_chains_and_through_ids(spark):
    rows = [
        (9, "Bo Ek", "M", 20.0, 1920), (8, "Bo Ek", "M", 20.0, 1921), (7, "Bo Ek", "M", 20.0, 1922),  # a year apart each
        (6, "Bo Ek", "M", 20.0, 1924),  # two years later
        (5, "Bo Ek", "F", 20.0, 1921), (4, "Bo Ek", "M", None, 1921), (4, "Bo Ek", "M", float("nan"), 1921),
        (7, "Bo Berg", "M", 24.0, 1926), (2, "Bo Berg", "M", 28.0, 1930), (2, "Bo Berg", "M", 28.0, 1930),
    ]
    got = people(spark, rows)
    assert got == {9: (2, 4), 8: (2, 4), 7: (2, 4), 2: (2, 4), 6: (6, 1), 5: (5, 1), 4: (4, 1)}


def test_long_chains_of_names(spark):
    rows = [(i + d, f"Name {i}", "M", 20.0, 2000) for i in range(200) for d in (0, 1)]
    assert set(people(spark, rows).values()) == {(0, 201)}


def test_no_entries(spark):
    assert people(spark, []) == {}
