"""Column functions and small operators: list formatting, rounding, positions, bins."""

from __future__ import annotations

from pyspark.sql import functions as F

from podium.functions.columns import clean_country, format_list, is_medal, percentage, round_half_up
from podium.operators.ranking import numbered, top_k
from podium.plans.physique import decade_bins


def test_format_list(spark):
    df = spark.createDataFrame([([1896, 1900],), ([],)], "years array<int>")
    got = [r[0] for r in df.select(format_list(F.col("years"), "cm")).collect()]
    assert got == ["1896cm, 1900cm", ""]


def test_rounding_and_percentage(spark):
    df = spark.createDataFrame([(2.675, 1, 3), (70.125, 0, 0), (None, 2, 4)], "x double, a long, b long")
    got = df.select(round_half_up(F.col("x")).alias("r"), percentage(F.col("a"), F.col("b")).alias("p")).collect()
    assert [tuple(r) for r in got] == [(2.68, 33.33), (70.13, None), (None, 50.0)]


def test_country_and_medal_tests(spark):
    df = spark.createDataFrame([("NA", None), ("NaN", "Gold"), (None, "gold"), ("Aland", "Participated")], "c string, m string")
    got = df.select(clean_country("c").alias("c"), is_medal("m").alias("m")).collect()
    assert [tuple(r) for r in got] == [("Singapore", False), ("Singapore", True), ("Singapore", False), ("Aland", False)]


def test_numbered_leaderboard(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 5), ("d", 1)], "name string, n long")
    got = numbered(top_k(df, "n", 3, ["name"]), F.col("n").desc(), "name").collect()
    assert [tuple(r) for r in got] == [(1, "c", 5), (2, "a", 3), (3, "b", 3)]


def test_decade_bins_close_the_last_bin(spark):
    df = spark.createDataFrame([(1896,), (1905,), (1906,), (2006,), (2016,)], "year int")
    got = [r[0] for r in df.select(decade_bins(F.col("year"))).collect()]
    assert got == [0, 0, 1, 11, 11]
