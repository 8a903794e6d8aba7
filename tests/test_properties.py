"""Laws the reports must keep whatever the data: partitioning, medal sums, idempotence, approximations."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from podium.plans import approx, athletes, medals, participation, physique
from podium.sources.tables import read_entries


@pytest.mark.parametrize(
    "report",
    [
        medals.top_gold,
        medals.season_leaders,
        participation.representation_extremes,
        participation.peak_years,
        athletes.longest_careers_by_id,
        athletes.athlete_first_rows,
        physique.physique_by_decade,
        physique.tall_swimmers_share,
    ],
    ids=lambda f: f.__name__,
)
def test_results_do_not_depend_on_partitioning(spark, odd, report):
    entries = read_entries(spark, odd)
    one = report(entries.coalesce(1)).toPandas()
    many = report(entries.repartition(13, "name")).toPandas()
    assert_same_rows(many, one, report.__name__)


def test_medal_splits_add_up(spark, odd):
    entries = read_entries(spark, odd)
    for df in (medals.top_medalists(entries, k=50), medals.sport_year_medals(entries, k=50)):
        bad = df.where(F.col("gold") + F.col("silver") + F.col("bronze") != F.col("total"))
        assert bad.count() == 0
    region = medals.medal_table_by_region(entries, spark.read.parquet(f"{odd}/committees.parquet"))
    total = region.agg(F.sum("total")).first()[0]
    assert total == entries.where(F.col("medal").isin("Gold", "Silver", "Bronze")).count()


def test_medal_table_filtered_without_choice_is_medal_table(spark, sf001):
    entries = read_entries(spark, sf001)
    assert_same_rows(
        medals.medal_table_filtered(entries).toPandas(), medals.medal_table(entries).toPandas(), "filtered"
    )
    chosen = medals.medal_table_filtered(entries, countries=["Singapore"], years=[1896, 2016]).toPandas()
    assert set(chosen.country) <= {"Singapore"}
    assert set(chosen.games.str[:4].astype(int)) <= {1896, 2016}


def test_approximate_distinct_counts_within_five_percent(spark, sf001):
    entries = read_entries(spark, sf001)
    exact = participation.participation_trend(entries).withColumnRenamed("athletes", "exact")
    est = approx.approx_participation_trend(entries)
    joined = est.join(exact, ["season", "year"], "full").toPandas()
    assert joined.exact.notna().all() and joined.athletes.notna().all()
    assert ((joined.athletes - joined.exact).abs() <= 0.05 * joined.exact).all()
    by_country = approx.approx_athletes_by_country(entries).toPandas().set_index("country").athletes
    exact_country = (
        entries.select(F.when(F.col("country").isNull() | F.col("country").isin("NA", "NaN"), "Singapore")
                       .otherwise(F.col("country")).alias("country"), "athlete_id")
        .distinct().groupBy("country").count().toPandas().set_index("country")["count"]
    )
    assert set(by_country.index) == set(exact_country.index)
    exact_country = exact_country.reindex(by_country.index)
    assert ((by_country - exact_country).abs() <= 0.05 * exact_country).all()


def test_age_quartiles_within_one_percent_of_rank(spark, sf001):
    entries = read_entries(spark, sf001)
    got = approx.approx_age_quantiles_by_sport(entries).toPandas().set_index("sport")
    ages = entries.where(F.col("age").isNotNull()).select("sport", "age").toPandas()
    for sport, group in ages.groupby("sport"):
        values = sorted(group.age)
        n = len(values)
        row = got.loc[sport]
        assert row.q1 <= row["median"] <= row.q3
        for p, v in ((0.25, row.q1), (0.5, row["median"]), (0.75, row.q3)):
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1, (sport, p)
