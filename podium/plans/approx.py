"""Approximate reports for very large entry tables.

Distinct athletes are estimated with HyperLogLog++ sketches (``approx_count_distinct``)
and age quartiles with Greenwald-Khanna summaries (``percentile_approx``). Both are
mergeable partial aggregates: every task sends one small sketch per group to the shuffle,
whatever the number of rows or the skew of a group, and no distinct-value shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.columns import clean_country

# Relative standard deviation of the distinct-count sketches; five standard deviations
# stay inside a 5% error bound.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most n / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def approx_participation_trend(entries: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct athletes per season and year."""
    return entries.groupBy("season", "year").agg(
        F.approx_count_distinct("athlete_id", rsd).alias("athletes")
    )


def approx_athletes_by_country(entries: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct athletes per country over all Games."""
    return entries.groupBy(clean_country("country").alias("country")).agg(
        F.approx_count_distinct("athlete_id", rsd).alias("athletes")
    )


def approx_age_quantiles_by_sport(entries: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate first quartile, median and third quartile of age per sport (known ages only)."""
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    per_sport = entries.where(F.col("age").isNotNull()).groupBy("sport").agg(q.alias("q"))
    return per_sport.select("sport", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
