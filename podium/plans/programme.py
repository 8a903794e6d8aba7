"""Programme reports: the variety of sports and events over time, and one summary row per Games."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.columns import clean_country, is_medal, sorted_distinct
from podium.operators.ranking import sort_small


def diversity(entries: DataFrame, season: str) -> DataFrame:
    """Distinct sports and distinct events per year of one season.

    Both distinct counts share one scan: Spark expands each row once per distinct column
    and aggregates the copies in two partial stages.
    """
    counts = (
        entries.where(F.col("season") == season)
        .groupBy("year")
        .agg(F.count_distinct("sport").alias("sports"), F.count_distinct("event").alias("events"))
    )
    return sort_small(counts, "year")


def summer_diversity(entries: DataFrame) -> DataFrame:
    """Number of distinct sports and events at each Summer Games year."""
    return diversity(entries, "Summer")


def winter_diversity(entries: DataFrame) -> DataFrame:
    """Number of distinct sports and events at each Winter Games year."""
    return diversity(entries, "Winter")


SUMMER_DIVERSITY_SQL = """
SELECT year, CAST(count(DISTINCT sport) AS BIGINT) AS sports, CAST(count(DISTINCT event) AS BIGINT) AS events
FROM entries WHERE season = 'Summer' GROUP BY year
"""

WINTER_DIVERSITY_SQL = SUMMER_DIVERSITY_SQL.replace("'Summer'", "'Winter'")


def games_labels(entries: DataFrame) -> DataFrame:
    """One row per Games label: its year, season and ascending list of host cities.

    Only set-collecting and numeric aggregates are used, so Spark hash-aggregates the rows
    (map-side first) instead of sorting them.
    """
    return entries.groupBy("games").agg(
        F.min("year").alias("year"),
        F.array_min(F.collect_set("season")).alias("season"),
        sorted_distinct("city").alias("cities"),
    )


def edition_summary(entries: DataFrame) -> DataFrame:
    """One row per Games: host cities, athletes, countries, sports, events and medal rows.

    The four distinct counts share one scan (Spark expands each row once per distinct
    column and hash-aggregates the copies); the labels come from ``games_labels`` and join
    back on the Games key, one row on each side.
    """
    df = entries.withColumn("country", clean_country("country"))
    counts = df.groupBy("games").agg(
        F.count_distinct("athlete_id").alias("athletes"),
        F.count_distinct("country").alias("countries"),
        F.count_distinct("sport").alias("sports"),
        F.count_distinct("event").alias("events"),
        F.count_if(is_medal("medal")).cast("bigint").alias("medals"),
    )
    return counts.join(games_labels(entries), "games").select(
        "games", "year", "season", "cities", "athletes", "countries", "sports", "events", "medals"
    )


EDITION_SUMMARY_SQL = """
SELECT games, min(year) AS year, min(season) AS season,
       list_sort(list(DISTINCT city)) AS cities,
       CAST(count(DISTINCT athlete_id) AS BIGINT) AS athletes,
       CAST(count(DISTINCT CASE WHEN country IS NULL OR country IN ('NA', 'NaN') THEN 'Singapore' ELSE country END) AS BIGINT) AS countries,
       CAST(count(DISTINCT sport) AS BIGINT) AS sports,
       CAST(count(DISTINCT event) AS BIGINT) AS events,
       CAST(count_if(coalesce(medal IN ('Gold', 'Silver', 'Bronze'), false)) AS BIGINT) AS medals
FROM entries GROUP BY games
"""


def event_programme(entries: DataFrame) -> DataFrame:
    """When each event was on the programme: one row per unbroken run of Games, with its first and last year.

    Years without Games don't break a run. ``still_held`` marks runs that reach the season's last year.
    """
    held = entries.select("season", "sport", "event", "year").distinct()
    games = held.select("season", "year").distinct()  # a row per Games
    of_season = Window.partitionBy("season")
    games = games.select("season", "year", F.row_number().over(of_season.orderBy("year")).alias("number"), F.max("year").over(of_season).alias("last"))
    event = ["season", "sport", "event"]
    # within a run the number of the Games and that of the event's own Games grow together
    run = F.col("number") - F.row_number().over(Window.partitionBy(*event).orderBy("year"))
    runs = held.join(F.broadcast(games), ["season", "year"]).withColumn("run", run).groupBy(*event, "run", "last")
    found = runs.agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.count(F.lit(1)).alias("games_held"))
    return found.select(*event, "first_year", "last_year", "games_held", (F.col("last_year") == F.col("last")).alias("still_held"))


EVENT_PROGRAMME_SQL = """
WITH g AS (SELECT season, year, lag(year) OVER (PARTITION BY season ORDER BY year) AS before FROM (SELECT DISTINCT season, year FROM entries) t),
h AS (SELECT DISTINCT season, sport, event, year FROM entries),
starts AS (
  SELECT h.*, before IS NULL OR before IS DISTINCT FROM lag(year) OVER (PARTITION BY season, sport, event ORDER BY year) AS fresh
  FROM h JOIN g USING (season, year)
),
runs AS (SELECT *, count_if(fresh) OVER (PARTITION BY season, sport, event ORDER BY year) AS run FROM starts)
SELECT season, sport, event, min(year) AS first_year, max(year) AS last_year, CAST(count(*) AS BIGINT) AS games_held,
       max(year) = (SELECT max(year) FROM g WHERE g.season = runs.season) AS still_held
FROM runs GROUP BY season, sport, event, run
"""
