"""Athlete ids that probably belong to one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.components import components
from podium.workspace import saved


def plain_name(name: str) -> Column:
    """A name without nicknames in quotes, additions in brackets, upper case and spare spaces; null if nothing is left."""
    plain = F.regexp_replace(F.regexp_replace(name, '"[^"]*"', ""), r"\([^)]*\)", "")
    return F.nullif(F.trim(F.regexp_replace(F.lower(plain), " +", " ")), F.lit(""))


def link_athletes(entries: DataFrame) -> DataFrame:
    """The person behind each athlete id: the smallest of the person's ids, and how many there are.

    Two ids are linked if they have rows with the same sex, the same plain name and birth years (year
    minus age) at most one apart; ids linked through others are one person.

    Rows of one name are never paired. Their birth years, in order, fall into runs without a gap of more
    than a year, and the smallest id of a run stands for all its ids. Only ids that are in several runs
    are then left to connect.
    """
    born = F.col("year") - F.nanvl("age", F.lit(None))
    rows = entries.select("athlete_id", "sex", plain_name("name").alias("name"), born.alias("born")).distinct()

    same_name = Window.partitionBy("sex", "name").orderBy("born")
    years = rows.where("name is not null and born is not null").groupBy("sex", "name", "born").agg(F.min("athlete_id").alias("id"))
    gap = F.coalesce(F.col("born") - F.lag("born").over(same_name) > 1, F.lit(False))
    years = years.withColumn("gap", gap.cast("int")).withColumn("run", F.sum("gap").over(same_name))
    years = years.withColumn("first_id", F.min("id").over(Window.partitionBy("sex", "name", "run")))

    runs = rows.join(years.select("sex", "name", "born", "first_id"), ["sex", "name", "born"], "left")
    runs = saved(runs.groupBy("athlete_id").agg(F.collect_set("first_id").alias("runs")), "athlete-runs")
    runs = runs.withColumn("first_id", F.coalesce(F.array_min("runs"), "athlete_id"))
    people = components(runs.select(F.col("first_id").alias("a"), F.explode("runs").alias("b")))

    linked = runs.join(people, F.col("first_id") == F.col("node"), "left")
    linked = linked.select("athlete_id", F.coalesce("root", "first_id").alias("person_id"))
    return linked.join(linked.groupBy("person_id").agg(F.count("*").alias("ids")), "person_id").select("athlete_id", "person_id", "ids")


LINK_ATHLETES_SQL = r"""
WITH RECURSIVE seen AS (
  SELECT DISTINCT athlete_id, sex, year - age AS born,
    trim(regexp_replace(regexp_replace(regexp_replace(lower(name), '"[^"]*"', '', 'g'), '\([^)]*\)', '', 'g'), ' +', ' ', 'g')) AS plain
  FROM entries
),
links AS (
  SELECT DISTINCT a.athlete_id AS a, b.athlete_id AS b
  FROM seen a JOIN seen b ON a.sex = b.sex AND a.plain = b.plain AND a.plain <> '' AND abs(a.born - b.born) <= 1
),
reached AS (
  SELECT athlete_id, athlete_id AS other FROM entries
  UNION
  SELECT athlete_id, b FROM reached JOIN links ON other = a
)
SELECT athlete_id, min(other) AS person_id, count(DISTINCT other) AS ids FROM reached GROUP BY athlete_id
"""
