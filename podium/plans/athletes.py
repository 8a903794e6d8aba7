"""Athlete reports: careers, many-sport athletes, age extremes, profiles, namesakes and hosts.

Leaderboards that report a list (years, sports) rank on the size of the lists themselves. These
hold distinct values only, and there are few Games and sports, so the entries are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.columns import count_medal, format_list, is_medal, list_size, sorted_distinct
from podium.operators.ranking import numbered, sort_small, top_k
from podium.plans.medals import TOP_GOLD_SQL, top_gold
from podium.schema import ENTRY_COLUMNS


def _most_values(entries: DataFrame, key: str, value: str, k: int, *with_columns: str) -> DataFrame:
    """The k keys with the most distinct values, and what they hold: structs of a value and the other columns.

    Repeats go first, so that what is collected per key is no more than its different values.
    """
    held = entries.where(F.col(value).isNotNull()).select(key, value, *with_columns).distinct()
    groups = held.groupBy(key).agg(F.collect_list(F.struct(value, *with_columns)).alias("held"))
    return top_k(groups.withColumn("n", F.size(F.array_distinct(F.col("held")[value]))), "n", k, [key])


def _top_with_lists(entries: DataFrame, key: str, value: str, k: int, list_name: str, size_name: str) -> DataFrame:
    """The k keys with the most distinct values, with these in order."""
    winners = _most_values(entries, key, value, k).withColumn(list_name, F.array_sort(F.col("held")[value]))
    return sort_small(winners.select(key, list_size(F.col(list_name)).alias(size_name), list_name), F.col(size_name).desc(), key)


def _top_by_distinct(entries: DataFrame, key: str, value: str, k: int) -> DataFrame:
    pairs = entries.select(key, value).distinct()
    counts = pairs.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, "n", k, [key])


def longest_careers(entries: DataFrame, k: int = 10, rank_by: str = "name") -> DataFrame:
    """The k names appearing in the most distinct years, with those years. Namesakes merge.

    ``rank_by="athlete_id"`` ranks athlete ids instead and reports them by name
    (``longest_careers_by_id``).
    """
    if rank_by == "athlete_id":
        return longest_careers_by_id(entries, k)
    return _top_with_lists(entries, "name", "year", k, "years", "total_years")


LONGEST_CAREERS_SQL = """
SELECT name, CAST(count(DISTINCT year) AS BIGINT) AS total_years, list_sort(list(DISTINCT year)) AS years
FROM entries GROUP BY name ORDER BY total_years DESC, name LIMIT 10
"""


def _chosen_ids_by_name(entries: DataFrame, value: str, k: int, list_name: str, size_name: str) -> DataFrame:
    rows = _most_values(entries, "athlete_id", value, k, "name").select(F.inline("held"))
    lists = rows.groupBy("name").agg(sorted_distinct(value).alias(list_name))
    return lists.select("name", list_size(F.col(list_name)).alias(size_name), list_name)


def longest_careers_by_id(entries: DataFrame, k: int = 10) -> DataFrame:
    """The k athlete ids with most distinct years, reported by name; chosen namesakes merge."""
    out = _chosen_ids_by_name(entries, "year", k, "years", "total_years")
    return sort_small(out, F.col("total_years").desc(), "name")


LONGEST_CAREERS_BY_ID_SQL = """
WITH ids AS (
  SELECT athlete_id FROM entries GROUP BY athlete_id
  ORDER BY count(DISTINCT year) DESC, athlete_id LIMIT 10
)
SELECT name, CAST(count(DISTINCT year) AS BIGINT) AS total_years, list_sort(list(DISTINCT year)) AS years
FROM entries WHERE athlete_id IN (SELECT athlete_id FROM ids)
GROUP BY name
"""


def most_sports(entries: DataFrame, k: int = 10, rank_by: str = "athlete_id") -> DataFrame:
    """The k athlete ids with most distinct sports, reported by name; chosen namesakes merge.

    ``rank_by="name"`` ranks names instead (``most_sports_by_name``).
    """
    if rank_by == "name":
        return most_sports_by_name(entries, k)
    out = _chosen_ids_by_name(entries, "sport", k, "sports", "total_sports")
    return sort_small(out, F.col("total_sports").desc(), "name")


MOST_SPORTS_SQL = """
WITH ids AS (
  SELECT athlete_id FROM entries GROUP BY athlete_id
  ORDER BY count(DISTINCT sport) DESC, athlete_id LIMIT 10
)
SELECT name, CAST(count(DISTINCT sport) AS BIGINT) AS total_sports, list_sort(list(DISTINCT sport)) AS sports
FROM entries WHERE athlete_id IN (SELECT athlete_id FROM ids)
GROUP BY name
"""


def most_sports_by_name(entries: DataFrame, k: int = 10) -> DataFrame:
    """The k names with most distinct sports, with the sports. Namesakes merge."""
    return _top_with_lists(entries, "name", "sport", k, "sports", "total_sports")


MOST_SPORTS_BY_NAME_SQL = """
SELECT name, CAST(count(DISTINCT sport) AS BIGINT) AS total_sports, list_sort(list(DISTINCT sport)) AS sports
FROM entries GROUP BY name ORDER BY total_sports DESC, name LIMIT 10
"""


def age_extremes(entries: DataFrame, k: int = 10, exclude_oldest: tuple[str, ...] = ("Art Competitions",)) -> DataFrame:
    """The k youngest and k oldest distinct (name, age, year, sport); the oldest skip ``exclude_oldest`` sports."""
    tuples = entries.where(F.col("age").isNotNull()).select("name", "age", "year", "sport").distinct()
    ties = ["name", "year", "sport"]
    young = top_k(tuples, "age", k, ties, descending=False).select(F.lit("youngest").alias("side"), *tuples.columns)
    eligible = tuples.where(~F.col("sport").isin(list(exclude_oldest))) if exclude_oldest else tuples
    old = top_k(eligible, "age", k, ties, descending=True).select(F.lit("oldest").alias("side"), *tuples.columns)
    return young.unionByName(old)


AGE_EXTREMES_SQL = """
WITH t AS (SELECT DISTINCT name, age, year, sport FROM entries WHERE age IS NOT NULL)
(SELECT 'youngest' AS side, name, age, year, sport FROM t ORDER BY age, name, year, sport LIMIT 10)
UNION ALL
(SELECT 'oldest' AS side, name, age, year, sport FROM t WHERE sport <> 'Art Competitions'
 ORDER BY age DESC, name, year, sport LIMIT 10)
"""


def _nulls_last_key(*cols: str) -> Column:
    """Sort key that orders by ``cols`` ascending with nulls after all values."""
    parts: list[Column] = []
    for c in cols:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(*parts)


def athlete_first_rows(entries: DataFrame) -> DataFrame:
    """One row per athlete: the earliest entry, chosen deterministically.

    The row with the earliest year, then smallest games, event, sport, height and weight,
    then smallest remaining columns in table order, all with nulls last. Spark sorts
    rows by athlete to aggregate whole rows, so they are shuffled first: each task then sorts a
    small part of the table and not all that it reads.
    """
    first = ["year", "games", "event", "sport", "height", "weight"]
    rest = [c for c in ENTRY_COLUMNS if c not in first]
    key = _nulls_last_key(*first, *rest)
    picked = entries.repartition("athlete_id").groupBy("athlete_id").agg(F.min_by(F.struct(*ENTRY_COLUMNS), key).alias("r"))
    return picked.select("r.*")


ATHLETE_FIRST_ROWS_SQL = """
SELECT athlete_id, name, sex, age, height, weight, team, noc, country, games, year, season, city, sport, event, medal
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY athlete_id
    ORDER BY year NULLS LAST, games NULLS LAST, event NULLS LAST, sport NULLS LAST,
             height NULLS LAST, weight NULLS LAST, athlete_id NULLS LAST, name NULLS LAST, sex NULLS LAST,
             age NULLS LAST, team NULLS LAST, noc NULLS LAST, country NULLS LAST, season NULLS LAST,
             city NULLS LAST, medal NULLS LAST) AS rn
  FROM entries) t
WHERE rn = 1
"""


def athlete_summary(entries: DataFrame) -> DataFrame:
    """One profile row per athlete id: identity, career span, Games count, sports and medal counts."""
    key = _nulls_last_key("year", "games", "event", "name")
    agg = entries.groupBy("athlete_id").agg(
        F.min_by(F.struct("name", "sex"), key).alias("who"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        list_size(F.collect_set("games")).alias("games_count"),
        sorted_distinct("sport").alias("sports"),
        F.count(F.lit(1)).alias("entries"),
        count_medal("Gold").alias("gold"),
        count_medal("Silver").alias("silver"),
        count_medal("Bronze").alias("bronze"),
    )
    return agg.select(
        "athlete_id",
        F.col("who.name").alias("name"),
        F.col("who.sex").alias("sex"),
        "first_year",
        "last_year",
        "games_count",
        "sports",
        "entries",
        "gold",
        "silver",
        "bronze",
    )


ATHLETE_SUMMARY_SQL = """
SELECT athlete_id,
       arg_min_null(name, (year, games, event, name)) AS name,
       arg_min_null(sex, (year, games, event, name)) AS sex,
       min(year) AS first_year, max(year) AS last_year,
       CAST(count(DISTINCT games) AS BIGINT) AS games_count,
       list_sort(list(DISTINCT sport)) AS sports,
       CAST(count(*) AS BIGINT) AS entries,
       CAST(count_if(coalesce(medal = 'Gold', false)) AS BIGINT) AS gold,
       CAST(count_if(coalesce(medal = 'Silver', false)) AS BIGINT) AS silver,
       CAST(count_if(coalesce(medal = 'Bronze', false)) AS BIGINT) AS bronze
FROM entries GROUP BY athlete_id
"""


def namesakes(entries: DataFrame) -> DataFrame:
    """Names carried by at least two athlete ids, with the ascending list of those ids."""
    pairs = entries.select("name", "athlete_id").distinct()
    per_name = pairs.groupBy("name").agg(
        F.count(F.lit(1)).alias("ids"), F.sort_array(F.collect_list("athlete_id")).alias("athlete_ids")
    )
    return per_name.where(F.col("ids") >= 2)


NAMESAKES_SQL = """
SELECT name, CAST(count(DISTINCT athlete_id) AS BIGINT) AS ids, list_sort(list(DISTINCT athlete_id)) AS athlete_ids
FROM entries GROUP BY name HAVING count(DISTINCT athlete_id) >= 2
"""


def inconsistent_athletes(entries: DataFrame) -> DataFrame:
    """Athlete ids whose name, sex or committee differs between their rows."""
    per_id = entries.groupBy("athlete_id").agg(
        list_size(F.collect_set("name")).alias("names"),
        list_size(F.collect_set("sex")).alias("sexes"),
        list_size(F.collect_set("noc")).alias("nocs"),
    )
    return per_id.where((F.col("names") > 1) | (F.col("sexes") > 1) | (F.col("nocs") > 1))


INCONSISTENT_ATHLETES_SQL = """
SELECT athlete_id,
       CAST(count(DISTINCT name) AS BIGINT) AS names,
       CAST(count(DISTINCT sex) AS BIGINT) AS sexes,
       CAST(count(DISTINCT noc) AS BIGINT) AS nocs
FROM entries GROUP BY athlete_id
HAVING count(DISTINCT name) > 1 OR count(DISTINCT sex) > 1 OR count(DISTINCT noc) > 1
"""


def top_hosts(entries: DataFrame, k: int = 5) -> DataFrame:
    """The k cities that hosted in the most distinct years, with those years."""
    return _top_with_lists(entries, "city", "year", k, "years", "times_hosted")


TOP_HOSTS_SQL = """
SELECT city, CAST(count(DISTINCT year) AS BIGINT) AS times_hosted, list_sort(list(DISTINCT year)) AS years
FROM entries GROUP BY city ORDER BY times_hosted DESC, city LIMIT 5
"""


def host_counts(entries: DataFrame, k: int = 10) -> DataFrame:
    """The k cities that hosted in the most distinct years."""
    return _top_by_distinct(entries, "city", "year", k).select("city", F.col("n").alias("times_hosted"))


HOST_COUNTS_SQL = """
SELECT city, CAST(count(DISTINCT year) AS BIGINT) AS times_hosted
FROM entries GROUP BY city ORDER BY times_hosted DESC, city LIMIT 10
"""


def year_span(entries: DataFrame) -> DataFrame:
    """First year, last year and the span the table covers."""
    return entries.agg(F.min("year").alias("first_year"), F.max("year").alias("last_year")).select(
        "first_year", "last_year", (F.col("last_year") - F.col("first_year")).alias("span")
    )


YEAR_SPAN_SQL = """
SELECT min(year) AS first_year, max(year) AS last_year, max(year) - min(year) AS span FROM entries
"""


def athlete_medal_timeline(entries: DataFrame) -> DataFrame:
    """Medal rows of each athlete id at each Games, also those without any, with the running total."""
    counts = entries.groupBy("athlete_id", "year", "games").agg(F.count_if(is_medal("medal")).cast("bigint").alias("medals"))
    so_far = Window.partitionBy("athlete_id").orderBy("year", "games").rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn("running_total", F.sum("medals").over(so_far))


ATHLETE_MEDAL_TIMELINE_SQL = """
WITH counts AS (
  SELECT athlete_id, year, games, count(*) FILTER (medal IN ('Gold', 'Silver', 'Bronze')) AS medals FROM entries GROUP BY ALL
)
SELECT *, CAST(sum(medals) OVER (PARTITION BY athlete_id ORDER BY year NULLS FIRST, games NULLS FIRST) AS BIGINT) AS running_total
FROM counts
"""


def returning_athletes(entries: DataFrame) -> DataFrame:
    """Of the athletes with the same debut year in a season, how many take part in each year, as a number and a share."""
    years = entries.where("athlete_id is not null").select("season", "athlete_id", "year").distinct()
    debut = F.min("year").over(Window.partitionBy("season", "athlete_id"))
    counts = years.withColumn("debut_year", debut).groupBy("season", "debut_year", "year").agg(F.count("*").alias("athletes"))
    everyone = F.max(F.when(F.col("year") == F.col("debut_year"), F.col("athletes"))).over(Window.partitionBy("season", "debut_year"))
    return counts.withColumn("share", F.col("athletes") / everyone)


RETURNING_ATHLETES_SQL = """
WITH debuts AS (SELECT season, athlete_id, min(year) AS debut_year FROM entries GROUP BY ALL),
everyone AS (SELECT season, debut_year, count(*) AS n FROM debuts GROUP BY ALL)
SELECT season, debut_year, year, count(DISTINCT athlete_id) AS athletes, count(DISTINCT athlete_id) / any_value(n) AS share
FROM entries JOIN debuts USING (season, athlete_id) JOIN everyone USING (season, debut_year) GROUP BY season, debut_year, year
"""


def athlete_leaderboards(entries: DataFrame) -> DataFrame:
    """The leaderboards for gold medals, years and sports as one list, with positions and the lists as text."""
    boards = [
        ("gold", top_gold(entries), "gold", F.lit(None).cast("string")),
        ("years", longest_careers(entries), "total_years", format_list(F.col("years"))),
        ("sports", most_sports(entries), "total_sports", format_list(F.col("sports"))),
    ]
    out = None
    for board, rows, total, details in boards:
        rows = rows.select("name", F.col(total).alias("total"), details.alias("details"))
        rows = numbered(rows, F.col("total").desc(), "name").select(F.lit(board).alias("board"), "*")
        out = out.unionByName(rows) if out else rows
    return out


ATHLETE_LEADERBOARDS_SQL = f"""
WITH boards AS (
  SELECT 'gold' AS board, name, gold AS total, NULL AS details FROM ({TOP_GOLD_SQL})
  UNION ALL SELECT 'years', name, total_years, array_to_string(years, ', ') FROM ({LONGEST_CAREERS_SQL})
  UNION ALL SELECT 'sports', name, total_sports, array_to_string(sports, ', ') FROM ({MOST_SPORTS_SQL})
)
SELECT board, row_number() OVER (PARTITION BY board ORDER BY total DESC, name) AS position, name, total, details FROM boards
"""
