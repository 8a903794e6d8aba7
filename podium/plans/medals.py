"""Medal reports: medal tables, leaders per season, extremes, top medalists and one sport's history.

A medal row is an entry whose medal is exactly Gold, Silver or Bronze. Medals are counted
per row, so a team medal counts once for every member, and a country with no value (or the
text 'NA' / 'NaN') counts as the default country.

Each report filters medal rows first, so the filter reaches the Parquet scan, then runs one
aggregation with map-side partial counts; a hot country or name only grows one partial
counter per task, never a shuffle partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.columns import clean_country, count_medal, holds_medal
from podium.operators.ranking import extremes, sort_small, top_k, top_k_per_group

# SQL fragments used by the equivalent SQL statements below.
_COUNTRY_SQL = "CASE WHEN country IS NULL OR country IN ('NA', 'NaN') THEN 'Singapore' ELSE country END"
_MEDAL_ROW_SQL = "medal IN ('Gold', 'Silver', 'Bronze')"


def medal_rows(entries: DataFrame) -> DataFrame:
    """Entries holding a medal, with the country cleaned."""
    return entries.where(holds_medal("medal")).withColumn("country", clean_country("country"))


def medal_table(entries: DataFrame) -> DataFrame:
    """Medal rows per country, Games and medal."""
    return medal_rows(entries).groupBy("country", "games", "medal").agg(F.count(F.lit(1)).alias("medals"))


MEDAL_TABLE_SQL = f"""
SELECT {_COUNTRY_SQL} AS country, games, medal, CAST(count(*) AS BIGINT) AS medals
FROM entries WHERE {_MEDAL_ROW_SQL}
GROUP BY 1, 2, 3
"""


def medal_table_filtered(
    entries: DataFrame, countries: Sequence[str] = (), years: Sequence[int] = ()
) -> DataFrame:
    """Medal table restricted to the given countries and years; an empty list means all."""
    rows = medal_rows(entries)
    if countries:
        rows = rows.where(F.col("country").isin(list(countries)))
    if years:
        rows = rows.where(F.col("year").isin([int(y) for y in years]))
    return rows.groupBy("country", "games", "medal").agg(F.count(F.lit(1)).alias("medals"))


def _country_medals(entries: DataFrame, *keys: str) -> DataFrame:
    return medal_rows(entries).groupBy(*keys, "country").agg(F.count(F.lit(1)).alias("medals"))


def season_leaders(entries: DataFrame, k: int = 5) -> DataFrame:
    """The k countries with most medal rows in each season."""
    counts = _country_medals(entries, "season")
    return top_k_per_group(counts, ["season"], "medals", k, ["country"]).select("season", "country", "medals")


SEASON_LEADERS_SQL = f"""
SELECT season, country, medals FROM (
  SELECT season, country, medals,
         row_number() OVER (PARTITION BY season ORDER BY medals DESC, country) AS rn
  FROM (SELECT season, {_COUNTRY_SQL} AS country, CAST(count(*) AS BIGINT) AS medals
        FROM entries WHERE {_MEDAL_ROW_SQL} GROUP BY 1, 2) c
) r WHERE rn <= 5
"""


def season_champion(entries: DataFrame) -> DataFrame:
    """The single country with most medal rows in each season."""
    return season_leaders(entries, k=1)


SEASON_CHAMPION_SQL = SEASON_LEADERS_SQL.replace("rn <= 5", "rn <= 1")


def medals_by_year(entries: DataFrame) -> DataFrame:
    """Medal rows per season and year."""
    return entries.where(holds_medal("medal")).groupBy("season", "year").agg(F.count(F.lit(1)).alias("medals"))


MEDALS_BY_YEAR_SQL = f"""
SELECT season, year, CAST(count(*) AS BIGINT) AS medals
FROM entries WHERE {_MEDAL_ROW_SQL} GROUP BY 1, 2
"""


def medals_by_year_ranked(entries: DataFrame) -> DataFrame:
    """Medal rows per year with both seasons pooled, most first."""
    counts = entries.where(holds_medal("medal")).groupBy("year").agg(F.count(F.lit(1)).alias("medals"))
    return sort_small(counts, F.col("medals").desc(), F.col("year"))


MEDALS_BY_YEAR_RANKED_SQL = f"""
SELECT year, CAST(count(*) AS BIGINT) AS medals
FROM entries WHERE {_MEDAL_ROW_SQL} GROUP BY 1
"""


def medal_extremes(entries: DataFrame, k: int = 5) -> DataFrame:
    """The k countries with most and the k with fewest medal rows."""
    counts = _country_medals(entries)
    return extremes(counts, "medals", k, ["country"]).select("side", "country", "medals")


MEDAL_EXTREMES_SQL = f"""
WITH c AS (
  SELECT {_COUNTRY_SQL} AS country, CAST(count(*) AS BIGINT) AS medals
  FROM entries WHERE {_MEDAL_ROW_SQL} GROUP BY 1
)
(SELECT 'highest' AS side, country, medals FROM c ORDER BY medals DESC, country LIMIT 5)
UNION ALL
(SELECT 'lowest' AS side, country, medals FROM c ORDER BY medals ASC, country LIMIT 5)
"""


def medal_best_worst(entries: DataFrame) -> DataFrame:
    """The one country with most and the one with fewest medal rows."""
    return medal_extremes(entries, k=1)


MEDAL_BEST_WORST_SQL = MEDAL_EXTREMES_SQL.replace("LIMIT 5", "LIMIT 1")


def top_medalists(entries: DataFrame, k: int = 10) -> DataFrame:
    """The k names with most medal rows, split by medal. Namesakes merge."""
    counts = (
        entries.where(holds_medal("medal"))
        .groupBy("name")
        .agg(
            count_medal("Gold").alias("gold"),
            count_medal("Silver").alias("silver"),
            count_medal("Bronze").alias("bronze"),
            F.count(F.lit(1)).alias("total"),
        )
    )
    return top_k(counts, "total", k, ["name"])


TOP_MEDALISTS_SQL = f"""
SELECT name,
       CAST(count_if(coalesce(medal = 'Gold', false)) AS BIGINT) AS gold,
       CAST(count_if(coalesce(medal = 'Silver', false)) AS BIGINT) AS silver,
       CAST(count_if(coalesce(medal = 'Bronze', false)) AS BIGINT) AS bronze,
       CAST(count(*) AS BIGINT) AS total
FROM entries WHERE {_MEDAL_ROW_SQL}
GROUP BY name ORDER BY total DESC, name LIMIT 10
"""


def top_gold(entries: DataFrame, k: int = 10) -> DataFrame:
    """The k names with most gold medal rows. Namesakes merge."""
    counts = entries.where(F.col("medal") == "Gold").groupBy("name").agg(F.count(F.lit(1)).alias("gold"))
    return top_k(counts, "gold", k, ["name"])


TOP_GOLD_SQL = """
SELECT name, CAST(count(*) AS BIGINT) AS gold
FROM entries WHERE medal = 'Gold'
GROUP BY name ORDER BY gold DESC, name LIMIT 10
"""


def sport_years(entries: DataFrame, sport: str = "Art Competitions") -> DataFrame:
    """Years in which ``sport`` awarded at least one medal."""
    years = entries.where((F.col("sport") == sport) & holds_medal("medal")).select("year").distinct()
    return sort_small(years, "year")


SPORT_YEARS_SQL = f"""
SELECT DISTINCT year FROM entries WHERE sport = 'Art Competitions' AND {_MEDAL_ROW_SQL}
"""


def sport_leaders(entries: DataFrame, sport: str = "Art Competitions", k: int = 10) -> DataFrame:
    """The k countries with most medal rows in ``sport``."""
    counts = _country_medals(entries.where(F.col("sport") == sport))
    return top_k(counts, "medals", k, ["country"]).select("country", "medals")


SPORT_LEADERS_SQL = f"""
SELECT {_COUNTRY_SQL} AS country, CAST(count(*) AS BIGINT) AS medals
FROM entries WHERE sport = 'Art Competitions' AND {_MEDAL_ROW_SQL}
GROUP BY 1 ORDER BY medals DESC, country LIMIT 10
"""


def sport_year_medals(
    entries: DataFrame, sport: str = "Art Competitions", year: int = 1936, k: int = 10
) -> DataFrame:
    """For one sport and year, the k leading countries with their gold, silver and bronze counts."""
    counts = (
        medal_rows(entries.where((F.col("sport") == sport) & (F.col("year") == year)))
        .groupBy("country")
        .agg(
            count_medal("Gold").alias("gold"),
            count_medal("Silver").alias("silver"),
            count_medal("Bronze").alias("bronze"),
            F.count(F.lit(1)).alias("total"),
        )
    )
    return top_k(counts, "total", k, ["country"])


SPORT_YEAR_MEDALS_SQL = f"""
SELECT {_COUNTRY_SQL} AS country,
       CAST(count_if(coalesce(medal = 'Gold', false)) AS BIGINT) AS gold,
       CAST(count_if(coalesce(medal = 'Silver', false)) AS BIGINT) AS silver,
       CAST(count_if(coalesce(medal = 'Bronze', false)) AS BIGINT) AS bronze,
       CAST(count(*) AS BIGINT) AS total
FROM entries WHERE sport = 'Art Competitions' AND year = 1936 AND {_MEDAL_ROW_SQL}
GROUP BY 1 ORDER BY total DESC, country LIMIT 10
"""


def medal_table_by_region(entries: DataFrame, committees: DataFrame) -> DataFrame:
    """Gold, silver and bronze rows per region of the committee list; unknown codes form one null region.

    The committee list is a small lookup table, so the planner broadcasts it (its size is
    measured by the planner, and adaptive execution re-checks it at run time); the medal
    rows are never shuffled for the join.
    """
    regions = committees.select("noc", "region")
    rows = entries.where(holds_medal("medal")).select("noc", "medal").join(regions, "noc", "left")
    return rows.groupBy("region").agg(
        count_medal("Gold").alias("gold"),
        count_medal("Silver").alias("silver"),
        count_medal("Bronze").alias("bronze"),
        F.count(F.lit(1)).alias("total"),
    )


MEDAL_TABLE_BY_REGION_SQL = f"""
SELECT c.region,
       CAST(count_if(coalesce(e.medal = 'Gold', false)) AS BIGINT) AS gold,
       CAST(count_if(coalesce(e.medal = 'Silver', false)) AS BIGINT) AS silver,
       CAST(count_if(coalesce(e.medal = 'Bronze', false)) AS BIGINT) AS bronze,
       CAST(count(*) AS BIGINT) AS total
FROM entries e LEFT JOIN committees c ON e.noc = c.noc
WHERE e.{_MEDAL_ROW_SQL}
GROUP BY c.region
"""


def medal_table_by_region_year(entries: DataFrame, committees: DataFrame) -> DataFrame:
    """Gold, silver and bronze rows per region of the committee list and Games; unknown codes form a null region."""
    rows = entries.where(holds_medal("medal")).select("noc", "year", "games", "medal")
    rows = rows.join(committees.select("noc", "region"), "noc", "left")
    return rows.groupBy("region", "year", "games").agg(
        count_medal("Gold").alias("gold"),
        count_medal("Silver").alias("silver"),
        count_medal("Bronze").alias("bronze"),
        F.count(F.lit(1)).alias("total"),
    )


MEDAL_TABLE_BY_REGION_YEAR_SQL = """
SELECT region, year, games, count(*) FILTER (medal = 'Gold') AS gold, count(*) FILTER (medal = 'Silver') AS silver,
       count(*) FILTER (medal = 'Bronze') AS bronze, count(*) AS total
FROM entries LEFT JOIN committees USING (noc) WHERE medal IN ('Gold', 'Silver', 'Bronze') GROUP BY ALL
"""
