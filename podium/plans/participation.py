"""Participation reports: gender balance, representation of countries and athlete counts over time.

Distinct counts are written as an explicit ``distinct`` on the full tuple followed by a
partial-aggregated ``count``. The first shuffle spreads rows by the whole tuple, so a hot
country or a big Games is split across all reducers; the second shuffle carries one
partial count per group and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.columns import clean_country, is_medal, percentage, ratio
from podium.operators.ranking import extremes, sort_small, top_k, top_k_per_group
from podium.plans.medals import _COUNTRY_SQL, _MEDAL_ROW_SQL


def _sex_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(F.col("sex") == "M", F.lit(False))).cast("bigint").alias("males"),
        F.count_if(F.coalesce(F.col("sex") == "F", F.lit(False))).cast("bigint").alias("females"),
    )


def _with_ratios(df: DataFrame) -> DataFrame:
    return df.withColumn("female_pct", percentage(F.col("females"), F.col("males") + F.col("females"))).withColumn(
        "female_to_male", ratio(F.col("females"), F.col("males"))
    )


def sex_ratio_by_year(entries: DataFrame, require_both: bool = False) -> DataFrame:
    """Entry rows by sex per season and year, with women's share and the women-to-men ratio.

    ``require_both`` keeps only the season-years in which both men and women have entries.
    """
    counts = _sex_counts(entries, "season", "year")
    if require_both:
        counts = counts.where((F.col("males") > 0) & (F.col("females") > 0))
    return _with_ratios(counts).select("season", "year", "males", "females", "female_pct", "female_to_male")


def sex_ratio_by_year_both(entries: DataFrame) -> DataFrame:
    """``sex_ratio_by_year`` for the season-years where both men and women have entries."""
    return sex_ratio_by_year(entries, require_both=True)


_SEX_RATIO_COLUMNS_SQL = """
       CAST(floor(CAST(100 AS DOUBLE) * females / nullif(males + females, 0) * 100 + 0.5) AS DOUBLE) / 100 AS female_pct,
       CAST(females AS DOUBLE) / nullif(males, 0) AS female_to_male"""

SEX_RATIO_BY_YEAR_SQL = f"""
SELECT season, year, males, females, {_SEX_RATIO_COLUMNS_SQL}
FROM (SELECT season, year,
             CAST(count_if(coalesce(sex = 'M', false)) AS BIGINT) AS males,
             CAST(count_if(coalesce(sex = 'F', false)) AS BIGINT) AS females
      FROM entries GROUP BY 1, 2) c
"""

SEX_RATIO_BY_YEAR_BOTH_SQL = SEX_RATIO_BY_YEAR_SQL + "WHERE males > 0 AND females > 0\n"


def sex_ratio_by_country(entries: DataFrame, k: int = 20, by: str = "country", require_both: bool = False) -> DataFrame:
    """Men and women entry rows for the k countries (or committee codes) with most entry rows.

    ``require_both`` then keeps only those of the k with both men and women.
    """
    df = entries.withColumn("country", clean_country("country")) if by == "country" else entries
    counts = _sex_counts(df, by)
    leaders = top_k(counts, "rows", k, [by])
    if require_both:
        leaders = leaders.where((F.col("males") > 0) & (F.col("females") > 0))
    return _with_ratios(leaders).select(by, "males", "females", "female_pct", "female_to_male")


def sex_ratio_by_noc(entries: DataFrame, k: int = 20) -> DataFrame:
    """Men and women entry rows for the k committee codes with most entry rows."""
    return sex_ratio_by_country(entries, k=k, by="noc")


SEX_RATIO_BY_COUNTRY_SQL = f"""
SELECT country, males, females, {_SEX_RATIO_COLUMNS_SQL}
FROM (SELECT {_COUNTRY_SQL} AS country, count(*) AS n,
             CAST(count_if(coalesce(sex = 'M', false)) AS BIGINT) AS males,
             CAST(count_if(coalesce(sex = 'F', false)) AS BIGINT) AS females
      FROM entries GROUP BY 1 ORDER BY n DESC, country LIMIT 20) c
"""

SEX_RATIO_BY_NOC_SQL = f"""
SELECT noc, males, females, {_SEX_RATIO_COLUMNS_SQL}
FROM (SELECT noc, count(*) AS n,
             CAST(count_if(coalesce(sex = 'M', false)) AS BIGINT) AS males,
             CAST(count_if(coalesce(sex = 'F', false)) AS BIGINT) AS females
      FROM entries GROUP BY 1 ORDER BY n DESC, noc LIMIT 20) c
"""


def _representation(entries: DataFrame, keys: list[str], tuple_cols: list[str]) -> DataFrame:
    tuples = entries.withColumn("country", clean_country("country")).select(*tuple_cols).distinct()
    return tuples.groupBy(*keys).agg(F.count(F.lit(1)).alias("representation"))


def representation_extremes(entries: DataFrame, k: int = 5) -> DataFrame:
    """Countries with the highest and lowest number of distinct (athlete, year, sport) combinations."""
    counts = _representation(entries, ["country"], ["athlete_id", "country", "year", "sport"])
    return extremes(counts, "representation", k, ["country"]).select("side", "country", "representation")


_REPRESENTATION_SQL = f"""
  SELECT country, CAST(count(*) AS BIGINT) AS representation
  FROM (SELECT DISTINCT athlete_id, {_COUNTRY_SQL} AS country, year, sport FROM entries) t
  GROUP BY country"""

REPRESENTATION_EXTREMES_SQL = f"""
WITH c AS ({_REPRESENTATION_SQL})
(SELECT 'highest' AS side, country, representation FROM c ORDER BY representation DESC, country LIMIT 5)
UNION ALL
(SELECT 'lowest' AS side, country, representation FROM c ORDER BY representation ASC, country LIMIT 5)
"""


def representation_by_season(entries: DataFrame, k: int = 10) -> DataFrame:
    """The k best-represented countries in each season."""
    counts = _representation(entries, ["season", "country"], ["athlete_id", "country", "season", "sport", "year"])
    return top_k_per_group(counts, ["season"], "representation", k, ["country"]).select(
        "season", "country", "representation"
    )


REPRESENTATION_BY_SEASON_SQL = f"""
SELECT season, country, representation FROM (
  SELECT season, country, representation,
         row_number() OVER (PARTITION BY season ORDER BY representation DESC, country) AS rn
  FROM (SELECT season, country, CAST(count(*) AS BIGINT) AS representation
        FROM (SELECT DISTINCT athlete_id, {_COUNTRY_SQL} AS country, season, sport, year FROM entries) t
        GROUP BY season, country) c
) r WHERE rn <= 10
"""


def representation_top(entries: DataFrame, k: int = 10) -> DataFrame:
    """The k best-represented countries over all Games."""
    counts = _representation(entries, ["country"], ["athlete_id", "country", "year", "sport"])
    return top_k(counts, "representation", k, ["country"])


REPRESENTATION_TOP_SQL = f"""
{_REPRESENTATION_SQL}
ORDER BY representation DESC, country LIMIT 10
"""


def participation_trend(entries: DataFrame) -> DataFrame:
    """Distinct athletes per season and year."""
    return (
        entries.select("season", "year", "athlete_id")
        .distinct()
        .groupBy("season", "year")
        .agg(F.count(F.lit(1)).alias("athletes"))
    )


PARTICIPATION_TREND_SQL = """
SELECT season, year, CAST(count(DISTINCT athlete_id) AS BIGINT) AS athletes
FROM entries GROUP BY season, year
"""


def peak_years(entries: DataFrame, k: int = 10) -> DataFrame:
    """The k years with most distinct athletes in each season, ties to the earlier year."""
    trend = participation_trend(entries)
    return sort_small(top_k_per_group(trend, ["season"], "athletes", k, ["year"]), "season", "year")


PEAK_YEARS_SQL = """
SELECT season, year, athletes FROM (
  SELECT season, year, athletes,
         row_number() OVER (PARTITION BY season ORDER BY athletes DESC, year) AS rn
  FROM (SELECT season, year, CAST(count(DISTINCT athlete_id) AS BIGINT) AS athletes
        FROM entries GROUP BY season, year) t
) r WHERE rn <= 10
"""


def peak_debut_years(entries: DataFrame, k: int = 10) -> DataFrame:
    """The k years in which most athletes made their first appearance, seasons pooled."""
    debuts = entries.groupBy("athlete_id").agg(F.min("year").alias("year"))
    counts = debuts.groupBy("year").agg(F.count(F.lit(1)).alias("athletes"))
    return sort_small(top_k(counts, "athletes", k, ["year"]), "year")


PEAK_DEBUT_YEARS_SQL = """
SELECT year, CAST(count(*) AS BIGINT) AS athletes
FROM (SELECT athlete_id, min(year) AS year FROM entries GROUP BY athlete_id) d
GROUP BY year ORDER BY athletes DESC, year LIMIT 10
"""


def participation_by_country_year(entries: DataFrame) -> DataFrame:
    """Distinct athletes per country, season and year."""
    return (
        entries.select(clean_country("country").alias("country"), "season", "year", "athlete_id")
        .distinct()
        .groupBy("country", "season", "year")
        .agg(F.count(F.lit(1)).alias("athletes"))
    )


PARTICIPATION_BY_COUNTRY_YEAR_SQL = f"""
SELECT {_COUNTRY_SQL} AS country, season, year, CAST(count(DISTINCT athlete_id) AS BIGINT) AS athletes
FROM entries GROUP BY 1, 2, 3
"""

# The projections whose repeats the representation and participation reports remove.
AUDIT_PROJECTIONS = [
    ["athlete_id", "country", "year", "sport"],
    ["athlete_id", "country", "season", "sport", "year"],
    ["athlete_id", "year", "season"],
]


def dedup_audit(entries: DataFrame) -> DataFrame:
    """Row counts before and after removing repeats, for each projection the reports de-duplicate."""
    df = entries.withColumn("country", clean_country("country"))
    widest = max(AUDIT_PROJECTIONS, key=len)
    counted = df.groupBy(*widest).agg(F.count(F.lit(1)).alias("n"))
    parts = []
    for cols in AUDIT_PROJECTIONS:
        per_tuple = counted if cols == widest else counted.groupBy(*cols).agg(F.sum("n").alias("n"))
        parts.append(
            per_tuple.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
            ).select(F.lit(",".join(cols)).alias("projection"), "rows", "distinct_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DEDUP_AUDIT_SQL = f"""
WITH e AS (SELECT athlete_id, {_COUNTRY_SQL} AS country, year, season, sport FROM entries)
SELECT 'athlete_id,country,year,sport' AS projection, CAST(count(*) AS BIGINT) AS rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT athlete_id, country, year, sport FROM e) t) AS distinct_rows
FROM e
UNION ALL
SELECT 'athlete_id,country,season,sport,year', CAST(count(*) AS BIGINT),
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT athlete_id, country, season, sport, year FROM e) t)
FROM e
UNION ALL
SELECT 'athlete_id,year,season', CAST(count(*) AS BIGINT),
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT athlete_id, year, season FROM e) t)
FROM e
"""


def _single_entry_counts(entries: DataFrame, tuple_cols: list[str], keys: list[str]) -> DataFrame:
    tuples = entries.withColumn("country", clean_country("country")).groupBy(*tuple_cols).agg(
        F.count(F.lit(1)).alias("n")
    )
    return tuples.where(F.col("n") == 1).groupBy(*keys).agg(F.count(F.lit(1)).alias("representation"))


def single_entry_extremes(entries: DataFrame, k: int = 1) -> DataFrame:
    """Best and worst represented country, counting only (athlete, country, year, sport) tuples seen once."""
    counts = _single_entry_counts(entries, ["athlete_id", "country", "year", "sport"], ["country"])
    return extremes(counts, "representation", k, ["country"]).select("side", "country", "representation")


def _single_sql(cols: str, keys: str) -> str:
    return f"""
  SELECT {keys}, CAST(count(*) AS BIGINT) AS representation FROM (
    SELECT {cols} FROM (SELECT athlete_id, {_COUNTRY_SQL} AS country, year, season, sport FROM entries) e
    GROUP BY {cols} HAVING count(*) = 1) t
  GROUP BY {keys}"""


SINGLE_ENTRY_EXTREMES_SQL = f"""
WITH c AS ({_single_sql("athlete_id, country, year, sport", "country")})
(SELECT 'highest' AS side, country, representation FROM c ORDER BY representation DESC, country LIMIT 1)
UNION ALL
(SELECT 'lowest' AS side, country, representation FROM c ORDER BY representation ASC, country LIMIT 1)
"""


def single_entry_by_season(entries: DataFrame, k: int = 10) -> DataFrame:
    """Top k countries per season, counting only (athlete, country, season, sport) tuples seen once."""
    counts = _single_entry_counts(entries, ["athlete_id", "country", "season", "sport"], ["season", "country"])
    return top_k_per_group(counts, ["season"], "representation", k, ["country"]).select(
        "season", "country", "representation"
    )


SINGLE_ENTRY_BY_SEASON_SQL = f"""
SELECT season, country, representation FROM (
  SELECT season, country, representation,
         row_number() OVER (PARTITION BY season ORDER BY representation DESC, country) AS rn
  FROM ({_single_sql("athlete_id, country, season, sport", "season, country")}) c
) r WHERE rn <= 10
"""


def single_entry_top(entries: DataFrame, k: int = 10) -> DataFrame:
    """Top k countries counting only (athlete, country, year) tuples seen once."""
    counts = _single_entry_counts(entries, ["athlete_id", "country", "year"], ["country"])
    return top_k(counts, "representation", k, ["country"])


SINGLE_ENTRY_TOP_SQL = f"""
{_single_sql("athlete_id, country, year", "country")}
ORDER BY representation DESC, country LIMIT 10
"""


def country_year_summary(entries: DataFrame) -> DataFrame:
    """Per country and Games: entry rows, distinct athletes, medal rows and women's share of rows.

    Counted per (country, Games, athlete) first, so distinct athletes need no separate
    distinct pass; year and season come from a per-Games label table, hash-aggregated
    (the season is the smallest of the collected set, a one-element set in practice).
    """
    df = entries.withColumn("country", clean_country("country"))
    per_athlete = df.groupBy("country", "games", "athlete_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(is_medal("medal")).cast("bigint").alias("medals"),
        F.count_if(F.coalesce(F.col("sex") == "F", F.lit(False))).cast("bigint").alias("women"),
    )
    summary = per_athlete.groupBy("country", "games").agg(
        F.sum("entries").cast("bigint").alias("entries"),
        F.count(F.lit(1)).alias("athletes"),
        F.sum("medals").cast("bigint").alias("medals"),
        F.sum("women").cast("bigint").alias("women"),
    )
    labels = entries.groupBy("games").agg(
        F.min("year").alias("year"), F.array_min(F.collect_set("season")).alias("season")
    )
    return summary.join(labels, "games").select(
        "country",
        "games",
        "year",
        "season",
        "entries",
        "athletes",
        "medals",
        percentage(F.col("women"), F.col("entries")).alias("female_pct"),
    )


COUNTRY_YEAR_SUMMARY_SQL = f"""
SELECT country_clean AS country, games, min(year) AS year, min(season) AS season,
       CAST(count(*) AS BIGINT) AS entries,
       CAST(count(DISTINCT athlete_id) AS BIGINT) AS athletes,
       CAST(count_if(coalesce({_MEDAL_ROW_SQL}, false)) AS BIGINT) AS medals,
       CAST(floor(CAST(100 AS DOUBLE) * count_if(coalesce(sex = 'F', false)) / count(*) * 100 + 0.5) AS DOUBLE) / 100 AS female_pct
FROM (SELECT *, {_COUNTRY_SQL} AS country_clean FROM entries) e
GROUP BY country_clean, games
"""
