"""Physique reports: mean height and weight by country, committee and decade, and tall or heavy medalists.

Table-wide means enter the plans as uncorrelated scalar subqueries (``DataFrame.scalar``):
Spark runs the one-row aggregate once and uses its value as a literal, so no join, window
or driver round trip touches the fact table for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.columns import clean_country, holds_medal, percentage, round_half_up
from podium.operators.ranking import sort_small, top_k
from podium.schema import FIRST_YEAR, LAST_YEAR


def column_mean(df: DataFrame, col: str) -> Column:
    """The mean of ``col`` over its non-null values, as a scalar subquery column."""
    return df.select(F.avg(col)).scalar()


def with_global_mean_fill(entries: DataFrame, cols: tuple[str, ...] = ("height", "weight")) -> DataFrame:
    """Entries with null values of ``cols`` replaced by the column's mean over its non-null values."""
    return entries.withColumns({c: F.coalesce(F.col(c), column_mean(entries, c)) for c in cols})


def _mean_by(entries: DataFrame, key: str) -> DataFrame:
    filled = with_global_mean_fill(entries)
    return filled.groupBy(key).agg(F.avg("weight").alias("weight"), F.avg("height").alias("height"))


def physique_extremes(entries: DataFrame, k: int = 10, by: str = "country") -> DataFrame:
    """Highest and lowest k countries by mean weight and by mean height of their rows.

    Ranked on the unrounded mean, ties to the smaller key; ``mean_value`` is rounded.
    """
    df = entries.withColumn("country", clean_country("country")) if by == "country" else entries
    means = _mean_by(df, by)
    parts = []
    for measure in ("weight", "height"):
        for side, desc in (("highest", True), ("lowest", False)):
            chosen = top_k(means, measure, k, [by], descending=desc)
            parts.append(
                chosen.select(
                    F.lit(measure).alias("measure"),
                    F.lit(side).alias("side"),
                    F.col(by),
                    round_half_up(F.col(measure)).alias("mean_value"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_FILLED_SQL = """
SELECT * REPLACE (coalesce(height, (SELECT avg(height) FROM entries)) AS height,
                  coalesce(weight, (SELECT avg(weight) FROM entries)) AS weight)
FROM entries"""

_COUNTRY_CLEAN_SQL = "CASE WHEN country IS NULL OR country IN ('NA', 'NaN') THEN 'Singapore' ELSE country END"


def _round_sql(x: str) -> str:
    return f"CAST(floor({x} * 100 + 0.5) AS DOUBLE) / 100"


PHYSIQUE_EXTREMES_SQL = f"""
WITH m AS (
  SELECT {_COUNTRY_CLEAN_SQL} AS country, avg(weight) AS weight, avg(height) AS height
  FROM ({_FILLED_SQL}) f GROUP BY 1
)
(SELECT 'weight' AS measure, 'highest' AS side, country, {_round_sql("weight")} AS mean_value FROM m ORDER BY weight DESC, country LIMIT 10)
UNION ALL
(SELECT 'weight', 'lowest', country, {_round_sql("weight")} FROM m ORDER BY weight ASC, country LIMIT 10)
UNION ALL
(SELECT 'height', 'highest', country, {_round_sql("height")} FROM m ORDER BY height DESC, country LIMIT 10)
UNION ALL
(SELECT 'height', 'lowest', country, {_round_sql("height")} FROM m ORDER BY height ASC, country LIMIT 10)
"""


def physique_top_by_noc(entries: DataFrame, k: int = 10) -> DataFrame:
    """The k committee codes with highest mean weight and the k with highest mean height."""
    means = _mean_by(entries, "noc")
    parts = [
        top_k(means, m, k, ["noc"]).select(F.lit(m).alias("measure"), "noc", round_half_up(F.col(m)).alias("mean_value"))
        for m in ("weight", "height")
    ]
    return parts[0].unionByName(parts[1])


PHYSIQUE_TOP_BY_NOC_SQL = f"""
WITH m AS (SELECT noc, avg(weight) AS weight, avg(height) AS height FROM ({_FILLED_SQL}) f GROUP BY 1)
(SELECT 'weight' AS measure, noc, {_round_sql("weight")} AS mean_value FROM m ORDER BY weight DESC, noc LIMIT 10)
UNION ALL
(SELECT 'height', noc, {_round_sql("height")} FROM m ORDER BY height DESC, noc LIMIT 10)
"""


def decade_bins(year: Column, start: int = FIRST_YEAR, end: int = LAST_YEAR, width: int = 10) -> Column:
    """Index of the equal-width bin of ``year``: [start, start+width) ... with ``end`` in the last bin."""
    n_bins = (end - start) // width
    return F.least(F.floor((year - F.lit(start)) / F.lit(width)).cast("int"), F.lit(n_bins - 1))


def _first_row_per_athlete(filled: DataFrame) -> DataFrame:
    key = F.struct("year", "height", "weight", "name")
    picked = filled.groupBy("athlete_id").agg(
        F.min_by(F.struct("year", "height", "weight", "name"), key).alias("r")
    )
    return picked.select("athlete_id", "r.*")


def _binned(rows: DataFrame, start: int, end: int, width: int) -> DataFrame:
    in_range = rows.where(F.col("year").between(start, end))
    b = decade_bins(F.col("year"), start, end, width)
    return in_range.withColumn("bin_start", (F.lit(start) + b * F.lit(width)).cast("int"))


def physique_by_decade(entries: DataFrame, start: int = FIRST_YEAR, end: int = LAST_YEAR, width: int = 10) -> DataFrame:
    """Mean height and weight of athletes by the ten-year bin of their first appearance."""
    firsts = _first_row_per_athlete(with_global_mean_fill(entries))
    binned = _binned(firsts, start, end, width)
    means = binned.groupBy("bin_start").agg(F.avg("height").alias("h"), F.avg("weight").alias("w"))
    out = means.select(
        "bin_start",
        (F.col("bin_start") + F.lit(width)).cast("int").alias("bin_end"),
        round_half_up(F.col("h")).alias("mean_height"),
        round_half_up(F.col("w")).alias("mean_weight"),
    )
    return sort_small(out, "bin_start")


_FIRSTS_SQL = f"""
SELECT * FROM (
  SELECT athlete_id, name, year, height, weight,
         row_number() OVER (PARTITION BY athlete_id ORDER BY year, height, weight, name) AS rn
  FROM ({_FILLED_SQL}) f) t
WHERE rn = 1"""

PHYSIQUE_BY_DECADE_SQL = f"""
SELECT CAST(1896 + 10 * least(CAST(floor((year - 1896) / 10) AS INTEGER), 11) AS INTEGER) AS bin_start,
       CAST(1906 + 10 * least(CAST(floor((year - 1896) / 10) AS INTEGER), 11) AS INTEGER) AS bin_end,
       {_round_sql("avg(height)")} AS mean_height,
       {_round_sql("avg(weight)")} AS mean_weight
FROM ({_FIRSTS_SQL}) a
WHERE year BETWEEN 1896 AND 2016
GROUP BY 1, 2
"""


def physique_by_decade_truncated(
    entries: DataFrame, start: int = FIRST_YEAR, end: int = LAST_YEAR, width: int = 10
) -> DataFrame:
    """As ``physique_by_decade``, with one row per athlete id and then per name, and means truncated."""
    firsts = _first_row_per_athlete(with_global_mean_fill(entries))
    per_name = firsts.groupBy("name").agg(
        F.min_by(F.struct("year", "height", "weight"), F.struct("year", "athlete_id")).alias("r")
    )
    binned = _binned(per_name.select("name", "r.*"), start, end, width)
    means = binned.groupBy("bin_start").agg(F.avg("height").alias("h"), F.avg("weight").alias("w"))
    out = means.select(
        "bin_start",
        (F.col("bin_start") + F.lit(width)).cast("int").alias("bin_end"),
        F.col("h").cast("long").cast("double").alias("mean_height"),
        F.col("w").cast("long").cast("double").alias("mean_weight"),
    )
    return sort_small(out, "bin_start")


PHYSIQUE_BY_DECADE_TRUNCATED_SQL = f"""
WITH n AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY year, athlete_id) AS rn2 FROM ({_FIRSTS_SQL}) a) t
  WHERE rn2 = 1
)
SELECT CAST(1896 + 10 * least(CAST(floor((year - 1896) / 10) AS INTEGER), 11) AS INTEGER) AS bin_start,
       CAST(1906 + 10 * least(CAST(floor((year - 1896) / 10) AS INTEGER), 11) AS INTEGER) AS bin_end,
       CAST(trunc(avg(height)) AS DOUBLE) AS mean_height,
       CAST(trunc(avg(weight)) AS DOUBLE) AS mean_weight
FROM n WHERE year BETWEEN 1896 AND 2016
GROUP BY 1, 2
"""


def _medal_rows_of(entries: DataFrame, sport: str) -> DataFrame:
    return entries.where((F.col("sport") == sport) & holds_medal("medal"))


def _above(value: Column, mean: Column) -> Column:
    """True for a value above a mean.

    A value filled in with the mean is not above it, although the mean of the filled column can
    differ from it in the last digits.
    """
    return value > mean * (1 + 1e-9)


def above_table_mean(entries: DataFrame, sport: str, measure: str) -> DataFrame:
    """Medalist names of ``sport`` whose chosen row's ``measure`` is above the table-wide mean.

    Each name's row is its earliest one, then smallest athlete id, then smallest measure with
    nulls last.
    """
    threshold = column_mean(entries, measure)
    rows = _medal_rows_of(entries, sport)
    key = F.struct("year", "athlete_id", F.col(measure).isNull(), measure)
    picked = rows.groupBy("name").agg(F.min_by(F.col(measure), key).alias("value"))
    return picked.where(_above(F.col("value"), threshold)).select("name")


def above_table_mean_share(entries: DataFrame, sport: str, measure: str) -> DataFrame:
    """How many medalist names of ``sport`` are above the table mean of ``measure``, and their share."""
    threshold = column_mean(entries, measure)
    rows = _medal_rows_of(entries, sport)
    key = F.struct("year", "athlete_id", F.col(measure).isNull(), measure)
    picked = rows.groupBy("name").agg(F.min_by(F.col(measure), key).alias("value"))
    counts = picked.agg(
        F.count(F.lit(1)).alias("medalists"),
        F.count_if(F.coalesce(_above(F.col("value"), threshold), F.lit(False))).cast("bigint").alias("above_mean"),
    )
    return counts.select("medalists", "above_mean", percentage(F.col("above_mean"), F.col("medalists")).alias("pct"))


def above_cohort_mean(entries: DataFrame, sport: str, measure: str) -> DataFrame:
    """Medalist names of ``sport`` with a medal row above the mean of that sport's medal rows."""
    rows = _medal_rows_of(entries, sport)
    threshold = column_mean(rows, measure)
    return rows.where(_above(F.col(measure), threshold)).select("name").distinct()


def tall_swimmers(entries: DataFrame) -> DataFrame:
    """Swimming medalists, one per name, taller than the mean height of the whole table."""
    return above_table_mean(entries, "Swimming", "height")


def tall_swimmers_share(entries: DataFrame) -> DataFrame:
    """How many swimming medalist names are above the table's mean height, and their percentage."""
    return above_table_mean_share(entries, "Swimming", "height")


def tall_swimmers_vs_cohort(entries: DataFrame) -> DataFrame:
    """Swimming medalist names taller than the mean height of the swimming medal rows."""
    return above_cohort_mean(entries, "Swimming", "height")


def heavy_lifters(entries: DataFrame) -> DataFrame:
    """Weightlifting medalists, one per name, heavier than the mean weight of the whole table."""
    return above_table_mean(entries, "Weightlifting", "weight")


def heavy_lifters_share(entries: DataFrame) -> DataFrame:
    """How many weightlifting medalist names are above the table's mean weight, and their percentage."""
    return above_table_mean_share(entries, "Weightlifting", "weight")


def heavy_lifters_vs_cohort(entries: DataFrame) -> DataFrame:
    """Weightlifting medalist names heavier than the mean weight of the weightlifting medal rows."""
    return above_cohort_mean(entries, "Weightlifting", "weight")


def _picked_sql(sport: str, measure: str) -> str:
    return f"""
  SELECT name, arg_min_null({measure}, (year, athlete_id, {measure} IS NULL, {measure})) AS value
  FROM entries WHERE sport = '{sport}' AND medal IN ('Gold', 'Silver', 'Bronze')
  GROUP BY name"""


TALL_SWIMMERS_SQL = f"""
SELECT name FROM ({_picked_sql("Swimming", "height")}) p
WHERE value > (SELECT avg(height) FROM entries)
"""

HEAVY_LIFTERS_SQL = f"""
SELECT name FROM ({_picked_sql("Weightlifting", "weight")}) p
WHERE value > (SELECT avg(weight) FROM entries)
"""


def _share_sql(sport: str, measure: str) -> str:
    return f"""
SELECT medalists, above_mean,
       CASE WHEN medalists = 0 THEN NULL
            ELSE CAST(floor(CAST(100 AS DOUBLE) * above_mean / medalists * 100 + 0.5) AS DOUBLE) / 100 END AS pct
FROM (SELECT CAST(count(*) AS BIGINT) AS medalists,
             CAST(count_if(coalesce(value > (SELECT avg({measure}) FROM entries), false)) AS BIGINT) AS above_mean
      FROM ({_picked_sql(sport, measure)}) p) c
"""


TALL_SWIMMERS_SHARE_SQL = _share_sql("Swimming", "height")
HEAVY_LIFTERS_SHARE_SQL = _share_sql("Weightlifting", "weight")


def _cohort_sql(sport: str, measure: str) -> str:
    cohort = f"entries WHERE sport = '{sport}' AND medal IN ('Gold', 'Silver', 'Bronze')"
    return f"""
SELECT DISTINCT name FROM {cohort}
  AND {measure} > (SELECT avg({measure}) FROM {cohort})
"""


TALL_SWIMMERS_VS_COHORT_SQL = _cohort_sql("Swimming", "height")
HEAVY_LIFTERS_VS_COHORT_SQL = _cohort_sql("Weightlifting", "weight")
