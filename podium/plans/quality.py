"""Data-quality reports on the entry table: repeats, namesake-free identity checks and lookups.

Row-level repeats are found with one aggregation over all 16 columns (grouping treats
nulls as equal). Few rows repeat, so counting before the shuffle would hold nearly every row
that a task reads in its memory. The rows are shuffled first, and each task counts a small part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.schema import ENTRY_COLUMNS


def _row_counts(entries: DataFrame, name: str) -> DataFrame:
    """The different entry rows, with the number of times each occurs as ``name``."""
    return entries.repartition(*ENTRY_COLUMNS).groupBy(*ENTRY_COLUMNS).agg(F.count(F.lit(1)).alias(name))


def repeated_rows(entries: DataFrame) -> DataFrame:
    """Entry rows that occur more than once, with ``copies``, the number of times each occurs."""
    counts = _row_counts(entries, "copies")
    return counts.where(F.col("copies") >= 2)


REPEATED_ROWS_SQL = """
SELECT *, CAST(count(*) AS BIGINT) AS copies FROM entries GROUP BY ALL HAVING count(*) >= 2
"""


def drop_repeated(entries: DataFrame) -> DataFrame:
    """Rows that occur exactly once; a row occurring two or more times is dropped with all its copies."""
    counts = _row_counts(entries, "__copies")
    return counts.where(F.col("__copies") == 1).select(*ENTRY_COLUMNS)


DROP_REPEATED_SQL = """
SELECT * FROM entries GROUP BY ALL HAVING count(*) = 1
"""


def unknown_committees(entries: DataFrame, committees: DataFrame) -> DataFrame:
    """Committee codes used by entries but missing from the committee list, with row and athlete counts.

    The anti join runs against the small committee list, which the planner broadcasts; the
    counts then aggregate only the rows that failed the lookup.
    """
    missing = entries.select("noc", "athlete_id").join(committees.select("noc"), "noc", "left_anti")
    return missing.groupBy("noc").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("athlete_id").alias("athletes")
    )


UNKNOWN_COMMITTEES_SQL = """
SELECT noc, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT athlete_id) AS BIGINT) AS athletes
FROM entries e WHERE NOT EXISTS (SELECT 1 FROM committees c WHERE c.noc = e.noc)
GROUP BY noc
"""


def derive_country(entries: DataFrame, committees: DataFrame) -> DataFrame:
    """Each entry's country set to the region of its committee code; null when the code is unknown."""
    regions = committees.select(F.col("noc").alias("__noc"), F.col("region").alias("__region"))
    joined = entries.join(regions, entries["noc"] == regions["__noc"], "left")
    return joined.withColumn("country", F.col("__region")).select(*ENTRY_COLUMNS)


DERIVE_COUNTRY_SQL = """
SELECT e.* REPLACE (c.region AS country) FROM entries e LEFT JOIN committees c ON e.noc = c.noc
"""
