"""Cleaning jobs: from the raw entry table to the clean table the reports read.

The jobs chain the operators of ``podium.operators.cleaning``; ``run_cleaning`` also
profiles missing values before and after and writes the clean table as a new version that
replaces earlier output for readers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from podium.operators.cleaning import (
    clean,
    fill_country_and_medal,
    fill_global_mean,
    fill_hierarchical_mean,
    null_profile,
)
from podium.schema import ENTRIES_SCHEMA, ENTRY_COLUMNS, MEASURES
from podium.plans.quality import DERIVE_COUNTRY_SQL, derive_country
from podium.sources.csv import read_clean_csv, read_raw_csv, write_clean_csv
from podium.sources.versioned import replaced, write_version

_STRING_COLUMNS = [f.name for f in ENTRIES_SCHEMA.fields if f.dataType.typeName() == "string"]


def clean_entries(entries: DataFrame) -> DataFrame:
    """Raw entries to the clean table, filling missing measures with global means."""
    return clean(entries, "global")


def clean_entries_hierarchical(entries: DataFrame) -> DataFrame:
    """Raw entries to the clean table, filling height and weight from group means first."""
    return clean(entries, "hierarchical")


@dataclass
class CleaningRun:
    """What a cleaning run produced: the profiles before and after, and where the table went."""

    before: DataFrame
    after: DataFrame
    output_path: str


def run_cleaning(spark: SparkSession, entries: DataFrame, output_path: str, strategy: str = "global") -> CleaningRun:
    """Clean ``entries`` and write the clean table as Parquet, as a new version under ``output_path``.

    A rerun adds a newer version that replaces the earlier one for readers
    (``podium.sources.versioned.current_version``); nothing is deleted. Returns the
    missing-value profiles of the raw input and of the written table, and the folder written.
    """
    cleaned = clean(entries, strategy)
    folder = write_version(spark, output_path, lambda f: cleaned.write.mode("errorifexists").parquet(f))
    written = spark.read.schema(ENTRIES_SCHEMA).parquet(folder)
    return CleaningRun(before=null_profile(entries), after=null_profile(written), output_path=folder)


def export_clean_csv(spark: SparkSession, entries: DataFrame, output_path: str) -> DataFrame:
    """Write the clean table as ';'-separated text with a header and return it as read back."""
    write_clean_csv(clean_entries(entries), output_path)
    return read_clean_csv(spark, output_path)


def build_clean_dataset(spark: SparkSession, raw_files: str | Sequence[str], committees: DataFrame, output_path: str) -> DataFrame:
    """From raw ',' files without countries to the saved clean dataset that the reports start from.

    Countries come from the committee list. The clean table is written as ';' text under ``output_path``/clean,
    replacing earlier output, and the missing-value percentages before and after beside it
    (``output_path``/profile). Returns the clean table as read back.
    """
    required = [c for c in ENTRY_COLUMNS if c != "country"]
    raw = read_raw_csv(spark, raw_files, required=required, trimmed=False)
    entries = replaced(derive_country(raw, committees), f"{output_path}/raw")  # parsed once, for the means and the rows
    write_clean_csv(clean_entries(entries), f"{output_path}/clean")
    replaced(cleaning_profile(entries), f"{output_path}/profile")
    return read_clean_csv(spark, f"{output_path}/clean")


def cleaning_profile(entries: DataFrame, strategy: str = "global") -> DataFrame:
    """Missing-value percentage of every column before and after cleaning, side by side.

    Both profiles are one-pass aggregations; the result has one row per column.
    """
    before = null_profile(entries).withColumnRenamed("null_pct", "before_pct")
    after = null_profile(clean(entries, strategy)).withColumnRenamed("null_pct", "after_pct")
    return before.join(after, "column_name").select("column_name", "before_pct", "after_pct")


def _select_sql(replacements: dict[str, str]) -> str:
    return ", ".join(f"{replacements.get(c, c)} AS {c}" for c in ENTRY_COLUMNS)


# Sentinel text to null in every string column, as SQL select items.
_SENTINEL_SELECT_SQL = _select_sql({c: f"nullif({c}, 'NA')" for c in _STRING_COLUMNS})

FILL_COUNTRY_AND_MEDAL_SQL = f"""
SELECT {_select_sql({
    "country": "CASE WHEN country IS NULL OR country = 'NaN' THEN 'Singapore' ELSE country END",
    "medal": "coalesce(medal, 'Participated')",
})}
FROM (SELECT {_SENTINEL_SELECT_SQL} FROM entries) s
"""

FILL_GLOBAL_MEAN_SQL = f"""
SELECT {_select_sql({m: f"coalesce({m}, (SELECT avg({m}) FROM entries))" for m in MEASURES})}
FROM entries
"""

CLEAN_ENTRIES_SQL = f"""
SELECT {_select_sql({m: f"coalesce({m}, (SELECT avg({m}) FROM entries))" for m in MEASURES})}
FROM ({FILL_COUNTRY_AND_MEDAL_SQL}) c
"""

BUILD_CLEAN_DATASET_SQL = f"WITH entries AS ({DERIVE_COUNTRY_SQL}) {CLEAN_ENTRIES_SQL}"


def _level_sql(source: str, keys: list[str]) -> str:
    cond = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    part = ", ".join(keys)
    fills = {
        m: f"coalesce({m}, CASE WHEN {cond} THEN round_even(avg({m}) OVER (PARTITION BY {part}), 0) END)"
        for m in ("height", "weight")
    }
    return f"SELECT {_select_sql(fills)} FROM {source}"


def _hierarchical_sql(source: str) -> str:
    levels = [["sex", "noc", "year", "sport"], ["sex", "noc", "year"], ["sex", "noc"], ["sex"]]
    sql = source
    for keys in levels:
        sql = f"({_level_sql(sql, keys)})"
    return sql


FILL_HIERARCHICAL_MEAN_SQL = f"SELECT * FROM {_hierarchical_sql('entries')} h"

CLEAN_ENTRIES_HIERARCHICAL_SQL = f"""
WITH h AS (SELECT * FROM {_hierarchical_sql(f"({FILL_COUNTRY_AND_MEDAL_SQL})")} x)
SELECT {_select_sql({
    "age": "coalesce(age, (SELECT avg(age) FROM entries))",
    "height": "coalesce(height, (SELECT avg(height) FROM h))",
    "weight": "coalesce(weight, (SELECT avg(weight) FROM h))",
})}
FROM h
"""

_AFTER_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(100 AS DOUBLE) * count_if({c} IS NULL) / count(*) AS null_pct FROM c"
    for c in ENTRY_COLUMNS
)

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(100 AS DOUBLE) * count_if(coalesce({c} IS NULL, false)) / count(*) AS null_pct FROM entries"
    for c in ENTRY_COLUMNS
)

CLEANING_PROFILE_SQL = f"""
WITH c AS ({CLEAN_ENTRIES_SQL}),
b AS ({NULL_PROFILE_SQL}),
a AS ({_AFTER_PROFILE_SQL})
SELECT b.column_name, b.null_pct AS before_pct, a.null_pct AS after_pct
FROM b JOIN a ON a.column_name = b.column_name
"""

__all__ = [
    "BUILD_CLEAN_DATASET_SQL",
    "build_clean_dataset",
    "CLEANING_PROFILE_SQL",
    "cleaning_profile",
    "CLEAN_ENTRIES_HIERARCHICAL_SQL",
    "CLEAN_ENTRIES_SQL",
    "CleaningRun",
    "FILL_COUNTRY_AND_MEDAL_SQL",
    "FILL_GLOBAL_MEAN_SQL",
    "FILL_HIERARCHICAL_MEAN_SQL",
    "NULL_PROFILE_SQL",
    "clean_entries",
    "clean_entries_hierarchical",
    "export_clean_csv",
    "fill_country_and_medal",
    "fill_global_mean",
    "fill_hierarchical_mean",
    "null_profile",
    "run_cleaning",
]
