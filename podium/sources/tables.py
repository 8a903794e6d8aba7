"""Readers for the four Parquet tables, with declared schemas.

Parquet binds columns by name, so the declared schema both fixes the types and lets the
scan read only the columns a report uses (the ReadSchema in ``explain`` shows them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.schema import (
    COMMITTEES_SCHEMA,
    ENTRIES_SCHEMA,
    MEDAL_REVISIONS_SCHEMA,
    RESULT_LINES_SCHEMA,
)


def _table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_entries(spark: SparkSession, base: str) -> DataFrame:
    """The entry table found at ``base``/entries.parquet."""
    return spark.read.schema(ENTRIES_SCHEMA).parquet(_table_path(base, "entries"))


def read_committees(spark: SparkSession, base: str) -> DataFrame:
    """The committee lookup list found at ``base``/committees.parquet."""
    return spark.read.schema(COMMITTEES_SCHEMA).parquet(_table_path(base, "committees"))


def read_result_lines(spark: SparkSession, base: str) -> DataFrame:
    """Raw lines of delivered result files, found at ``base``/result_lines.parquet."""
    return spark.read.schema(RESULT_LINES_SCHEMA).parquet(_table_path(base, "result_lines"))


def read_medal_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Later medal decisions, found at ``base``/medal_revisions.parquet."""
    return spark.read.schema(MEDAL_REVISIONS_SCHEMA).parquet(_table_path(base, "medal_revisions"))


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` under ``base``."""
    return _table_path(base, name)
