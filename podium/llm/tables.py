"""Reading the corpus tables and keeping intermediate results in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.sources.tables import table_path


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` found in the folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def joined_to_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, share: float = 0.001) -> DataFrame:
    """``rows`` left-joined with ``groups``, which has one row per ``key`` and the number of its members as ``size``.

    Groups with more than this share of all members, of which there are fewer than its inverse, go to
    every executor, so their members aren't shuffled into one task. Null keys belong together.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    groups = groups.withColumnRenamed(key, "group_key")
    same = F.col(key).eqNullSafe(F.col("group_key"))
    large = F.col(size) > share * total
    common = rows.join(F.broadcast(groups.where(large)), same)
    others = rows.join(F.broadcast(groups.where(large).select("group_key")), same, "left_anti").join(groups.where(~large), same, "left")
    return common.unionByName(others).drop("group_key")
