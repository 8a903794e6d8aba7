"""Deterministic top-k operators.

Every ranking orders by the measure and then by the grouping keys ascending, so ties are
broken the same way on every run and every partitioning.

``top_k`` is ``orderBy().limit()``, which Spark plans as TakeOrderedAndProject: each
partition keeps its own k best rows and only k rows per partition reach the final merge.
``top_k_per_group`` uses ``row_number`` over a window; Spark plans it with a partial
WindowGroupLimit before the shuffle, so a huge group still ships only k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(measure: str | Column, descending: bool, tie_keys: Sequence[str]) -> list[Column]:
    m = F.col(measure) if isinstance(measure, str) else measure
    first = m.desc_nulls_last() if descending else m.asc_nulls_last()
    return [first] + [F.col(k).asc_nulls_last() for k in tie_keys]


def top_k(df: DataFrame, measure: str | Column, k: int, tie_keys: Sequence[str], descending: bool = True) -> DataFrame:
    """The k rows with the largest (or smallest) ``measure``; ties go to the smaller keys."""
    return df.orderBy(*_order(measure, descending, tie_keys)).limit(k)


def extremes(
    df: DataFrame,
    measure: str,
    k: int,
    tie_keys: Sequence[str],
    side_col: str = "side",
    labels: tuple[str, str] = ("highest", "lowest"),
) -> DataFrame:
    """The k highest and the k lowest rows, stacked with a ``side`` label in front."""
    high = top_k(df, measure, k, tie_keys, descending=True).select(F.lit(labels[0]).alias(side_col), *df.columns)
    low = top_k(df, measure, k, tie_keys, descending=False).select(F.lit(labels[1]).alias(side_col), *df.columns)
    return high.unionByName(low)


def top_k_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    measure: str | Column,
    k: int,
    tie_keys: Sequence[str],
    descending: bool = True,
) -> DataFrame:
    """At most k rows per group, ranked by ``measure`` with ties to the smaller ``tie_keys``."""
    w = Window.partitionBy(*group_keys).orderBy(*_order(measure, descending, tie_keys))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def sort_small(df: DataFrame, *order: str | Column) -> DataFrame:
    """Sort a result that is small by construction (k rows, or one row per year) in one task.

    A global ``orderBy`` would first run a sampling job to range-partition the rows; for a
    result bounded by k or by the number of years a single sorted partition is cheaper.
    """
    return df.coalesce(1).sortWithinPartitions(*order)


def numbered(df: DataFrame, *order: str | Column, position: str = "position") -> DataFrame:
    """A small ranked result (such as a top-k) with its leaderboard position from 1 in front.

    Meant for results bounded by k: the numbering window has no partition key, so all rows
    meet in one task.
    """
    w = Window.orderBy(*order)
    return df.select(F.row_number().over(w).alias(position), *df.columns)
