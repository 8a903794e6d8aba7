"""How the leaderboards would move if another entry table took the place of the present one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.plans.athletes import longest_careers
from podium.plans.medals import medal_extremes, top_gold, top_medalists

#: Each board's report, the column that names who is on it, and the number that ranks them.
BOARDS = {
    "top_medalists": (top_medalists, "name", "total"),
    "top_gold": (top_gold, "name", "gold"),
    "longest_careers": (longest_careers, "name", "total_years"),
    "medal_extremes": (lambda entries: medal_extremes(entries).where("side = 'highest'"), "country", "medals"),
}


def _boards(entries: DataFrame) -> DataFrame:
    """All boards over ``entries``, with positions from 1: a few dozen rows."""
    tables = [
        report(entries).select(F.lit(board).alias("board"), F.col(name).alias("name"), F.col(total).cast("bigint").alias("total"))
        for board, (report, name, total) in BOARDS.items()
    ]
    order = Window.partitionBy("board").orderBy(F.col("total").desc(), "name")
    return reduce(DataFrame.unionByName, tables).withColumn("position", F.row_number().over(order))


def leaderboard_moves(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per board and name on it in either entry table, its position and number in both; null where it isn't on the board."""
    both = _boards(before).withColumn("side", F.lit("before")).unionByName(_boards(after).withColumn("side", F.lit("after")))
    at = lambda column, side: F.max(F.when(F.col("side") == side, F.col(column))).alias(f"{column}_{side}")
    return both.groupBy("board", "name").agg(*(at(column, side) for side in ("before", "after") for column in ("position", "total")))
