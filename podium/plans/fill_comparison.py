"""How close the two ways of filling missing height and weight come to values that are known."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.cleaning import (
    IMPUTATION_LEVELS,
    fill_country_and_medal,
    group_sums,
    mean_of_sums,
    with_group_fills,
)
from podium.workspace import saved


def compare_fill_methods(entries: DataFrame, cols: Sequence[str] = ("height", "weight"), parts: int = 5) -> DataFrame:
    """Errors of table-wide means ('global') and of group means ('hierarchical') on hidden values.

    Athletes fall into ``parts`` parts by id. The values of one part at a time are hidden and filled from
    the others, so each known value is tested once, and never against other rows of the same athlete.
    One row per column and method: values tested, mean absolute error and root mean square error.

    The entries are read twice whatever the number of parts: once for a small table of sums per part and
    group, from which the fills of every part follow, and once to compare them with the known values.
    """
    levels = [("part", *level) for level in IMPUTATION_LEVELS]
    entries = fill_country_and_medal(entries).withColumn("part", F.pmod("athlete_id", F.lit(parts)))
    entries = entries.select(*levels[0], *cols)
    sums = saved(entries.groupBy(*levels[0]).agg(*group_sums(entries, cols)), "group-sums")

    sums = sums.withColumn("tested", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    hidden = F.col("part") == F.col("tested")
    shown = {f"{c}__{x}": F.when(hidden, 0).otherwise(F.col(f"{c}__{x}")) for c in cols for x in ("s", "n")}
    missing = {f"{c}__m": F.col(f"{c}__m") + F.when(hidden, F.col(f"{c}__n")).otherwise(0) for c in cols}
    sums = sums.withColumns(shown | missing).drop("part").withColumnRenamed("tested", "part")
    sums = sums.groupBy(*levels[0]).agg(*group_sums(sums, cols))

    filled, rest = with_group_fills(entries, sums, cols, levels)
    for name, left in (("global", sums), ("rest", rest)):
        means = left.groupBy("part").agg(*group_sums(left, cols))
        means = means.select("part", *(mean_of_sums(c).alias(f"{c}__{name}") for c in cols))
        filled = filled.join(F.broadcast(means), "part")  # a row per part

    results = []
    for c in cols:
        fills = {"global": F.col(f"{c}__global"), "hierarchical": F.coalesce(f"{c}__fill", f"{c}__rest")}
        for method, fill in fills.items():
            error = fill - F.col(c)
            results.append(
                F.struct(
                    F.lit(c).alias("measure"),
                    F.lit(method).alias("method"),
                    F.count(error).alias("tested"),
                    F.avg(F.abs(error)).alias("mean_abs_error"),
                    F.sqrt(F.avg(error * error)).alias("rmse"),
                )
            )
    return filled.agg(F.array(*results).alias("results")).select(F.inline("results"))
