"""Cleaning operators: missing-value profile, sentinel text, constant fills and mean imputation.

Each operator takes a DataFrame and returns one, so they chain with ``DataFrame.transform``.
They keep every input row (repeated rows included) and never reorder or drop columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.schema import DEFAULT_COUNTRY, MEASURES, MISSING_TOKEN, NAN_TOKEN, NO_MEDAL
from podium.sources.versioned import replaced
from podium.workspace import work_dir

# Groups used by hierarchical imputation, from the finest to the coarsest.
IMPUTATION_LEVELS: list[tuple[str, ...]] = [
    ("sex", "noc", "year", "sport"),
    ("sex", "noc", "year"),
    ("sex", "noc"),
    ("sex",),
]


def null_profile(df: DataFrame) -> DataFrame:
    """Percentage of null values in each column: ``column_name, null_pct`` (unrounded).

    One aggregation pass counts the nulls of every column at once; the one-row result is
    then turned into one row per column.
    """
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"__n{i}") for i, c in enumerate(cols)],
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("nulls")) for i, c in enumerate(cols)])
    per_col = counts.select("__rows", F.inline(pairs))
    return per_col.select(
        "column_name",
        F.try_divide(F.col("nulls").cast("double") * F.lit(100.0), F.col("__rows").cast("double")).alias("null_pct"),
    )


def sentinel_to_null(df: DataFrame, token: str = MISSING_TOKEN) -> DataFrame:
    """Every string value exactly equal to ``token`` becomes null."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.col(c) == token, F.lit(None).cast("string")).otherwise(F.col(c)) for c in strings})


def fill_country_and_medal(
    df: DataFrame, country: str = DEFAULT_COUNTRY, medal: str = NO_MEDAL, token: str = MISSING_TOKEN
) -> DataFrame:
    """Sentinel text to null, then a missing country (or the text 'NaN') and a missing medal get constants."""
    df = sentinel_to_null(df, token)
    return df.withColumns(
        {
            "country": F.when(F.col("country").isNull() | (F.col("country") == NAN_TOKEN), F.lit(country)).otherwise(
                F.col("country")
            ),
            "medal": F.coalesce(F.col("medal"), F.lit(medal)),
        }
    )


def fill_global_mean(df: DataFrame, cols: Sequence[str] = tuple(MEASURES)) -> DataFrame:
    """Null values of ``cols`` become the column's unrounded mean over its non-null values.

    The mean is a scalar subquery: computed once by a one-row aggregate, then used as a
    literal, so the fill itself is a narrow projection.
    """
    return df.withColumns({c: F.coalesce(F.col(c), df.select(F.avg(c)).scalar()) for c in cols})


def group_sums(df: DataFrame, cols: Sequence[str]) -> list[Column]:
    """Sum, observed and missing values of each column, from rows or from the sums of smaller groups."""
    if f"{cols[0]}__s" in df.columns:
        return [F.sum(f"{c}{part}").alias(f"{c}{part}") for c in cols for part in ("__s", "__n", "__m")]
    return [
        x
        for c in cols
        for x in (
            F.coalesce(F.sum(F.col(c).cast("double")), F.lit(0.0)).alias(f"{c}__s"),
            F.count(c).alias(f"{c}__n"),
            F.count_if(F.col(c).isNull()).cast("bigint").alias(f"{c}__m"),
        )
    ]


def mean_of_sums(c: str) -> Column:
    """The mean of a column from its ``group_sums``; null without observed values."""
    return F.try_divide(F.col(f"{c}__s"), F.col(f"{c}__n").cast("double"))


def _rolled_up(summary: DataFrame, cols: Sequence[str], levels: Sequence[tuple[str, ...]]) -> tuple[list[DataFrame], DataFrame]:
    """The fill values of each level, and the sums that remain after the last.

    Each level adds up the groups of the one before, which count the values they filled as observed.
    """
    fills = []
    for level in levels:
        groups = summary.groupBy(*level).agg(*group_sums(summary, cols))
        for c in cols:
            fill = F.when((F.col(f"{c}__m") > 0) & (F.col(f"{c}__n") > 0), F.bround(mean_of_sums(c), 0))
            for key in level:
                fill = F.when(F.col(key).isNotNull(), fill)
            groups = groups.withColumn(f"{c}__fill", fill)
        fills.append(groups.select(*level, *(f"{c}__fill" for c in cols)))
        filled = {c: F.when(F.col(f"{c}__fill").isNotNull(), F.col(f"{c}__m")).otherwise(0) for c in cols}
        sums = [
            x
            for c in cols
            for x in (
                (F.col(f"{c}__s") + filled[c] * F.coalesce(f"{c}__fill", F.lit(0.0))).alias(f"{c}__s"),
                (F.col(f"{c}__n") + filled[c]).alias(f"{c}__n"),
                (F.col(f"{c}__m") - filled[c]).alias(f"{c}__m"),
            )
        ]
        summary = groups.select(*level, *sums)
    return fills, summary


def with_group_fills(
    df: DataFrame, summary: DataFrame, cols: Sequence[str], levels: Sequence[tuple[str, ...]]
) -> tuple[DataFrame, DataFrame]:
    """``df`` with the fill value of each column as ``<column>__fill``, and the sums that remain after the last level.

    ``summary`` holds the ``group_sums`` of each finest group; the first level with a value fills.
    """
    keys = list(levels[0])
    fills, rest = _rolled_up(summary, cols, levels)
    found = summary.select(*keys)
    for number, (level, values) in enumerate(zip(levels, fills)):
        found = found.join(values.withColumnsRenamed({f"{c}__fill": f"{c}__{number}" for c in cols}), list(level), "left")
    value = lambda c: F.coalesce(*(F.col(f"{c}__{number}") for number in range(len(levels))))
    found = found.select(*(F.col(k).alias(f"__k_{k}") for k in keys), *(value(c).alias(f"{c}__fill") for c in cols))
    return df.join(found, [df[k].eqNullSafe(found[f"__k_{k}"]) for k in keys], "left"), rest


def fill_hierarchical_mean(
    df: DataFrame,
    cols: Sequence[str] = ("height", "weight"),
    levels: Sequence[tuple[str, ...]] = IMPUTATION_LEVELS,
    global_fallback: bool = False,
    mean_only: Sequence[str] = (),
) -> DataFrame:
    """Fill nulls of ``cols`` with rounded (half to even) group means over ever coarser groups.

    Each level sees the values that the levels before it filled. A row whose key is null at a level is
    skipped at that level. With ``global_fallback`` values still null after the last level take the
    column's mean over the values as they then stand; without it they stay null. Columns in
    ``mean_only`` are filled with their mean at once. Observed values never change.

    ``df`` is read twice: for one row of sums per finest group, which is saved and gives the fill
    values of all levels and the means, and to fill its rows. ``levels`` must be nested groups.
    """
    keys = list(levels[0])
    every = [*cols, *mean_only]
    summary = replaced(df.groupBy(*keys).agg(*group_sums(df, every)), work_dir(df.sparkSession, "group-sums"))
    joined, rest = with_group_fills(df, summary, cols, levels)
    overall = lambda sums, c: sums.agg(*group_sums(sums, [c])).select(mean_of_sums(c)).scalar()
    out = {c: F.coalesce(F.col(c), F.col(f"{c}__fill"), *([overall(rest, c)] if global_fallback else [])) for c in cols}
    out |= {c: F.coalesce(F.col(c), overall(summary, c)) for c in mean_only}
    return joined.withColumns(out).select(*df.columns)


def clean(df: DataFrame, strategy: str = "global") -> DataFrame:
    """Raw entries to the clean table every report reads.

    ``global``: sentinel text to null, country and medal filled, age, height and weight
    filled with their unrounded means. ``hierarchical``: height and weight are first filled
    from rounded group means over ever coarser groups, then any rest from the mean of the
    values as they then stand; age uses the mean of observed ages.
    """
    df = fill_country_and_medal(df)
    if strategy == "global":
        return fill_global_mean(df, MEASURES)
    if strategy == "hierarchical":
        return fill_hierarchical_mean(df, ("height", "weight"), global_fallback=True, mean_only=["age"])
    raise ValueError(f"unknown cleaning strategy: {strategy!r}")
