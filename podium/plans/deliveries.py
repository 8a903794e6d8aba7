"""Delivered result rows against the entry table: what they change, and taking them in.

A delivered row and entry rows belong together when athlete id, Games and event are equal.
Entry rows are first reduced to the keys that were delivered, so the large table is read
once and only matching rows meet the deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.columns import sorted_distinct
from podium.plans.quality import derive_country
from podium.plans.revisions import ENTRY_KEY, apply_medal_revisions
from podium.schema import ENTRY_COLUMNS

# Compared with the entry table, in the order in which changes are listed; many files lack the country.
COMPARED = sorted(set(ENTRY_COLUMNS) - {*ENTRY_KEY, "country"})


def delivery_conflicts(entries: DataFrame, delivered: DataFrame) -> DataFrame:
    """Delivered rows (as parsed from result files) that disagree with every row of their entry in some column.

    ``changed`` lists the columns whose delivered value none of the entry's rows has (two nulls
    are equal), ``entry_medals`` the medals in those rows.
    """
    keys = delivered.select(*ENTRY_KEY).distinct()
    held = entries.join(keys, ENTRY_KEY, "left_semi").select(*ENTRY_KEY, F.struct(*COMPARED).alias("held")).distinct()
    row = ["file_name", "line_no", *ENTRY_KEY]
    known = [F.bool_or(F.col(c).eqNullSafe(F.col("held")[c])).alias(f"same_{c}") for c in COMPARED]
    compared = delivered.join(held, ENTRY_KEY).groupBy(*row).agg(
        *known, F.min("medal").alias("medal"), sorted_distinct(F.col("held")["medal"]).alias("entry_medals")
    )
    changed = F.array_compact(F.array(*(F.when(~F.col(f"same_{c}"), F.lit(c)) for c in COMPARED)))
    return compared.withColumn("changed", changed).where(F.size("changed") > 0).select(*row, "changed", "medal", "entry_medals")


def latest_delivered(judged: DataFrame) -> DataFrame:
    """Per entry, the one delivered row that counts: of the latest arrival, then the larger file name and line number."""
    order = F.struct("arrived_at", "file_name", "line_no")
    valid = judged.where(F.col("reason").isNull())
    return valid.groupBy(*ENTRY_KEY).agg(F.max_by(F.struct(*ENTRY_COLUMNS), order).alias("row")).select("row.*")


def with_delivered(entries: DataFrame, committees: DataFrame, delivered: DataFrame) -> DataFrame:
    """``entries`` with each delivered row (one per entry) in place of its entry's rows, or added.

    A row without a country takes the region of its committee.
    """
    named = delivered.where("country is not null").unionByName(derive_country(delivered.where("country is null"), committees))
    kept = entries.select(*ENTRY_COLUMNS).join(delivered.select(*ENTRY_KEY), ENTRY_KEY, "left_anti").select(*ENTRY_COLUMNS)
    return kept.unionByName(named)


def refresh_entries(entries: DataFrame, committees: DataFrame, judged: DataFrame, revisions: DataFrame) -> DataFrame:
    """The entry table after taking in all delivered rows and then the medal decisions.

    ``judged`` are the parsed lines of the latest deliveries. Running it again on the result changes nothing.
    """
    return apply_medal_revisions(with_delivered(entries, committees, latest_delivered(judged)), revisions)
