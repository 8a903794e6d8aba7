"""Table schemas, column lists and the fixed vocabularies of the competition data."""

from __future__ import annotations

from pyspark.sql import types as T

# The entry table: one row per athlete, event and Games.
ENTRIES_SCHEMA = T.StructType(
    [
        T.StructField("athlete_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("height", T.DoubleType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("team", T.StringType()),
        T.StructField("noc", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("games", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("season", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("sport", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("medal", T.StringType()),
    ]
)
ENTRY_COLUMNS = [f.name for f in ENTRIES_SCHEMA.fields]
MEASURES = ["age", "height", "weight"]

COMMITTEES_SCHEMA = T.StructType(
    [
        T.StructField("noc", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)

RESULT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

MEDAL_REVISIONS_SCHEMA = T.StructType(
    [
        T.StructField("revision_id", T.LongType()),
        T.StructField("athlete_id", T.LongType()),
        T.StructField("games", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("medal", T.StringType()),
        T.StructField("decided_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Medal values, in podium order; any other medal value (or null) means "no medal".
MEDALS = ["Gold", "Silver", "Bronze"]
# Placeholder written into the medal column of entries without a medal.
NO_MEDAL = "Participated"
# Text markers that stand for a missing value in delivered files.
MISSING_TOKEN = "NA"
NAN_TOKEN = "NaN"
# Country given to entries whose country is missing.
DEFAULT_COUNTRY = "Singapore"
SEXES = ["M", "F"]
SEASONS = ["Summer", "Winter"]
FIRST_YEAR = 1896
LAST_YEAR = 2016
