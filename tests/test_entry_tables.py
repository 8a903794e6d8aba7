"""Entry tables fed by batch runs and streams, in any order of arrival and with stops in between."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from podium import jobs
from podium.plans.deliveries import refresh_entries
from podium.schema import COMMITTEES_SCHEMA, ENTRIES_SCHEMA
from podium.sources.versioned import current_version

HEADER = "ID;Name;Sex;Age;Height;Weight;Team;NOC;Country;Games;Year;Season;City;Sport;Event;Medal"
DAYS = [dt.datetime(2017, 12, 30) + dt.timedelta(days=i) for i in range(4)]


def _line(athlete_id, medal="NA", country="NA"):
    return f"{athlete_id};N{athlete_id};F;20;NA;NA;Peru;PER;{country};2000 Summer;2000;Summer;Sydney;Running;Run;{medal}"


# All made up. "a" loses a row and gets another medal, the newest "b" has only a header, that of "c" has none at all,
# "d" has a country that is the text NaN, and "e" repeats a row of "d" and has an invalid one.
LINES = [
    ("a", 1, HEADER, DAYS[0]), ("a", 2, _line(1, "Gold"), DAYS[0]), ("a", 3, _line(2, "Gold"), DAYS[0]),
    ("a", 1, HEADER, DAYS[2]), ("a", 2, _line(1, "Silver"), DAYS[2]),
    ("b", 1, HEADER, DAYS[1]), ("b", 2, _line(3, "Gold"), DAYS[1]), ("b", 1, HEADER, DAYS[3]),
    ("c", 1, HEADER, DAYS[0]), ("c", 2, _line(4, "Bronze"), DAYS[0]), ("c", 2, _line(4, "Gold"), DAYS[3]),
    ("d", 1, HEADER, DAYS[1]), ("d", 2, _line(5, "Gold", "NaN"), DAYS[1]), ("d", 3, _line(6), DAYS[1]), ("d", 3, _line(6), DAYS[1]),
    ("e", 1, HEADER, DAYS[2]), ("e", 2, _line(5, "Bronze", "Chile"), DAYS[2]), ("e", 3, _line("x"), DAYS[2]),
]
ENTRIES = [
    (i, f"N{i}", "F", 19.0, None, None, "Peru", "PER", "Peru", "2000 Summer", 2000, "Summer", "Sydney", "Running", "Run", medal)
    for i, medal in [(1, None), (1, None), (2, "Bronze"), (3, "Bronze"), (4, None), (7, "Gold"), (7, "Gold")]
]
DECISIONS = [(1, 6, "2000 Summer", "Run", "Gold", DAYS[0], "made up"), (2, 7, "2000 Summer", "Run", None, DAYS[1], "made up"), (3, 7, "2000 Summer", "Run", "Silver", DAYS[0], "made up")]


def _write(spark, folder, name, rows, schema):
    """A table as several Parquet files, one for each of ``rows``."""
    os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
    arrow = spark.createDataFrame([], schema).toArrow().schema
    arrow = pa.schema([pa.field(f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type) for f in arrow])
    for part in rows:
        at = len(os.listdir(f"{folder}/{name}.parquet"))
        pq.write_table(pa.Table.from_pylist([dict(zip(arrow.names, r)) for r in part], schema=arrow), f"{folder}/{name}.parquet/part-{at:03}.parquet")


@pytest.fixture(params=[1, 2])
def arrivals(spark, request):
    """A folder with the tables, and the lines and decisions that are still to arrive, in random order."""
    folder = tempfile.mkdtemp(prefix="podium-arrivals-")
    rng = random.Random(request.param)
    lines, decisions = rng.sample(LINES, len(LINES)), rng.sample(DECISIONS, len(DECISIONS))
    _write(spark, folder, "entries", [ENTRIES], ENTRIES_SCHEMA)
    _write(spark, folder, "committees", [[("PER", "Peru", None)]], COMMITTEES_SCHEMA)
    return folder, [lines[:7], lines[7:]], [decisions[:1], decisions[1:]]


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_second_run_replaces_the_first(spark, sf0001):
    output = tempfile.mkdtemp(prefix="podium-output-")
    first = jobs.apply_medal_revisions(spark, sf0001, output)
    folder = current_version(spark, output)
    second = jobs.apply_medal_revisions(spark, sf0001, output)
    assert current_version(spark, output) != folder
    assert spark.read.parquet(current_version(spark, output)).count() == first.count() == second.count()
