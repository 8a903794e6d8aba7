"""Delimited files: the clean ';' table round trip, raw files bound by header, delivered result lines."""

from __future__ import annotations

import csv
import datetime as dt
import re
import tempfile

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from brute_result_files import judge
from compare import assert_same_rows
from podium.plans.cleaning import build_clean_dataset, clean_entries, export_clean_csv
from podium.schema import COMMITTEES_SCHEMA, RESULT_LINES_SCHEMA
from podium.sources.tables import read_entries
from podium.sources.versioned import current_version
from podium.workspace import work_dir


HEADINGS = "ID;Name;Sex;Age;Height;Weight;Team;NOC;Country;Games;Year;Season;City;Sport;Event;Medal".split(";")


def _write_made_up_file(path, headings, values, sep=";"):
    with open(path, "w", encoding="utf-8", newline="") as f:
        out = csv.writer(f, delimiter=sep, lineterminator="\n")
        out.writerow(headings)
        out.writerows([v.get(h, "x") for h in headings] for v in values)


def _made_up_person(number):
    text = ["F", "20.5", "170", "60", "T;1", "AAA", "Åland", "2000 Summer", "2000", "Summer", "X", "Swim", 'Swim "100m"', "Gold"]
    return dict(zip(HEADINGS, [str(number), f"Ann\nLee {number}", *text]))


def test_clean_dataset_from_raw_files(spark):
    folder, output = tempfile.mkdtemp(prefix="podium-raw-"), tempfile.mkdtemp(prefix="podium-clean-")
    headings = [h for h in HEADINGS if h != "Country"]
    missing = {"Height": "", "Weight": "NA", "Medal": "NA", "NOC": "ZZZ", "Name": " Bo "}
    _write_made_up_file(f"{folder}/a.csv", headings, [_made_up_person(1)], ",")
    _write_made_up_file(f"{folder}/b.csv", headings[::-1], [_made_up_person(2) | missing], ",")
    committees = spark.createDataFrame([("AAA", "Aland", None)], COMMITTEES_SCHEMA)
    for _ in range(2):  # the second run replaces the first
        one, two = build_clean_dataset(spark, folder, committees, output).orderBy("athlete_id").collect()
    assert (one.country, one.height, one.weight, one.medal) == ("Aland", 170.0, 60.0, "Gold")
    assert (two.name, two.country, two.height, two.weight, two.medal) == (" Bo ", "Singapore", 170.0, 60.0, "Participated")
    profile = {r.column_name: (r.before_pct, r.after_pct) for r in spark.read.parquet(current_version(spark, f"{output}/profile")).collect()}
    assert profile["height"] == profile["country"] == (50.0, 0.0) and profile["age"] == (0.0, 0.0)
    _write_made_up_file(f"{folder}/c.csv", headings[1:], [], ",")
    with pytest.raises(ValueError, match="c.csv has no column headed ID"):
        build_clean_dataset(spark, folder, committees, output)


def test_export_clean_csv_equals_clean_table(spark, odd):
    entries = read_entries(spark, odd)
    back = export_clean_csv(spark, entries, work_dir(spark, "export"))
    assert_same_rows(back.toPandas(), clean_entries(entries).toPandas(), "export")


def _brute(base):
    pdf = pd.read_parquet(f"{base}/result_lines.parquet")
    return judge(pdf[["file_name", "line_no", "line", "arrived_at"]].itertuples(index=False, name=None))


def _lines_frame(spark, rows):
    return spark.createDataFrame(rows, RESULT_LINES_SCHEMA)
