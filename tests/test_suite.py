"""The numbered-report command line and the combined report table."""

from __future__ import annotations

import threading

from compare import assert_same_rows
from podium import suite
from podium.plans.cleaning import clean_entries
from podium.sources.versioned import current_version, replaced
from podium.sources.tables import read_entries
from podium.workspace import work_dir


def test_all_reports_cover_the_23_numbers(spark, sf0001):
    df = suite.all_reports(read_entries(spark, sf0001))
    numbers = {r.report for r in df.select("report").distinct().collect()}
    assert numbers == set(range(1, 24))


def test_command_line_writes_chosen_reports(spark, sf0001):
    out = work_dir(spark, "reports")
    suite.main(["--tables", sf0001, "--reports", "13,20", "--output", out])
    suite.main(["--tables", sf0001, "--reports", "13", "--output", out])  # a rerun adds a newer version
    top = spark.read.parquet(current_version(spark, f"{out}/13_top_gold"))
    assert top.count() == 10 and top.columns == ["name", "gold"]
    assert spark.read.parquet(current_version(spark, f"{out}/20_physique_by_decade")).count() > 0


def test_shared_tables_change_no_report(spark, odd):
    clean = replaced(clean_entries(read_entries(spark, odd)), work_dir(spark, "clean"))
    for number, name, df in suite.report_tables(clean):
        alone = dict(suite.REPORTS[number])[name](clean)
        assert_same_rows(df.toPandas(), alone.toPandas(), name)


def test_reports_are_published_side_by_side(spark, sf0001, monkeypatch):
    both = threading.Barrier(2, timeout=60)

    def written(df, root):
        if not root.endswith("clean_entries"):
            both.wait()
        return replaced(df, root)

    monkeypatch.setattr(suite, "replaced", written)
    monkeypatch.setattr(suite, "report_tables", lambda clean: [(1, "one", clean.limit(1)), (2, "two", clean.limit(2))])
    assert [tuple(row) for row in suite.publish_reports(spark, sf0001).collect()] == [(1, "one", 1), (2, "two", 2)]
