"""Physical plans: no Python evaluation, filters and column pruning reach the scan, bounded broadcasts."""

from __future__ import annotations

import contextlib
import io

import pytest

from podium import jobs, suite
from podium.sources.tables import read_entries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def reads_of_entries(df) -> int:
    """How often the physical plan scans the entry table."""
    return plan_text(df).split("== Physical Plan ==")[1].count("/entries.parquet]")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("extended")
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        jobs.medal_table,
        jobs.top_medalists,
        jobs.representation_by_season,
        jobs.athlete_first_rows,
        jobs.physique_extremes,
        jobs.fill_hierarchical_mean,
        jobs.ingest_result_files,
        jobs.medal_table_revised,
        jobs.edition_summary,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_evaluation(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES), text


def test_medal_filter_and_pruning_reach_the_scan(spark, sf0001):
    text = plan_text(jobs.top_gold(spark, sf0001))
    assert "PushedFilters: [IsNotNull(medal), EqualTo(medal,Gold)]" in text
    assert "ReadSchema: struct<name:string,medal:string>" in text


def test_top_k_is_planned_as_take_ordered(spark, sf0001):
    assert "TakeOrderedAndProject" in plan_text(jobs.top_gold(spark, sf0001))


def test_season_ranking_is_partitioned_by_season(spark, sf0001):
    text = plan_text(jobs.season_leaders(spark, sf0001))
    assert "Window" in text and "SinglePartition" not in text


def test_table_mean_is_a_scalar_subquery(spark, sf0001):
    text = plan_text(jobs.fill_global_mean(spark, sf0001))
    assert "Subquery" in text and "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize("job", [jobs.longest_careers, jobs.most_sports, jobs.top_hosts, jobs.longest_careers_by_id], ids=lambda f: f.__name__)
def test_leaderboards_with_lists_read_the_entries_once(spark, sf0001, job):
    assert reads_of_entries(job(spark, sf0001)) == 1


def test_hierarchical_cleaning_reads_the_entries_once_more_after_its_summary(spark, sf0001):
    cleaned = jobs.clean_entries_hierarchical(spark, sf0001)
    assert reads_of_entries(cleaned) == 1
    assert "Window" not in plan_text(cleaned)


def test_reports_with_a_shared_table_do_not_read_the_entries(spark, sf0001):
    shared = set().union(*(readers for _, readers in suite.SHARED.values()))
    reads = {(number, name): reads_of_entries(df) for number, name, df in suite.report_tables(read_entries(spark, sf0001))}
    assert len(shared) == 16 and not any(n for (number, _), n in reads.items() if number in shared)


@pytest.mark.parametrize("job", [jobs.athlete_first_rows, jobs.repeated_rows, jobs.drop_repeated], ids=lambda f: f.__name__)
def test_rows_are_shuffled_before_they_are_grouped(spark, sf0001, job):
    plan = plan_text(job(spark, sf0001)).split("== Physical Plan ==")[1]
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange") :]
