"""The 23 numbered reports, runnable from the command line.

Usage::

    spark-submit podium/suite.py --tables DIR [--reports 1,5,13] [--output OUT]
    python -m podium.suite --tables DIR --reports 13 --show

``--tables`` is a folder holding ``entries.parquet``; ``--clean-csv`` reads a clean ';' table
written by the cleaning job instead. Each selected report is written as Parquet to
``OUT/<number>_<name>`` as a new version (the latest replaces earlier runs for readers of
``podium.sources.versioned.current_version``; nothing is deleted) or printed with ``--show``. A report
with several parts (such as highest and lowest) comes back as one table with a column
telling the parts apart; reports 10, 17, 18, 20 and 21 have several tables.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.columns import holds_medal
from podium.plans import athletes, cleaning, medals, participation, physique, programme
from podium.sources.csv import read_clean_csv
from podium.sources.tables import read_entries
from podium.sources.versioned import replaced, write_version
from podium.workspace import work_dir

Report = Callable[[DataFrame], DataFrame]

# The numbered reports: number -> list of (table name, report function).
REPORTS: dict[int, list[tuple[str, Report]]] = {
    1: [("medal_table", medals.medal_table)],
    2: [("season_leaders", medals.season_leaders)],
    3: [("medals_by_year", medals.medals_by_year)],
    4: [("medal_extremes", medals.medal_extremes)],
    5: [("sex_ratio_by_year", participation.sex_ratio_by_year)],
    6: [("sex_ratio_by_country", participation.sex_ratio_by_country)],
    7: [("representation_extremes", participation.representation_extremes)],
    8: [("representation_by_season", participation.representation_by_season)],
    9: [("representation_top", participation.representation_top)],
    10: [("peak_years", participation.peak_years), ("participation_trend", participation.participation_trend)],
    11: [("physique_extremes", physique.physique_extremes)],
    12: [("top_medalists", medals.top_medalists)],
    13: [("top_gold", medals.top_gold)],
    14: [("longest_careers", athletes.longest_careers)],
    15: [("age_extremes", athletes.age_extremes)],
    16: [("most_sports", athletes.most_sports)],
    17: [("tall_swimmers", physique.tall_swimmers), ("tall_swimmers_share", physique.tall_swimmers_share)],
    18: [("heavy_lifters", physique.heavy_lifters), ("heavy_lifters_share", physique.heavy_lifters_share)],
    19: [("top_hosts", athletes.top_hosts)],
    20: [("year_span", athletes.year_span), ("physique_by_decade", physique.physique_by_decade)],
    21: [
        ("sport_years", medals.sport_years),
        ("sport_leaders", medals.sport_leaders),
        ("sport_year_medals", medals.sport_year_medals),
    ],
    22: [("summer_diversity", programme.summer_diversity)],
    23: [("winter_diversity", programme.winter_diversity)],
}

#: Reports written at the same time. Most end in a few small tasks, during which others use the free cores.
REPORTS_AT_ONCE = 4

# Smaller tables with all that several reports need: which rows, and which reports read them in place of the entries.
SHARED: dict[str, tuple[Report, set[int]]] = {
    "medal-rows": (
        lambda entries: entries.where(holds_medal("medal")).select("name", "country", "games", "season", "year", "sport", "medal"),
        {1, 2, 3, 4, 12, 13, 21},
    ),
    "participations": (
        lambda entries: entries.select("athlete_id", "name", "country", "season", "year", "sport").distinct(),
        {7, 8, 9, 10, 14, 16},
    ),
    "programme": (lambda entries: entries.select("season", "year", "city", "sport", "event").distinct(), {19, 22, 23}),
}


def report_tables(entries: DataFrame, numbers: list[int] | None = None) -> list[tuple[int, str, DataFrame]]:
    """The tables of the chosen numbered reports (all when ``numbers`` is empty).

    What several of them need from the entries is saved once and read by all of these.
    """
    chosen = numbers or sorted(REPORTS)
    sources = {}
    for name, (rows, readers) in SHARED.items():
        if len(wanted := readers & set(chosen)) > 1:
            sources |= dict.fromkeys(wanted, replaced(rows(entries), work_dir(entries.sparkSession, name)))
    return [(n, name, fn(sources.get(n, entries))) for n in chosen for name, fn in REPORTS[n]]


def all_reports(entries: DataFrame, numbers: list[int] | None = None) -> DataFrame:
    """Every chosen report's rows in one table: ``report, table, row`` with the row as JSON text."""
    parts = [
        df.select(F.lit(n).alias("report"), F.lit(name).alias("table"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"))
        for n, name, df in report_tables(entries, numbers)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_report_suite(spark: SparkSession, base: str) -> DataFrame:
    """All 23 reports over the clean form of the entries in ``base``, as one table of JSON rows."""
    return all_reports(cleaning.clean_entries(read_entries(spark, base)))


def publish_reports(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Clean the entries once, save them, and write each report over the saved table; lists the reports with their rows."""
    root = output or work_dir(spark, "published")
    clean = replaced(cleaning.clean_entries(read_entries(spark, base)), f"{root}/clean_entries")

    def write(report: tuple[int, str, DataFrame]) -> tuple[int, str, int]:
        n, name, df = report
        return n, name, replaced(df, f"{root}/{n:02d}_{name}").count()

    with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:
        published = list(pool.map(inheritable_thread_target(spark)(write), report_tables(clean)))
    return spark.createDataFrame(published, "number int, report string, rows bigint")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="podium.suite", description="Run the numbered competition reports.")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder holding entries.parquet")
    source.add_argument("--clean-csv", help="clean ';' table written by the cleaning job")
    parser.add_argument("--reports", default="", help="comma-separated report numbers, 1-23; default all")
    parser.add_argument("--output", help="folder to write each report table to, as Parquet")
    parser.add_argument("--show", action="store_true", help="print the report tables")
    args = parser.parse_args(argv)

    numbers = [int(x) for x in args.reports.split(",") if x.strip()]
    unknown = [n for n in numbers if n not in REPORTS]
    if unknown:
        parser.error(f"unknown report numbers: {unknown}; choose from 1-23")

    spark = SparkSession.builder.appName("podium-reports").getOrCreate()
    entries = read_clean_csv(spark, args.clean_csv) if args.clean_csv else read_entries(spark, args.tables)
    for n, name, df in report_tables(entries, numbers):
        if args.output:
            table = f"{args.output.rstrip('/')}/{n:02d}_{name}"
            folder = write_version(spark, table, lambda f, d=df: d.write.mode("errorifexists").parquet(f))
            print(f"Report {n}: {name} written to {folder}")
        if args.show or not args.output:
            print(f"Report {n}: {name}")
            df.show(n=1000, truncate=False)


if __name__ == "__main__":
    main()
