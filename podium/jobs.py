"""Runnable jobs: each takes a Spark session and the folder holding the tables, and returns a DataFrame.

These are thin bindings of the report and cleaning functions to the Parquet tables found in
a folder (``entries.parquet``, ``committees.parquet``, ``result_lines.parquet``,
``medal_revisions.parquet``). The DataFrames are lazy; the caller decides when to run them.

Jobs that write take an ``output`` folder. Each run there replaces the result of the one before for
readers; without a folder the result goes to a new one in the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.plans import (
    approx,
    athletes,
    cleaning,
    deliveries,
    fill_comparison,
    imputation,
    medals,
    participation,
    persons,
    physique,
    preview,
    programme,
    quality,
    revisions,
)
from podium.sources import result_files
from podium.sources.tables import read_committees, read_entries, read_medal_revisions, read_result_lines
from podium.sources.versioned import replaced
from podium.workspace import work_dir


def _entries(spark: SparkSession, base: str) -> DataFrame:
    return read_entries(spark, base)


# Medal reports
def medal_table(spark: SparkSession, base: str) -> DataFrame:
    return medals.medal_table(_entries(spark, base))


def medal_table_filtered(spark: SparkSession, base: str, countries=(), years=()) -> DataFrame:
    return medals.medal_table_filtered(_entries(spark, base), countries, years)


def season_leaders(spark: SparkSession, base: str) -> DataFrame:
    return medals.season_leaders(_entries(spark, base))


def season_champion(spark: SparkSession, base: str) -> DataFrame:
    return medals.season_champion(_entries(spark, base))


def medals_by_year(spark: SparkSession, base: str) -> DataFrame:
    return medals.medals_by_year(_entries(spark, base))


def medals_by_year_ranked(spark: SparkSession, base: str) -> DataFrame:
    return medals.medals_by_year_ranked(_entries(spark, base))


def medal_extremes(spark: SparkSession, base: str) -> DataFrame:
    return medals.medal_extremes(_entries(spark, base))


def medal_best_worst(spark: SparkSession, base: str) -> DataFrame:
    return medals.medal_best_worst(_entries(spark, base))


def top_medalists(spark: SparkSession, base: str) -> DataFrame:
    return medals.top_medalists(_entries(spark, base))


def top_gold(spark: SparkSession, base: str) -> DataFrame:
    return medals.top_gold(_entries(spark, base))


def sport_years(spark: SparkSession, base: str) -> DataFrame:
    return medals.sport_years(_entries(spark, base))


def sport_leaders(spark: SparkSession, base: str) -> DataFrame:
    return medals.sport_leaders(_entries(spark, base))


def sport_year_medals(spark: SparkSession, base: str) -> DataFrame:
    return medals.sport_year_medals(_entries(spark, base))


def medal_table_by_region(spark: SparkSession, base: str) -> DataFrame:
    return medals.medal_table_by_region(_entries(spark, base), read_committees(spark, base))


# Participation reports
def sex_ratio_by_year(spark: SparkSession, base: str) -> DataFrame:
    return participation.sex_ratio_by_year(_entries(spark, base))


def sex_ratio_by_year_both(spark: SparkSession, base: str) -> DataFrame:
    return participation.sex_ratio_by_year_both(_entries(spark, base))


def sex_ratio_by_country(spark: SparkSession, base: str) -> DataFrame:
    return participation.sex_ratio_by_country(_entries(spark, base))


def sex_ratio_by_noc(spark: SparkSession, base: str) -> DataFrame:
    return participation.sex_ratio_by_noc(_entries(spark, base))


def representation_extremes(spark: SparkSession, base: str) -> DataFrame:
    return participation.representation_extremes(_entries(spark, base))


def representation_by_season(spark: SparkSession, base: str) -> DataFrame:
    return participation.representation_by_season(_entries(spark, base))


def representation_top(spark: SparkSession, base: str) -> DataFrame:
    return participation.representation_top(_entries(spark, base))


def participation_trend(spark: SparkSession, base: str) -> DataFrame:
    return participation.participation_trend(_entries(spark, base))


def peak_years(spark: SparkSession, base: str) -> DataFrame:
    return participation.peak_years(_entries(spark, base))


def peak_debut_years(spark: SparkSession, base: str) -> DataFrame:
    return participation.peak_debut_years(_entries(spark, base))


def participation_by_country_year(spark: SparkSession, base: str) -> DataFrame:
    return participation.participation_by_country_year(_entries(spark, base))


def dedup_audit(spark: SparkSession, base: str) -> DataFrame:
    return participation.dedup_audit(_entries(spark, base))


def single_entry_extremes(spark: SparkSession, base: str) -> DataFrame:
    return participation.single_entry_extremes(_entries(spark, base))


def single_entry_by_season(spark: SparkSession, base: str) -> DataFrame:
    return participation.single_entry_by_season(_entries(spark, base))


def single_entry_top(spark: SparkSession, base: str) -> DataFrame:
    return participation.single_entry_top(_entries(spark, base))


def country_year_summary(spark: SparkSession, base: str) -> DataFrame:
    return participation.country_year_summary(_entries(spark, base))


# Athlete reports
def longest_careers(spark: SparkSession, base: str) -> DataFrame:
    return athletes.longest_careers(_entries(spark, base))


def longest_careers_by_id(spark: SparkSession, base: str) -> DataFrame:
    return athletes.longest_careers_by_id(_entries(spark, base))


def most_sports(spark: SparkSession, base: str) -> DataFrame:
    return athletes.most_sports(_entries(spark, base))


def most_sports_by_name(spark: SparkSession, base: str) -> DataFrame:
    return athletes.most_sports_by_name(_entries(spark, base))


def age_extremes(spark: SparkSession, base: str) -> DataFrame:
    return athletes.age_extremes(_entries(spark, base))


def athlete_first_rows(spark: SparkSession, base: str) -> DataFrame:
    return athletes.athlete_first_rows(_entries(spark, base))


def athlete_summary(spark: SparkSession, base: str) -> DataFrame:
    return athletes.athlete_summary(_entries(spark, base))


def namesakes(spark: SparkSession, base: str) -> DataFrame:
    return athletes.namesakes(_entries(spark, base))


def inconsistent_athletes(spark: SparkSession, base: str) -> DataFrame:
    return athletes.inconsistent_athletes(_entries(spark, base))


def top_hosts(spark: SparkSession, base: str) -> DataFrame:
    return athletes.top_hosts(_entries(spark, base))


def host_counts(spark: SparkSession, base: str) -> DataFrame:
    return athletes.host_counts(_entries(spark, base))


def year_span(spark: SparkSession, base: str) -> DataFrame:
    return athletes.year_span(_entries(spark, base))


# Physique reports
def physique_extremes(spark: SparkSession, base: str) -> DataFrame:
    return physique.physique_extremes(_entries(spark, base))


def physique_top_by_noc(spark: SparkSession, base: str) -> DataFrame:
    return physique.physique_top_by_noc(_entries(spark, base))


def physique_by_decade(spark: SparkSession, base: str) -> DataFrame:
    return physique.physique_by_decade(_entries(spark, base))


def physique_by_decade_truncated(spark: SparkSession, base: str) -> DataFrame:
    return physique.physique_by_decade_truncated(_entries(spark, base))


def tall_swimmers(spark: SparkSession, base: str) -> DataFrame:
    return physique.tall_swimmers(_entries(spark, base))


def tall_swimmers_share(spark: SparkSession, base: str) -> DataFrame:
    return physique.tall_swimmers_share(_entries(spark, base))


def tall_swimmers_vs_cohort(spark: SparkSession, base: str) -> DataFrame:
    return physique.tall_swimmers_vs_cohort(_entries(spark, base))


def heavy_lifters(spark: SparkSession, base: str) -> DataFrame:
    return physique.heavy_lifters(_entries(spark, base))


def heavy_lifters_share(spark: SparkSession, base: str) -> DataFrame:
    return physique.heavy_lifters_share(_entries(spark, base))


def heavy_lifters_vs_cohort(spark: SparkSession, base: str) -> DataFrame:
    return physique.heavy_lifters_vs_cohort(_entries(spark, base))


# Programme reports
def summer_diversity(spark: SparkSession, base: str) -> DataFrame:
    return programme.summer_diversity(_entries(spark, base))


def winter_diversity(spark: SparkSession, base: str) -> DataFrame:
    return programme.winter_diversity(_entries(spark, base))


def event_programme(spark: SparkSession, base: str) -> DataFrame:
    return programme.event_programme(_entries(spark, base))


def edition_summary(spark: SparkSession, base: str) -> DataFrame:
    return programme.edition_summary(_entries(spark, base))


# Data quality
def repeated_rows(spark: SparkSession, base: str) -> DataFrame:
    return quality.repeated_rows(_entries(spark, base))


def drop_repeated(spark: SparkSession, base: str) -> DataFrame:
    return quality.drop_repeated(_entries(spark, base))


def unknown_committees(spark: SparkSession, base: str) -> DataFrame:
    return quality.unknown_committees(_entries(spark, base), read_committees(spark, base))


def derive_country(spark: SparkSession, base: str) -> DataFrame:
    return quality.derive_country(_entries(spark, base), read_committees(spark, base))


def null_profile(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.null_profile(_entries(spark, base))


# Cleaning
def fill_country_and_medal(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.fill_country_and_medal(_entries(spark, base))


def fill_global_mean(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.fill_global_mean(_entries(spark, base))


def fill_hierarchical_mean(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.fill_hierarchical_mean(_entries(spark, base))


def clean_entries(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.clean_entries(_entries(spark, base))


def clean_entries_hierarchical(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.clean_entries_hierarchical(_entries(spark, base))


def cleaning_profile(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.cleaning_profile(_entries(spark, base))


def export_clean_csv(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Write the clean table as ';' text into a fresh folder of the session's work area and read it back."""
    return cleaning.export_clean_csv(spark, _entries(spark, base), output or work_dir(spark, "clean_csv"))


# Medal decisions
def apply_medal_revisions(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Apply the medal decisions and save the result as a new version of the entry table."""
    revised = revisions.apply_medal_revisions(_entries(spark, base), read_medal_revisions(spark, base))
    return replaced(revised, output or work_dir(spark, "revised-entries"))


def revision_audit(spark: SparkSession, base: str) -> DataFrame:
    return revisions.revision_audit(_entries(spark, base), read_medal_revisions(spark, base))


def medal_count_history(spark: SparkSession, base: str) -> DataFrame:
    return revisions.medal_count_history(_entries(spark, base), read_medal_revisions(spark, base))


def medal_table_revised(spark: SparkSession, base: str) -> DataFrame:
    return revisions.medal_table_revised(_entries(spark, base), read_medal_revisions(spark, base))


def unmatched_revisions(spark: SparkSession, base: str) -> DataFrame:
    return revisions.unmatched_revisions(_entries(spark, base), read_medal_revisions(spark, base))


# Delivered result files
def ingest_result_files(spark: SparkSession, base: str) -> DataFrame:
    return result_files.ingest_result_files(read_result_lines(spark, base))


def result_line_errors(spark: SparkSession, base: str) -> DataFrame:
    return result_files.result_line_errors(read_result_lines(spark, base))


def quarantine_summary(spark: SparkSession, base: str) -> DataFrame:
    return result_files.quarantine_summary(read_result_lines(spark, base))


def delivery_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return deliveries.delivery_conflicts(_entries(spark, base), ingest_result_files(spark, base))


def refresh_entries(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Take in all deliveries and medal decisions; saves the new entry table, and the invalid lines beside it."""
    root = output or work_dir(spark, "refresh")
    judged = replaced(result_files.judge_lines(read_result_lines(spark, base)), f"{root}/judged")
    replaced(judged.where("reason is not null").select("file_name", "line_no", "line", "reason"), f"{root}/quarantine")
    new = deliveries.refresh_entries(_entries(spark, base), read_committees(spark, base), judged, read_medal_revisions(spark, base))
    return replaced(new, f"{root}/entries")


def preview_refresh(spark: SparkSession, base: str) -> DataFrame:
    """How the leaderboards would move with all deliveries and medal decisions; works on a copy and replaces nothing."""
    return preview.leaderboard_moves(_entries(spark, base), refresh_entries(spark, base))


# Approximate reports
def approx_participation_trend(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_participation_trend(_entries(spark, base))


def approx_athletes_by_country(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_athletes_by_country(_entries(spark, base))


def approx_age_quantiles_by_sport(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_age_quantiles_by_sport(_entries(spark, base))


# Model-based imputation
def learned_physique_fill(spark: SparkSession, base: str) -> DataFrame:
    return imputation.learned_physique_fill(_entries(spark, base))


def compare_fill_methods(spark: SparkSession, base: str) -> DataFrame:
    return fill_comparison.compare_fill_methods(_entries(spark, base))


# Careers and leaderboards
def link_athletes(spark: SparkSession, base: str) -> DataFrame:
    return persons.link_athletes(_entries(spark, base))


def athlete_medal_timeline(spark: SparkSession, base: str) -> DataFrame:
    return athletes.athlete_medal_timeline(_entries(spark, base))


def returning_athletes(spark: SparkSession, base: str) -> DataFrame:
    return athletes.returning_athletes(_entries(spark, base))


def athlete_leaderboards(spark: SparkSession, base: str) -> DataFrame:
    return athletes.athlete_leaderboards(_entries(spark, base))


def medal_table_by_region_year(spark: SparkSession, base: str) -> DataFrame:
    return medals.medal_table_by_region_year(_entries(spark, base), read_committees(spark, base))
