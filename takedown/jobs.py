"""Job entry points: one function per job, each taking a session and the
folder that holds the stored tables (``<name>.parquet``) and returning a
DataFrame.

Jobs that write (CSV exports, the feature table, the upserted match table,
the saved model) write below the shared folder named by
``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takedown.operators import bouts, catalog, cleaning, extract, overviews, prepare, ratings
from takedown.operators.history import (
    STATE_COLUMNS,
    day_features,
    day_summaries,
    listed_weights,
    own_history_features,
    recent_form,
    timeline,
    weighted_rate_custom,
)
from takedown.operators.opponents import (
    opponent_avg_strength as _opponent_avg_strength,
    opponent_rate_at_cutoff as _opponent_rate_at_cutoff,
    performance_vs_strong as _performance_vs_strong,
    with_opponent_form,
)
from takedown.operators.schedule import strength_of_schedule as _strength_of_schedule
from takedown.plans import collection, model, reports, upsert
from takedown.plans.features import feature_values, match_features as _match_features
from takedown.schema import MATCH_COLUMNS
from takedown.session import discard, new_work_path, staged
from takedown.sources import csv_io
from takedown.sources.html_extract import extract_page_records
from takedown.sources.pages import classify_pages as _classify_pages
from takedown.streaming import coverage as coverage_stream
from takedown.streaming import features as feature_stream
from takedown.streaming import pages as page_stream
from takedown.streaming import upserts as upsert_stream
from takedown.streaming.common import write_ordered_chunks
from takedown.sources.tables import (
    read_former_teams,
    read_match_updates,
    read_matches,
    read_site_pages,
    read_table,
    read_team_activity,
)

# Defaults of the parameterised jobs.
FILTER_SEASON = 2024
LAST_N = 5
STRONG_THRESHOLD = 0.4
TRAIN_LAST_SEASON = 2025
SCORED_SEASON = 2026

# ---------------------------------------------------------------- helpers


def _prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.resolve_dates(read_matches(spark, tables_dir))


def _timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline(_prepared(spark, tables_dir))


def _days(tl: DataFrame, *cols: str) -> DataFrame:
    """The day states with ``cols`` of the per-day table, written once and
    read back (they feed several branches of the opponent jobs)."""
    return staged(day_features(day_summaries(tl)).select(*STATE_COLUMNS, *cols), "days")


def _with_day_values(tl: DataFrame, per_day: DataFrame, col: str) -> DataFrame:
    """(seq, col) from a table of (wrestler_id, day, col)."""
    return tl.select("seq", "wrestler_id", "day").join(per_day, ["wrestler_id", "day"]).select("seq", col)


def _own(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return own_history_features(_timeline(spark, tables_dir)).select("seq", *cols)


def _all_records(spark: SparkSession, tables_dir: str, *kinds: str) -> DataFrame:
    """Records of every stored fetch (not only the latest per URL) of the
    given kinds of pages."""
    return extract_page_records(_classify_pages(read_site_pages(spark, tables_dir)), kinds)


def _in_use(spark: SparkSession, tables_dir: str, *kinds: str):
    return collection.records_in_use(read_site_pages(spark, tables_dir), *kinds)


# ------------------------------------------------------- match preparation


def parse_season_date(spark, tables_dir):
    return prepare.season_dates(read_matches(spark, tables_dir))


def roll_season_year(spark, tables_dir):
    return prepare.rolled_dates(read_matches(spark, tables_dir))


def season_label(spark, tables_dir):
    return prepare.season_labels(read_matches(spark, tables_dir))


def prepare_matches(spark, tables_dir):
    """Also writes the rows left out, with their reason, below the shared
    folder."""
    matches = read_matches(spark, tables_dir)
    prepare.date_rejects(matches).write.parquet(new_work_path(spark, "date-rejects"))
    return prepare.prepare_matches(matches)


def date_rejects(spark, tables_dir):
    return prepare.date_rejects(read_matches(spark, tables_dir))


def sort_chronological(spark, tables_dir):
    return prepare.sort_chronological(_prepared(spark, tables_dir))


def row_index(spark, tables_dir):
    return prepare.row_index(_prepared(spark, tables_dir))


def most_frequent_name(prepared: DataFrame) -> str:
    """The wrestler name with the most prepared rows (ties: smallest name)."""
    top = prepared.groupBy("wrestler").count().orderBy(F.desc("count"), "wrestler").first()
    return top["wrestler"]


def filter_wrestler(spark, tables_dir, name: str | None = None, wrestler_id: int | None = None):
    prepared = _prepared(spark, tables_dir)
    if name is None and wrestler_id is None:
        name = most_frequent_name(prepared)
    return prepare.filter_wrestler(prepared, name=name, wrestler_id=wrestler_id)


def latest_match_anchor(spark, tables_dir):
    return prepare.latest_match_anchor(_prepared(spark, tables_dir))


def history_before(spark, tables_dir):
    return prepare.history_before(_prepared(spark, tables_dir))


def last_n_matches(spark, tables_dir, n: int = LAST_N):
    return prepare.last_n_matches(prepare.history_before(_prepared(spark, tables_dir)), n)


def result_type_counts(spark, tables_dir):
    return prepare.result_type_counts(prepare.history_before(_prepared(spark, tables_dir)))


# -------------------------------------------------------- own-history form


def win_rate(spark, tables_dir):
    return _own(spark, tables_dir, "career_win_rate")


def bonus_rate(spark, tables_dir):
    return _own(spark, tables_dir, "bonus_rate")


def bonus_win_rate(spark, tables_dir):
    return _own(spark, tables_dir, "bonus_win_rate")


def win_streak(spark, tables_dir):
    return _own(spark, tables_dir, "win_streak")


def loss_streak(spark, tables_dir):
    return _own(spark, tables_dir, "loss_streak")


def recent_performance(spark, tables_dir):
    return _own(
        spark, tables_dir, "recent_win_rate_5", "recent_win_rate_10", "recent_bonus_rate", "recent_count",
        "recent_momentum",
    )


def recent_form_n(spark, tables_dir, n: int = 15):
    """Form over the last ``n`` earlier-day matches, for any ``n``."""
    return recent_form(_prepared(spark, tables_dir), n)


def weighted_win_rate(spark, tables_dir):
    return _own(spark, tables_dir, "weighted_recent_performance")


def weighted_win_rate_custom(spark, tables_dir, weights: DataFrame | None = None):
    """A caller's weights for every position of a history; by default those
    stored in ``recency_weights``, one list per history size."""
    tl = _timeline(spark, tables_dir)
    if weights is None:
        weights = listed_weights(read_table(spark, tables_dir, "recency_weights"))
    return weighted_rate_custom(tl, weights, _days(tl, "n_hist"))


def rest_days(spark, tables_dir):
    return _own(spark, tables_dir, "days_since_last_match")


def season_form(spark, tables_dir):
    return _own(spark, tables_dir, "matches_this_season", "season_win_rate")


def head_to_head_pairs(spark, tables_dir):
    return bouts.head_to_head_pairs(_prepared(spark, tables_dir))


def wrestler_ratings(spark, tables_dir):
    return ratings.wrestler_ratings(bouts.head_to_head_pairs(_prepared(spark, tables_dir)))


def head_to_head(spark, tables_dir):
    return _own(spark, tables_dir, "h2h_matches", "h2h_win_rate", "h2h_last_result")


# ------------------------------------------------------- opponent strength


def opponent_rate_at_match(spark, tables_dir):
    tl = _timeline(spark, tables_dir)
    return with_opponent_form(tl.select("seq", "opponent_id", "day"), _days(tl)).select("seq", "opponent_rate", "opponent_rows")


def opponent_rate_at_cutoff(spark, tables_dir):
    prepared = _prepared(spark, tables_dir)
    return _opponent_rate_at_cutoff(prepare.history_before(prepared), _days(timeline(prepared)))


def opponent_recent_form(spark, tables_dir):
    """The opponent's last-five win rate and the wrestler's own minus it."""
    tl = _timeline(spark, tables_dir)
    days = _days(tl, "recent_win_rate_5")
    rated = with_opponent_form(tl.select("seq", "wrestler_id", "opponent_id", "day"), days)
    own = days.select("wrestler_id", "day", "recent_win_rate_5")
    return rated.join(own, ["wrestler_id", "day"]).select(
        "seq", "opponent_recent_win_rate", (F.col("recent_win_rate_5") - F.col("opponent_recent_win_rate")).alias("form_differential"))


def opponent_avg_strength(spark, tables_dir):
    tl = _timeline(spark, tables_dir)
    days = _days(tl, "last_opponents")
    return _with_day_values(tl, _opponent_avg_strength(days, days), "opponent_avg_win_rate")


def strength_of_schedule(spark, tables_dir):
    tl = _timeline(spark, tables_dir)
    return _with_day_values(tl, _strength_of_schedule(tl, _days(tl)), "strength_of_schedule")


def performance_vs_strong(spark, tables_dir, threshold: float = STRONG_THRESHOLD, compat: bool = False):
    tl = _timeline(spark, tables_dir)
    rated = with_opponent_form(tl.select("wrestler_id", "opponent_id", "day", "win"), _days(tl))
    return _with_day_values(tl, _performance_vs_strong(rated, threshold, compat), "performance_vs_strong")


def performance_vs_strong_compat(spark, tables_dir, threshold: float = STRONG_THRESHOLD):
    return performance_vs_strong(spark, tables_dir, threshold, compat=True)


# ------------------------------------------------------ composed features


def match_features(spark, tables_dir):
    """Computes the feature table, writes it below the shared folder and
    returns the written table."""
    work = new_work_path(spark, "feature-stages")
    features = staged(_match_features(_prepared(spark, tables_dir), STRONG_THRESHOLD, work), "match-features")
    discard(spark, work)
    return features


def form_report(spark, tables_dir):
    return reports.form_report(_prepared(spark, tables_dir))


def form_as_of(spark, tables_dir, as_of: dt.date | None = None):
    return reports.form_as_of(_prepared(spark, tables_dir), as_of)


def opponent_strength_summary(spark, tables_dir):
    work = new_work_path(spark, "feature-stages")
    features = feature_values(_prepared(spark, tables_dir), STRONG_THRESHOLD, work)
    summary = staged(reports.opponent_strength_summary(features), "strength-summary")
    discard(spark, work)
    return summary


def match_outcome_model(spark, tables_dir):
    work = new_work_path(spark, "feature-stages")
    features = feature_values(_prepared(spark, tables_dir), STRONG_THRESHOLD, work)
    features = staged(features.where(F.col("season") <= SCORED_SEASON), "model-features")
    discard(spark, work)
    return model.match_outcome_model(
        features, SCORED_SEASON, new_work_path(spark, "outcome-model")
    )


# ------------------------------------------------- cleaning and auditing


def dedup_matches(spark, tables_dir):
    return cleaning.dedup_matches(read_matches(spark, tables_dir))


def team_season_trends(spark, tables_dir):
    return overviews.team_season_trends(dedup_matches(spark, tables_dir))


def wrestler_directory(spark, tables_dir):
    return overviews.wrestler_directory(read_matches(spark, tables_dir))


def drop_incomplete(spark, tables_dir):
    return cleaning.drop_incomplete(read_matches(spark, tables_dir))


def union_matches(spark, tables_dir):
    return cleaning.union_matches(read_matches(spark, tables_dir), read_match_updates(spark, tables_dir))


def count_duplicates(spark, tables_dir):
    return cleaning.count_duplicates(read_matches(spark, tables_dir))


def profile_columns(spark, tables_dir):
    return cleaning.profile_columns(read_matches(spark, tables_dir))


def approx_column_distincts(spark, tables_dir):
    return cleaning.approx_column_distincts(read_matches(spark, tables_dir))


def coverage_counts(spark, tables_dir):
    return cleaning.coverage_counts(read_matches(spark, tables_dir))


def approx_coverage_counts(spark, tables_dir):
    return cleaning.approx_coverage_counts(read_matches(spark, tables_dir))


# ---------------------------------------------------------------- CSV I/O


def export_all_csv(spark, tables_dir):
    return csv_io.write_all_csv(read_matches(spark, tables_dir), new_work_path(spark, "all-csv"))


def export_season_csv(spark, tables_dir):
    return csv_io.write_season_csv(read_matches(spark, tables_dir), new_work_path(spark, "season-csv"))


def export_team_season_csv(spark, tables_dir):
    return csv_io.write_team_season_csv(read_matches(spark, tables_dir), new_work_path(spark, "team-season-csv"))


def read_matches_csv(spark, tables_dir):
    """Writes the match table as CSV (export_all_csv's layout) and loads it
    back with the declared schema."""
    path = new_work_path(spark, "matches-csv")
    csv_io.write_all_csv(read_matches(spark, tables_dir), path)
    return csv_io.read_matches_csv(spark, path)


# ---------------------------------------------------------------- upserts


def match_changes(spark, tables_dir):
    return upsert.match_changes(read_matches(spark, tables_dir), read_match_updates(spark, tables_dir))


def upsert_wrestler_seasons(spark, tables_dir):
    """Stores the match table, merges every re-collection into it in place
    and returns the stored table."""
    path = new_work_path(spark, "match-table")
    upsert.store_match_table(read_matches(spark, tables_dir), path)
    upsert.apply_updates(spark, path, read_match_updates(spark, tables_dir))
    return upsert.read_match_table(spark, path)


# ------------------------------------------------------------ site pages


def classify_pages(spark, tables_dir):
    return _classify_pages(read_site_pages(spark, tables_dir)).select(
        "page_id", "url", "kind", "season", "team_id", "team_slug", "wrestler_id", "wrestler_slug", "fetched_ok"
    )


def extract_teams(spark, tables_dir):
    return extract.extract_teams(_all_records(spark, tables_dir, "rankings"))


def team_keys(spark, tables_dir):
    return extract.team_keys_table(_all_records(spark, tables_dir, "rankings"))


def add_former_teams(spark, tables_dir):
    return catalog.add_former_teams(extract_teams(spark, tables_dir), read_former_teams(spark, tables_dir))


def team_season_grid(spark, tables_dir):
    return catalog.team_season_grid(add_former_teams(spark, tables_dir))


def active_team_seasons(spark, tables_dir):
    return catalog.active_team_seasons(team_season_grid(spark, tables_dir), read_team_activity(spark, tables_dir))


def school_from_slug(spark, tables_dir):
    slugs = read_former_teams(spark, tables_dir).select("team_slug").unionByName(
        read_team_activity(spark, tables_dir).select("team_slug")
    )
    return catalog.school_names(slugs)


def extract_rosters(spark, tables_dir):
    return extract.extract_rosters(_all_records(spark, tables_dir, "roster"))


def roster_keys(spark, tables_dir):
    return extract.roster_keys(_all_records(spark, tables_dir, "roster"))


def clean_roster_names(spark, tables_dir):
    return extract.clean_roster_names(_all_records(spark, tables_dir, "roster"))


def roster_sizes(spark, tables_dir):
    _, records = _in_use(spark, tables_dir, "roster")
    return extract.roster_sizes(records)


def extract_match_cells(spark, tables_dir):
    return extract.extract_match_cells(_all_records(spark, tables_dir, "profile"))


def season_from_heading(spark, tables_dir):
    return extract.season_from_heading(extract_match_cells(spark, tables_dir))


def opponent_keys(spark, tables_dir):
    return extract.opponent_keys(extract_match_cells(spark, tables_dir))


def clean_opponent_names(spark, tables_dir):
    return extract.clean_opponent_names(extract_match_cells(spark, tables_dir))


def clean_school_names(spark, tables_dir):
    return extract.clean_school_names(extract_match_cells(spark, tables_dir))


def project_match_record(spark, tables_dir):
    return extract.project_match_record(extract_match_cells(spark, tables_dir))


def filter_season(spark, tables_dir, season: int = FILTER_SEASON):
    return extract.filter_season(project_match_record(spark, tables_dir), season)


def _wanted_pages(spark, tables_dir, records, base_url):
    """The fetch list from the records of rankings and roster pages."""
    teams = catalog.add_former_teams(extract.extract_teams(records), read_former_teams(spark, tables_dir))
    active = catalog.active_team_seasons(catalog.team_season_grid(teams), read_team_activity(spark, tables_dir))
    return catalog.build_fetch_list(active, extract.extract_rosters(records), base_url)


def build_fetch_list(spark, tables_dir, base_url: str = catalog.DEFAULT_BASE_URL):
    records = staged(_all_records(spark, tables_dir, "rankings", "roster"), "page-records")
    return _wanted_pages(spark, tables_dir, records, base_url)


def refetch_list(spark, tables_dir, base_url: str = catalog.DEFAULT_BASE_URL):
    """The pages of the fetch list whose latest fetch is missing or of no use."""
    records = staged(_all_records(spark, tables_dir, "rankings", "roster"), "page-records")
    _, profiles = _in_use(spark, tables_dir, "profile")
    wanted = _wanted_pages(spark, tables_dir, records, base_url)
    return catalog.refetch_list(wanted, read_site_pages(spark, tables_dir), extract.pages_with_content(records.unionByName(profiles)))


def roster_matches(spark, tables_dir):
    _, records = _in_use(spark, tables_dir)
    records = staged(records, "page-records")
    active = collection.active_from_records(records, read_former_teams(spark, tables_dir), read_team_activity(spark, tables_dir))
    return extract.roster_matches(
        active, extract.extract_rosters(records), extract.project_match_record(extract.extract_match_cells(records))
    )


def _collection_tables(spark, tables_dir):
    """Runs the collection once: parsed records are written below the shared
    folder, then the match and reject tables are written beside them."""
    pages, records = _in_use(spark, tables_dir)
    base = new_work_path(spark, "collection")
    records.write.parquet(f"{base}/records")
    stored = spark.read.parquet(f"{base}/records")
    result = collection.collect_from_records(
        pages, stored, read_former_teams(spark, tables_dir), read_team_activity(spark, tables_dir)
    )
    csv_io.in_unit_order(result.matches).write.parquet(f"{base}/matches")
    result.rejects.write.parquet(f"{base}/rejects")
    return spark.read.parquet(f"{base}/matches"), spark.read.parquet(f"{base}/rejects"), base


def build_match_table(spark, tables_dir):
    """The full collection run; also writes the reject table and the three
    CSV layouts beside the match table.  The match table is stored in the order
    of the layouts, so writing them moves no rows."""
    matches, _, base = _collection_tables(spark, tables_dir)
    csv_io.write_all_csv(matches, f"{base}/csv/all")
    csv_io.write_season_csv(matches, f"{base}/csv/by_season", ordered=True)
    csv_io.write_team_season_csv(matches, f"{base}/csv/by_team_season", ordered=True)
    return matches.select("seq", *MATCH_COLUMNS)


def split_rejects(spark, tables_dir):
    _, rejects, _ = _collection_tables(spark, tables_dir)
    return rejects


# -------------------------------------------------------------- streaming

STREAM_CHUNKS = 6


def _chunk_by_chunk(df: DataFrame, order, folder: str, run) -> None:
    """Feed a table in chunks.  After each, the stream restarts from its saved
    progress, takes the chunk as one batch and stops."""
    for chunk in range(STREAM_CHUNKS):
        write_ordered_chunks(df, order, folder, STREAM_CHUNKS, chunk, chunk)
        run()


def stream_coverage_counts(spark, tables_dir):
    """match_results fed in seq order to the coverage stream in chunks."""
    base = new_work_path(spark, "stream-coverage")
    matches = read_matches(spark, tables_dir)
    _chunk_by_chunk(
        matches, F.col("seq"), f"{base}/incoming",
        lambda: coverage_stream.run_coverage_stream(spark, f"{base}/incoming/*", base),
    )
    return coverage_stream.current_coverage(spark, base)


def stream_match_upserts(spark, tables_dir):
    """match_updates fed in an order unrelated to fetched_at (by a hash of
    seq) to the upsert stream, over a stored copy of match_results."""
    base = new_work_path(spark, "stream-upserts")
    table = f"{base}/table"
    upsert.store_match_table(read_matches(spark, tables_dir), table)
    updates = read_match_updates(spark, tables_dir)
    scrambled = F.pmod(F.xxhash64("seq"), F.lit(1 << 30))
    _chunk_by_chunk(
        updates, scrambled, f"{base}/incoming",
        lambda: upsert_stream.run_upsert_stream(spark, f"{base}/incoming/*", table, base),
    )
    return upsert.read_match_table(spark, table)


def stream_match_features(spark, tables_dir):
    """match_results fed in seq order (late rows included) to the feature
    stream in chunks."""
    base = new_work_path(spark, "stream-features")
    matches = read_matches(spark, tables_dir)
    _chunk_by_chunk(
        matches, F.col("seq"), f"{base}/incoming",
        lambda: feature_stream.run_feature_stream(spark, f"{base}/incoming/*", base),
    )
    return feature_stream.current_features(spark, base)


def stream_page_ingest(spark, tables_dir):
    """site_pages fed in fetch order to the page stream in chunks."""
    base = new_work_path(spark, "stream-pages")
    pages = read_site_pages(spark, tables_dir)
    order = F.unix_micros(F.col("fetched_at").cast("timestamp"))
    former, activity = read_former_teams(spark, tables_dir), read_team_activity(spark, tables_dir)
    _chunk_by_chunk(
        pages, order, f"{base}/incoming",
        lambda: page_stream.run_page_stream(spark, f"{base}/incoming/*", base, former, activity),
    )
    matches, _ = page_stream.current_tables(spark, base)
    return matches.select("seq", *MATCH_COLUMNS)
