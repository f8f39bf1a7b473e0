"""Brute-force DuckDB statements for the composed jobs (feature table,
reports, upserts), built on the statements of the operators they compose.
Tests compare each job with its statement."""

from takedown.operators.bouts import HEAD_TO_HEAD_PAIRS_SQL
from takedown.operators.brute_force_sql import (
    MATCH_COLS_SQL,
    PREPARED_COLS_SQL,
    RECENT_FORM_SQL,
    COUNT_DUPLICATES_SQL,
    COVERAGE_COUNTS_SQL,
    DEDUP_MATCHES_SQL,
    DROP_INCOMPLETE_SQL,
    HISTORY_BEFORE_SQL,
    LAST_N_MATCHES_SQL,
    LATEST_MATCH_ANCHOR_SQL,
    MATCH_FEATURES_SQL,
    OPPONENT_RATE_AT_CUTOFF_SQL,
    PREPARED_MATCHES_SQL,
    PROFILE_COLUMNS_SQL,
    RESULT_TYPE_COUNTS_SQL,
    ROLLED_DATE_SQL,
    ROW_INDEX_SQL,
    SEASON_DATE_SQL,
    SEASON_LABEL_SQL,
    UNION_MATCHES_SQL,
    WEIGHTED_RATE_CUSTOM_SQL,
    feature_columns_sql,
)
from takedown.operators.overviews import TEAM_SEASON_TRENDS_SQL, WRESTLER_DIRECTORY_SQL

UPSERT_WRESTLER_SEASONS_SQL = f"""
WITH latest AS (
  SELECT * FROM match_updates u
  WHERE fetched_at = (SELECT max(fetched_at) FROM match_updates v
                      WHERE v.wrestler_id = u.wrestler_id AND v.season = u.season)
)
SELECT seq, {MATCH_COLS_SQL} FROM match_results m
WHERE NOT EXISTS (SELECT 1 FROM match_updates u WHERE u.wrestler_id = m.wrestler_id AND u.season = m.season)
UNION ALL SELECT seq, {MATCH_COLS_SQL} FROM latest
"""

FORM_REPORT_SQL = f"""
WITH p AS (SELECT *, CASE WHEN result = 'W' THEN 1 ELSE 0 END AS win,
                  CASE WHEN result_type IN ('FALL', 'TF5', 'MD') THEN 1 ELSE 0 END AS bonus
           FROM ({PREPARED_MATCHES_SQL})),
c AS (SELECT wrestler_id, max(match_date) AS cutoff_date FROM p GROUP BY wrestler_id),
h AS (SELECT p.*, c.cutoff_date,
             row_number() OVER (PARTITION BY p.wrestler_id ORDER BY p.match_date, p.seq) AS pos,
             count(*) OVER (PARTITION BY p.wrestler_id) AS n
      FROM p JOIN c USING (wrestler_id) WHERE p.match_date < c.cutoff_date),
r AS (SELECT h.seq,
        (SELECT avg(o.win) FROM p o WHERE o.wrestler_id = h.opponent_id AND o.match_date < h.cutoff_date) AS cut_rate,
        (SELECT avg(o.win) FROM p o WHERE o.wrestler_id = h.opponent_id AND o.match_date < h.match_date) AS own_rate
      FROM h),
s AS (SELECT h.wrestler_id, count(*) AS n_history,
        count(*) - coalesce(max(CASE WHEN result IS DISTINCT FROM 'W' THEN pos END), 0) AS win_streak,
        count(*) - coalesce(max(CASE WHEN result IS DISTINCT FROM 'L' THEN pos END), 0) AS loss_streak,
        avg(win) AS career_win_rate,
        avg(CASE WHEN pos > n - 5 THEN win END) AS recent_win_rate,
        avg(CASE WHEN pos > n - 5 THEN bonus END) AS recent_bonus_rate,
        least(count(*), 5) AS recent_count, avg(bonus) AS bonus_rate,
        CASE WHEN count(*) = 1 THEN max(win)
             ELSE round(sum(exp((pos - 1) / (n - 1.0)) * win) / sum(exp((pos - 1) / (n - 1.0))), 12) END
          AS weighted_win_rate,
        round(avg(r.cut_rate), 12) AS strength_of_schedule,
        avg(win) FILTER (WHERE r.own_rate >= 0.4) AS performance_vs_strong
      FROM h JOIN r USING (seq) GROUP BY h.wrestler_id)
SELECT c.wrestler_id, c.cutoff_date,
  CAST(coalesce(n_history, 0) AS BIGINT) AS n_history, CAST(coalesce(win_streak, 0) AS BIGINT) AS win_streak,
  CAST(coalesce(loss_streak, 0) AS BIGINT) AS loss_streak, coalesce(career_win_rate, 0.5) AS career_win_rate,
  coalesce(recent_win_rate, 0.5) AS recent_win_rate, coalesce(recent_bonus_rate, 0.0) AS recent_bonus_rate,
  CAST(coalesce(recent_count, 0) AS BIGINT) AS recent_count, coalesce(bonus_rate, 0.0) AS bonus_rate,
  coalesce(CAST(weighted_win_rate AS DOUBLE), 0.5) AS weighted_win_rate,
  coalesce(strength_of_schedule, 0.5) AS strength_of_schedule,
  coalesce(performance_vs_strong, 0.5) AS performance_vs_strong
FROM c LEFT JOIN s USING (wrestler_id)
"""

OPPONENT_STRENGTH_SUMMARY_SQL = f"""
SELECT p.wrestler_id, p.season, count(*) AS matches, count(*) FILTER (WHERE p.result = 'W') AS wins,
  arg_max(f.strength_of_schedule, (p.match_date, p.seq)) AS final_strength_of_schedule,
  arg_max(f.performance_vs_strong, (p.match_date, p.seq)) AS final_performance_vs_strong,
  round(avg(f.opponent_recent_win_rate), 12) AS mean_opponent_recent_win_rate
FROM ({PREPARED_MATCHES_SQL}) p JOIN ({MATCH_FEATURES_SQL}) f USING (seq)
GROUP BY p.wrestler_id, p.season
"""

_FEATURE_NAMES = (
    "win_streak, loss_streak, recent_win_rate_5, recent_win_rate_10, recent_bonus_rate, "
    "weighted_recent_performance, days_since_last_match, matches_this_season, season_win_rate, "
    "career_win_rate, opponent_avg_win_rate, strength_of_schedule, performance_vs_strong, "
    "opponent_recent_win_rate, form_differential, h2h_matches, h2h_win_rate, h2h_last_result, recent_momentum"
)

MATCH_FEATURES_TABLE_SQL = f"""
SELECT {", ".join("p." + c.strip() for c in PREPARED_COLS_SQL.split(","))}, {", ".join("f." + c.strip() for c in _FEATURE_NAMES.split(","))}
FROM ({PREPARED_MATCHES_SQL}) p JOIN ({MATCH_FEATURES_SQL}) f USING (seq)
"""


# Form as of the day after the latest prepared match: every row is history.
FORM_AS_OF_SQL = f"""
WITH p AS (SELECT *, CASE WHEN result = 'W' THEN 1 ELSE 0 END AS win,
                  CASE WHEN result_type IN ('FALL', 'TF5', 'MD') THEN 1 ELSE 0 END AS bonus
           FROM ({PREPARED_MATCHES_SQL})),
cut AS (SELECT max(match_date) + 1 AS cutoff_date FROM p),
h AS (SELECT p.*, cut.cutoff_date,
             row_number() OVER (PARTITION BY p.wrestler_id ORDER BY p.match_date, p.seq) AS pos,
             count(*) OVER (PARTITION BY p.wrestler_id) AS n
      FROM p, cut WHERE p.match_date < cut.cutoff_date),
r AS (SELECT h.seq,
        (SELECT avg(o.win) FROM p o WHERE o.wrestler_id = h.opponent_id AND o.match_date < h.cutoff_date) AS cut_rate,
        (SELECT avg(o.win) FROM p o WHERE o.wrestler_id = h.opponent_id AND o.match_date < h.match_date) AS own_rate
      FROM h)
SELECT h.wrestler_id, CAST(max(h.cutoff_date) AS DATE) AS cutoff_date, CAST(count(*) AS BIGINT) AS n_history,
  CAST(count(*) - coalesce(max(CASE WHEN result IS DISTINCT FROM 'W' THEN pos END), 0) AS BIGINT) AS win_streak,
  CAST(count(*) - coalesce(max(CASE WHEN result IS DISTINCT FROM 'L' THEN pos END), 0) AS BIGINT) AS loss_streak,
  avg(win) AS career_win_rate,
  avg(CASE WHEN pos > n - 5 THEN win END) AS recent_win_rate,
  avg(CASE WHEN pos > n - 5 THEN bonus END) AS recent_bonus_rate,
  CAST(least(count(*), 5) AS BIGINT) AS recent_count, avg(bonus) AS bonus_rate,
  CAST(CASE WHEN count(*) = 1 THEN max(win)
       ELSE round(sum(exp((pos - 1) / (n - 1.0)) * win) / sum(exp((pos - 1) / (n - 1.0))), 12) END AS DOUBLE)
    AS weighted_win_rate,
  coalesce(round(avg(r.cut_rate), 12), 0.5) AS strength_of_schedule,
  coalesce(avg(win) FILTER (WHERE r.own_rate >= 0.4), 0.5) AS performance_vs_strong
FROM h JOIN r USING (seq) GROUP BY h.wrestler_id
"""


MATCH_CHANGES_SQL = f"""
WITH newest AS (SELECT wrestler_id, season, max(fetched_at) AS fetched_at FROM match_updates GROUP BY ALL),
both_tables AS (
  SELECT {MATCH_COLS_SQL}, 1 AS b, 0 AS a FROM match_results
  UNION ALL SELECT {MATCH_COLS_SQL}, 0, 1 FROM match_results m
    WHERE NOT EXISTS (SELECT 1 FROM newest n WHERE n.wrestler_id = m.wrestler_id AND n.season = m.season)
  UNION ALL SELECT {MATCH_COLS_SQL}, 0, 1 FROM match_updates SEMI JOIN newest USING (wrestler_id, season, fetched_at))
SELECT {MATCH_COLS_SQL}, sum(b)::bigint AS copies_before, sum(a)::bigint AS copies_after
FROM both_tables GROUP BY ALL HAVING sum(a) <> sum(b)
"""


def oracle_statements() -> dict[str, str]:
    """Job name -> DuckDB statement over the stored tables."""
    return {
        "parse_season_date": SEASON_DATE_SQL,
        "roll_season_year": ROLLED_DATE_SQL,
        "season_label": SEASON_LABEL_SQL,
        "prepare_matches": PREPARED_MATCHES_SQL,
        "sort_chronological": PREPARED_MATCHES_SQL + " ORDER BY match_date, wrestler_id, seq",
        "row_index": ROW_INDEX_SQL,
        "latest_match_anchor": LATEST_MATCH_ANCHOR_SQL,
        "history_before": HISTORY_BEFORE_SQL,
        "last_n_matches": LAST_N_MATCHES_SQL,
        "result_type_counts": RESULT_TYPE_COUNTS_SQL,
        "win_rate": feature_columns_sql("career_win_rate"),
        "bonus_rate": feature_columns_sql("bonus_rate"),
        "bonus_win_rate": feature_columns_sql("bonus_win_rate"),
        "win_streak": feature_columns_sql("CAST(win_streak AS BIGINT) AS win_streak"),
        "loss_streak": feature_columns_sql("CAST(loss_streak AS BIGINT) AS loss_streak"),
        "recent_performance": feature_columns_sql(
            "recent_win_rate_5, recent_win_rate_10, recent_bonus_rate, recent_count, recent_momentum"
        ),
        "weighted_win_rate": feature_columns_sql("weighted_recent_performance"),
        "rest_days": feature_columns_sql("CAST(days_since_last_match AS BIGINT) AS days_since_last_match"),
        "season_form": feature_columns_sql("CAST(matches_this_season AS BIGINT) AS matches_this_season, season_win_rate"),
        "head_to_head": feature_columns_sql("CAST(h2h_matches AS BIGINT) AS h2h_matches, h2h_win_rate, h2h_last_result"),
        "opponent_rate_at_match": feature_columns_sql("opponent_rate, opponent_rows"),
        "opponent_rate_at_cutoff": OPPONENT_RATE_AT_CUTOFF_SQL,
        "opponent_avg_strength": feature_columns_sql("opponent_avg_win_rate"),
        "strength_of_schedule": feature_columns_sql("strength_of_schedule"),
        "performance_vs_strong": feature_columns_sql("performance_vs_strong"),
        "performance_vs_strong_compat": feature_columns_sql("performance_vs_strong_compat AS performance_vs_strong"),
        "opponent_recent_form": feature_columns_sql("opponent_recent_win_rate, form_differential"),
        "match_features": MATCH_FEATURES_TABLE_SQL,
        "form_report": FORM_REPORT_SQL,
        "form_as_of": FORM_AS_OF_SQL,
        "recent_form_n": RECENT_FORM_SQL,
        "match_changes": MATCH_CHANGES_SQL,
        "head_to_head_pairs": HEAD_TO_HEAD_PAIRS_SQL,
        "team_season_trends": TEAM_SEASON_TRENDS_SQL,
        "wrestler_directory": WRESTLER_DIRECTORY_SQL,
        "weighted_win_rate_custom": WEIGHTED_RATE_CUSTOM_SQL,
        "opponent_strength_summary": OPPONENT_STRENGTH_SUMMARY_SQL,
        "dedup_matches": DEDUP_MATCHES_SQL,
        "drop_incomplete": DROP_INCOMPLETE_SQL,
        "union_matches": UNION_MATCHES_SQL,
        "count_duplicates": COUNT_DUPLICATES_SQL,
        "profile_columns": PROFILE_COLUMNS_SQL,
        "coverage_counts": COVERAGE_COUNTS_SQL,
        "upsert_wrestler_seasons": UPSERT_WRESTLER_SEASONS_SQL,
        "stream_coverage_counts": COVERAGE_COUNTS_SQL,
        "stream_match_upserts": UPSERT_WRESTLER_SEASONS_SQL,
        "stream_match_features": MATCH_FEATURES_TABLE_SQL,
    }
