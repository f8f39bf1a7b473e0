"""Declared schemas and column lists shared by every job.

Nothing is ever inferred: tables, CSV files and streams are read with these
schemas.
"""

from pyspark.sql import types as T

# The thirteen match columns in collection order; ``seq`` is our row key.
MATCH_COLUMNS = [
    "season",
    "date_text",
    "event",
    "weight_class",
    "result",
    "result_type",
    "score",
    "opponent",
    "opponent_id",
    "opponent_school",
    "wrestler",
    "wrestler_id",
    "wrestler_school",
]

# Original CSV headers, in the same order as MATCH_COLUMNS.
CSV_HEADERS = [
    "Season",
    "Date",
    "Event",
    "Weight Class",
    "Result",
    "Result Type",
    "Score",
    "Opponent",
    "Opponent ID",
    "Opponent School",
    "Wrestler",
    "Wrestler ID",
    "Wrestler School",
]

_MATCH_TYPES = {
    "season": T.IntegerType(),
    "opponent_id": T.LongType(),
    "wrestler_id": T.LongType(),
}


def _match_fields():
    return [T.StructField(c, _MATCH_TYPES.get(c, T.StringType()), True) for c in MATCH_COLUMNS]


MATCH_SCHEMA = T.StructType([T.StructField("seq", T.LongType(), True)] + _match_fields())

# CSV layout: the thirteen columns under their original headers, no seq.
CSV_SCHEMA = T.StructType(
    [T.StructField(h, _MATCH_TYPES.get(c, T.StringType()), True) for c, h in zip(MATCH_COLUMNS, CSV_HEADERS)]
)

MATCH_UPDATE_SCHEMA = T.StructType(
    list(MATCH_SCHEMA.fields) + [T.StructField("fetched_at", T.TimestampNTZType(), True)]
)

SITE_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType(), True),
        T.StructField("url", T.StringType(), True),
        T.StructField("html", T.StringType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("fetched_at", T.TimestampNTZType(), True),
    ]
)

TEAM_SCHEMA = T.StructType(
    [T.StructField("team_id", T.LongType(), True), T.StructField("team_slug", T.StringType(), True)]
)

TEAM_ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("team_slug", T.StringType(), True),
        T.StructField("first_season", T.IntegerType(), True),
        T.StructField("last_season", T.IntegerType(), True),
    ]
)

TABLE_SCHEMAS = {
    "match_results": MATCH_SCHEMA,
    "match_updates": MATCH_UPDATE_SCHEMA,
    "site_pages": SITE_PAGE_SCHEMA,
    "former_teams": TEAM_SCHEMA,
    "team_activity": TEAM_ACTIVITY_SCHEMA,
}

# Prepared matches: date resolved, season labelled.
PREPARED_COLUMNS = [
    "seq",
    "season",
    "season_label",
    "match_date",
    "event",
    "weight_class",
    "result",
    "result_type",
    "score",
    "opponent",
    "opponent_id",
    "opponent_school",
    "wrestler",
    "wrestler_id",
    "wrestler_school",
]

# The nineteen point-in-time features, in table order.
FEATURE_COLUMNS = [
    "win_streak",
    "loss_streak",
    "recent_win_rate_5",
    "recent_win_rate_10",
    "recent_bonus_rate",
    "weighted_recent_performance",
    "days_since_last_match",
    "matches_this_season",
    "season_win_rate",
    "career_win_rate",
    "opponent_avg_win_rate",
    "strength_of_schedule",
    "performance_vs_strong",
    "opponent_recent_win_rate",
    "form_differential",
    "h2h_matches",
    "h2h_win_rate",
    "h2h_last_result",
    "recent_momentum",
]

# Result types that count as bonus-point decisions: fall, technical fall
# (5-point) and major decision.
BONUS_TYPES = ("FALL", "TF5", "MD")

# First and last season of a full collection run (end years, inclusive).
FIRST_SEASON = 2014
LAST_SEASON = 2026

# Months from this one onward belong to the calendar year before the
# season's end year.
ROLLOVER_MONTH = 8
