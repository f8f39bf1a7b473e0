"""Per-wrestler summaries: the form report at each wrestler's latest match
day, form as of a chosen date, and per-season schedule summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takedown.operators.asof import with_states_before
from takedown.operators.history import STABLE_DIGITS, WID, day_features, day_summaries, timeline
from takedown.operators.opponents import rate_of
from takedown.session import staged

REPORT_COLUMNS = [
    "wrestler_id",
    "cutoff_date",
    "n_history",
    "win_streak",
    "loss_streak",
    "career_win_rate",
    "recent_win_rate",
    "recent_bonus_rate",
    "recent_count",
    "bonus_rate",
    "weighted_win_rate",
    "strength_of_schedule",
    "performance_vs_strong",
]

# Columns of the per-day table that make up a wrestler's own form.
OWN_FORM = {
    "n_hist": "n_history",
    "win_streak": "win_streak",
    "loss_streak": "loss_streak",
    "career_win_rate": "career_win_rate",
    "recent_win_rate_5": "recent_win_rate",
    "recent_bonus_rate": "recent_bonus_rate",
    "recent_count": "recent_count",
    "bonus_rate": "bonus_rate",
    "weighted_recent_performance": "weighted_win_rate",
}

EMPTY_VALUES = {
    "n_history": 0,
    "win_streak": 0,
    "loss_streak": 0,
    "career_win_rate": 0.5,
    "recent_win_rate": 0.5,
    "recent_bonus_rate": 0.0,
    "recent_count": 0,
    "bonus_rate": 0.0,
    "weighted_win_rate": 0.5,
    "strength_of_schedule": 0.5,
    "performance_vs_strong": 0.5,
}


def summarize_at(tl: DataFrame, history: DataFrame, cutoffs: DataFrame, threshold: float = 0.4) -> DataFrame:
    """One summary row per wrestler with at least one row before its cut-off.

    ``cutoffs`` holds (wrestler_id, cut_day), ``history`` the rows of ``tl`` before
    their wrestler's cut-off, with ``cut_day``.  The per-day table is computed
    once, with an empty day at cut-offs without bouts: values going into the
    cut-off are a wrestler's own form, states after each day rate opponents.
    The schedule strength rates every history opponent as of the cut-off; the
    strong-opponent rate uses each opponent's rating before that history row's
    own day.
    """
    days = day_features(day_summaries(tl, cutoffs.select(WID, F.col("cut_day").alias("day"))))
    # Own form is stored for the cut-offs only.
    form = [F.when(F.col("asked"), F.col(c)).alias(name) for c, name in OWN_FORM.items()]
    states = staged(days.select(WID, "day", "cum_n", "cum_w", "asked", *form), "days")
    own = states.where(F.col("asked") & (F.col("n_history") > 0) & F.col(WID).isNotNull()).select(WID, *OWN_FORM.values())

    # Each history row meets its opponent's career once, for both ratings.
    rated = with_states_before(
        history.select(WID, "opponent_id", "day", "cut_day", "win"), states, ("cum_n", "cum_w"), then="day", now="cut_day")
    strong = rate_of("then.") >= F.lit(float(threshold))
    opponents = rated.groupBy(WID).agg(
        F.round(F.avg(rate_of("now.")), STABLE_DIGITS).alias("strength_of_schedule"),
        F.avg(F.when(strong, F.col("win"))).alias("performance_vs_strong"),
    )
    return own.join(opponents, WID, "left")


def _finish(summary: DataFrame) -> DataFrame:
    cols = []
    for c in REPORT_COLUMNS:
        if c in ("wrestler_id", "cutoff_date"):
            cols.append(F.col(c))
        elif c in ("n_history", "win_streak", "loss_streak", "recent_count"):
            cols.append(F.coalesce(F.col(c), F.lit(EMPTY_VALUES[c])).cast("bigint").alias(c))
        else:
            cols.append(F.coalesce(F.col(c), F.lit(EMPTY_VALUES[c])).cast("double").alias(c))
    return summary.select(*cols)


def _stored_rows(prepared: DataFrame) -> DataFrame:
    """The columns that reports depend on, written once for all branches, so
    that dates are resolved once."""
    return staged(prepared.select("seq", WID, "opponent_id", "season", "match_date", "result", "result_type"), "report-rows")


def form_report(prepared: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Every wrestler's form and opponent strength going into their latest
    match day (history = rows strictly before it)."""
    tl = timeline(_stored_rows(prepared))
    wrestlers = tl.groupBy(WID).agg(F.max("day").alias("cut_day"), F.max("match_date").alias("cutoff_date"))
    cutoffs = wrestlers.select(WID, "cut_day")
    history = tl.join(cutoffs, WID).where(F.col("day") < F.col("cut_day"))
    return _finish(wrestlers.join(summarize_at(tl, history, cutoffs, threshold), WID, "left"))


def latest_day_after(prepared: DataFrame) -> dt.date:
    """The day after the latest prepared match: "as of now"."""
    latest = prepared.agg(F.max("match_date").alias("d")).first()["d"]
    return latest + dt.timedelta(days=1)


def form_as_of(prepared: DataFrame, as_of: dt.date | None = None, threshold: float = 0.4) -> DataFrame:
    """Form of every wrestler with at least one match before ``as_of``, by
    default the day after the latest match."""
    rows = _stored_rows(prepared)
    as_of = as_of or latest_day_after(rows)
    # Neither form nor ratings look at later rows.
    history = timeline(rows.where(F.col("match_date") < F.lit(as_of))).withColumn("cut_day", F.unix_date(F.lit(as_of)))
    summary = summarize_at(history, history, history.select(WID, "cut_day").distinct(), threshold)
    return _finish(summary.withColumn("cutoff_date", F.lit(as_of)))


def opponent_strength_summary(features: DataFrame) -> DataFrame:
    """Per (wrestler, season): matches, wins, the schedule strength and
    strong-opponent rate at the season's last row, and the mean opponent
    recent form."""
    last = F.struct("match_date", "seq")
    return features.groupBy(WID, "season").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(F.when(F.col("result") == "W", F.lit(1))).alias("wins"),
        F.max_by("strength_of_schedule", last).alias("final_strength_of_schedule"),
        F.max_by("performance_vs_strong", last).alias("final_performance_vs_strong"),
        F.round(F.avg("opponent_recent_win_rate"), STABLE_DIGITS).alias("mean_opponent_recent_win_rate"),
    )
