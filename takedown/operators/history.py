"""Point-in-time features from a wrestler's own earlier-day history.

A row's history is the rows of the same wrestler on strictly earlier days,
in (day, seq) order; bouts on the same day never see each other.  Because
the history is the same for every bout of a day, every feature is computed
once per (wrestler, day) and joined back to the day's rows.

Work is split so that no task ever holds a whole career of rows:

* rows -> one summary row per (wrestler, day): counts, the trailing win and
  loss runs at the end of the day, the day's last ten rows, and moments of
  the win positions within the day.  A day is first summarised in parts by
  ranges of ``seq``, so even a day that holds a third of all rows is spread
  over many tasks, and its parts are then combined in order;
* windows over the summaries, partitioned by wrestler and ordered by day.
  Their partitions hold one row per match day, bounded by the calendar,
  however many rows a wrestler has;
* head-to-head values the same way per (wrestler, opponent, day).

Carries across days: running sums for counts and rates; a reset scan for
streaks (the run at the end of a day continues the previous day's run only
when every bout of the day was won); the previous days' last ten rows for
last-5 and last-10 rates; and power sums of win positions, shifted
binomially by the number of earlier rows, for the weighted rate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from takedown.schema import BONUS_TYPES

WID, OID = "wrestler_id", "opponent_id"

# Averages whose value depends on the order of floating-point additions are
# rounded to this many decimals, so results do not change with partitioning.
STABLE_DIGITS = 12

# Terms of the exponential series used for the weighted win rate; the
# truncation error is below e/17!, far under the decimals that are kept.
WEIGHT_SERIES_TERMS = 17

# Rows kept from the end of every day: enough for the last-10 window.
TAIL_ROWS = 10


def is_win(result: Column) -> Column:
    """1 when the result is exactly 'W', else 0 (null counts as not a win)."""
    return F.coalesce((result == F.lit("W")).cast("int"), F.lit(0))


def is_loss(result: Column) -> Column:
    return F.coalesce((result == F.lit("L")).cast("int"), F.lit(0))


def is_bonus(result_type: Column, bonus_types=BONUS_TYPES) -> Column:
    """1 when the result type is exactly one of the bonus codes."""
    return F.coalesce(result_type.isin(*bonus_types).cast("int"), F.lit(0))


# A day's rows are split at so many evenly spread values of seq.
SEQ_RANGES = 128


def seq_range(rows: DataFrame) -> Column:
    """The number of the range that ``seq`` lies in, of ranges that hold about
    as many rows each."""
    cuts = [i / SEQ_RANGES for i in range(1, SEQ_RANGES)]
    bounds = sorted(set(rows.agg(F.percentile_approx("seq", cuts, 10 * SEQ_RANGES)).first()[0] or []))

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        mid = (low + high) // 2
        return F.when(F.col("seq") < bounds[mid], search(low, mid)).otherwise(search(mid + 1, high))

    return search(0, len(bounds))


def timeline(prepared: DataFrame, bonus_types=BONUS_TYPES) -> DataFrame:
    """Prepared rows plus ``day`` (days since epoch), ``win``, ``loss`` and
    ``bonus`` flags, ``part``, the range of ``seq`` within the day, ``p``, the
    1-based position among the wrestler's bouts of that part in seq order, and
    ``later``, how many of that part follow."""
    part = [WID, "day", "part"]
    return (
        prepared.withColumn("day", F.unix_date("match_date"))
        .withColumn("part", seq_range(prepared))
        .withColumn("win", is_win(F.col("result")))
        .withColumn("loss", is_loss(F.col("result")))
        .withColumn("bonus", is_bonus(F.col("result_type"), bonus_types))
        .withColumn("p", F.row_number().over(Window.partitionBy(*part).orderBy("seq")))
        .withColumn("later", F.count(F.lit(1)).over(Window.partitionBy(*part)) - F.col("p"))
    )


def _last(arr: Column, k: int) -> Column:
    """The last ``k`` elements of an array (all of them when shorter)."""
    return F.slice(arr, F.greatest(F.size(arr) - k + 1, F.lit(1)), k)


def _share(arr: Column, field: str, empty: float) -> Column:
    total = F.aggregate(arr, F.lit(0), lambda acc, s: acc + s[field])
    return F.when(F.size(arr) > 0, total / F.size(arr)).otherwise(F.lit(empty))


def _rate(num: Column, den: Column, empty: float) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(empty))


def exponential_sum(c: Column, power_sums: list[Column]) -> Column:
    """The sum of exp(i c) over some positions i, as sum_k c^k / k! * P_k with
    the power sums P_k = sum of i^k."""
    total = power_sums[-1]
    for k in range(len(power_sums) - 1, 0, -1):  # Horner's scheme
        total = power_sums[k - 1] + c / F.lit(float(k)) * total
    return total


def position_weight(n: Column) -> Column:
    """The c of the weights exp(i c) in a history of ``n`` rows, from 2."""
    return F.lit(1.0) / (n - 1)


def weighted_rate_expr(n: Column, won: Column, wins: Column) -> Column:
    """Exponentially weighted win rate of a history of ``n`` rows.

    Weight of position i (0 oldest) is exp(i / (n - 1)).  ``won`` is the sum over
    won positions; that over all has the closed form expm1(n c) / expm1(c).
    One row has weight 1, an empty history gives 0.5.
    """
    c = position_weight(n)
    return (
        F.when(n == 0, F.lit(0.5))
        .when(n == 1, wins.cast("double"))
        .otherwise(F.round(won / (F.expm1(n * c) / F.expm1(c)), STABLE_DIGITS))
    )


def shifted_moments(n: str, m: str, terms: int = WEIGHT_SERIES_TERMS) -> list[Column]:
    """Power sums of positions that move up by N rows:
    sum of (N + q)^k = sum_j C(k, j) N^(k-j) m_j, from the columns ``n0``,
    ``n1``... with the powers of N and ``m0``, ``m1``... with the sums."""
    return [
        sum((F.lit(float(math.comb(k, j))) * F.col(f"{n}{k - j}") * F.col(f"{m}{j}") for j in range(k + 1)), F.lit(0.0))
        for k in range(terms)
    ]


def _powers(of: str, name: str) -> list[Column]:
    return [F.pow(F.col(of).cast("double"), F.lit(float(k))).alias(f"{name}{k}") for k in range(WEIGHT_SERIES_TERMS)]


def part_summaries(tl: DataFrame) -> DataFrame:
    """One row per (wrestler, day, part) with the part's own aggregates."""
    q = (F.col("p") - 1).cast("double")
    # Only the last rows are collected, however many there are.
    last_rows = F.when(F.col("later") < TAIL_ROWS, F.struct("p", "win", "bonus", F.col(OID).alias("opp")))
    run = lambda kind: F.count(F.lit(1)) - F.coalesce(F.max(F.when(F.col(kind) == 0, F.col("p"))), F.lit(0))
    return tl.groupBy(WID, "day", "part").agg(
        F.min("season").alias("season"),
        F.count(F.lit(1)).alias("n_part"),
        F.sum("win").alias("wins"),
        F.sum("bonus").alias("bonus"),
        F.sum(F.col("bonus") * F.col("win")).alias("bonus_wins"),
        run("win").alias("run_w"),
        run("loss").alias("run_l"),
        F.array_sort(F.collect_list(last_rows)).alias("tail"),
        *[F.sum(F.col("win") * F.pow(q, F.lit(float(j)))).alias(f"m{j}") for j in range(WEIGHT_SERIES_TERMS)],
    )


def _empty_parts(days: DataFrame, parts: DataFrame) -> DataFrame:
    """A part without rows for each of ``days``, marked as ``asked``."""
    known = {WID: F.col(WID), "day": F.col("day"), "part": F.lit(-1), "season": F.lit(None), "tail": F.array()}
    return days.select(
        *[known.get(f.name, F.lit(0)).cast(f.dataType).alias(f.name) for f in parts.schema], F.lit(True).alias("asked"))


def day_summaries(tl: DataFrame, extra_days: DataFrame | None = None) -> DataFrame:
    """One row per (wrestler, day) with the day's own aggregates, combined
    from its parts in order, and the power sums ``m0``, ``m1``... of the
    positions that its wins have in the wrestler's career.

    ``extra_days`` (wrestler_id, day) adds at most one empty day per wrestler,
    so that values going into a day without bouts (a cut-off date) can be read
    off it.  These days, with bouts or without, are marked as ``asked``, and
    ``weighted`` is what a day adds to the weighted sum of wins going into the
    wrestler's asked day: with one length of history for each wrestler, a part
    is weighted at once.  Last rows are then kept only where that day needs them.
    """
    terms = range(WEIGHT_SERIES_TERMS)
    parts = part_summaries(tl)
    if extra_days is not None:
        parts = parts.withColumn("asked", F.lit(False)).unionByName(_empty_parts(extra_days, parts))
    career = Window.partitionBy(WID).orderBy("day", "part")
    in_day = Window.partitionBy(WID, "day").orderBy("part")
    # Dealt out by wrestler once, for these windows and those over days.
    parts = parts.repartition(WID).select(
        "*",
        F.coalesce(F.sum("n_part").over(career.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.coalesce(F.sum("n_part").over(in_day.rowsBetween(1, Window.unboundedFollowing)), F.lit(0)).alias("after"),
    ).select("*", *_powers("before", "n"))
    moved = shifted_moments("n", "m")
    asked, in_tail = [], F.col("after") < TAIL_ROWS
    if extra_days is not None:
        parts = parts.withColumn("n_asked", F.max(F.when(F.col("asked"), F.col("before"))).over(Window.partitionBy(WID)).cast("double"))
        c = position_weight(F.col("n_asked"))
        weighted = F.exp(F.col("before") * c) * exponential_sum(c, [F.col(f"m{k}") for k in terms])
        earlier = (F.col("n_asked") > 1) & (F.col("before") < F.col("n_asked"))
        in_tail &= F.col("n_asked") - F.col("before") - F.col("n_part") < TAIL_ROWS
        asked = [F.max("asked").alias("asked"), F.sum(F.when(earlier, weighted).otherwise(F.lit(0.0))).alias("weighted")]

    def run(kind: str) -> Column:
        # The latest part that is not all of one kind ends the run.
        broken = F.when(F.col(kind) < F.col("n_part"), F.col("part"))
        return F.coalesce(F.max_by(F.col(kind) + F.col("after"), broken), F.sum("n_part"))

    tails = F.array_sort(F.collect_list(F.when(in_tail, F.struct("part", "tail"))))
    return parts.groupBy(WID, "day").agg(
        F.min("season").alias("season"),
        F.sum("n_part").alias("n_day"),
        F.sum("wins").alias("wins_day"),
        F.sum("bonus").alias("bonus_day"),
        F.sum("bonus_wins").alias("bonus_wins_day"),
        run("run_w").alias("trail_w"),
        run("run_l").alias("trail_l"),
        _last(F.flatten(F.transform(tails, lambda t: t["tail"])), TAIL_ROWS).alias("tail"),
        # Shifted within the sums: as columns of one projection this took longer.
        *[F.sum(F.when(F.col("before") == 0, F.col(f"m{k}")).otherwise(moved[k])).alias(f"m{k}") for k in terms],
        *asked,
    )


def day_features(days: DataFrame) -> DataFrame:
    """Values going into every (wrestler, day) and states after it.

    Going into the day: n_hist, wins_hist, career_win_rate, bonus_rate,
    bonus_win_rate, win_streak, loss_streak, recent_win_rate_5,
    recent_win_rate_10, recent_bonus_rate, recent_count, recent_momentum,
    weighted_recent_performance, days_since_last_match, matches_this_season,
    season_win_rate, last_opponents (the last five history opponents).
    After the day: cum_n, cum_w, last5_rate.

    If some days are marked as ``asked``, the mark is kept, and values over last
    rows and the weighted rate hold for these days only; last5_rate is null.
    """
    d = Window.partitionBy(WID).orderBy("day")
    before = d.rowsBetween(Window.unboundedPreceding, -1)
    upto = d.rowsBetween(Window.unboundedPreceding, 0)
    asked = "asked" in days.columns
    sums = ["weighted"] if asked else [f"m{k}" for k in range(WEIGHT_SERIES_TERMS)]

    def hist(col: str) -> Column:
        return F.coalesce(F.sum(col).over(before), F.lit(0))

    step1 = days.select(
        "*",
        hist("n_day").alias("n_hist"),
        hist("wins_day").alias("wins_hist"),
        hist("bonus_day").alias("bonus_hist"),
        hist("bonus_wins_day").alias("bonus_wins_hist"),
        F.sum("n_day").over(upto).alias("cum_n"),
        F.sum("wins_day").over(upto).alias("cum_w"),
        F.lag("day").over(d).alias("last_day"),
        # One day more than needed, as one of them can be an added empty day.
        F.flatten(F.collect_list("tail").over(d.rowsBetween(-TAIL_ROWS - 1, -1))).alias("prev_rows"),
        F.flatten(F.collect_list("tail").over(d.rowsBetween(-5, 0))).alias("rows_upto"),
    )

    def streak_end(trail: str) -> Column:
        # The run at the end of the day: the day's own trailing run, plus the
        # runs of the days back to (and including the trailing run of) the
        # latest day that was not all of one kind.
        broken = F.col(trail) < F.col("n_day")
        at = F.when(broken, F.col("day"))
        last_break_cum = F.max_by(F.col("cum_n"), at).over(upto)
        last_break_run = F.max_by(F.col(trail), at).over(upto)
        return F.when(last_break_cum.isNull(), F.col("cum_n")).otherwise(
            last_break_run + F.col("cum_n") - last_break_cum
        )

    step2 = step1.select(
        "*",
        streak_end("trail_w").alias("_ws_end"),
        streak_end("trail_l").alias("_ls_end"),
        *[F.coalesce(F.sum(s).over(before), F.lit(0.0)).alias(f"{s}_hist") for s in sums],
    )
    n = F.col("n_hist").cast("double")
    won = F.col("weighted_hist") if asked else exponential_sum(position_weight(n), [F.col(f"{s}_hist") for s in sums])
    weighted = weighted_rate_expr(n, won, F.col("wins_hist"))
    season_before = Window.partitionBy(WID, "season").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    season_n = F.coalesce(F.sum("n_day").over(season_before), F.lit(0))
    season_w = F.coalesce(F.sum("wins_day").over(season_before), F.lit(0))
    last5, last10 = _last(F.col("prev_rows"), 5), _last(F.col("prev_rows"), 10)
    r5 = _share(last5, "win", 0.5)
    r10 = _share(last10, "win", 0.5)
    out = step2.select(
        WID,
        "day",
        "season",
        F.col("n_hist").cast("bigint").alias("n_hist"),
        F.col("wins_hist").cast("bigint").alias("wins_hist"),
        _rate(F.col("wins_hist"), F.col("n_hist"), 0.5).alias("career_win_rate"),
        _rate(F.col("bonus_hist"), F.col("n_hist"), 0.0).alias("bonus_rate"),
        _rate(F.col("bonus_wins_hist"), F.col("n_hist"), 0.0).alias("bonus_win_rate"),
        F.coalesce(F.lag("_ws_end").over(d), F.lit(0)).cast("bigint").alias("win_streak"),
        F.coalesce(F.lag("_ls_end").over(d), F.lit(0)).cast("bigint").alias("loss_streak"),
        r5.alias("recent_win_rate_5"),
        r10.alias("recent_win_rate_10"),
        _share(last5, "bonus", 0.0).alias("recent_bonus_rate"),
        F.least(F.col("n_hist"), F.lit(5)).cast("bigint").alias("recent_count"),
        (r5 - r10).alias("recent_momentum"),
        (F.when(F.col("asked"), weighted) if asked else weighted).alias("weighted_recent_performance"),
        F.coalesce(F.col("day") - F.col("last_day"), F.lit(0)).cast("bigint").alias("days_since_last_match"),
        season_n.cast("bigint").alias("matches_this_season"),
        _rate(season_w, season_n, 0.5).alias("season_win_rate"),
        F.transform(_last(F.col("prev_rows"), 5), lambda s: s["opp"]).alias("last_opponents"),
        F.col("cum_n").cast("bigint").alias("cum_n"),
        F.col("cum_w").cast("bigint").alias("cum_w"),
        (F.lit(None).cast("double") if asked else _share(_last(F.col("rows_upto"), 5), "win", 0.5)).alias("last5_rate"),
        *(["asked"] if asked else []),
    )
    return out


def head_to_head_features(tl: DataFrame) -> DataFrame:
    """(wrestler_id, opponent_id, day, h2h_matches, h2h_win_rate,
    h2h_last_result) going into every day the pair met, from one summary
    row per (wrestler, opponent, day)."""
    pair_days = tl.groupBy(WID, OID, "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("win").alias("w"),
        F.max_by("win", "seq").alias("last_win"),
    )
    w = Window.partitionBy(WID, OID).orderBy("day")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    n = F.coalesce(F.sum("n").over(before), F.lit(0))
    return pair_days.select(
        WID,
        OID,
        "day",
        n.cast("bigint").alias("h2h_matches"),
        _rate(F.sum("w").over(before), n, 0.5).alias("h2h_win_rate"),
        F.coalesce(F.lag("last_win").over(w).cast("double"), F.lit(0.5)).alias("h2h_last_result"),
    )


OWN_FEATURES = [
    "n_hist",
    "career_win_rate",
    "bonus_rate",
    "bonus_win_rate",
    "win_streak",
    "loss_streak",
    "recent_win_rate_5",
    "recent_win_rate_10",
    "recent_bonus_rate",
    "recent_count",
    "recent_momentum",
    "weighted_recent_performance",
    "days_since_last_match",
    "matches_this_season",
    "season_win_rate",
]


def own_history_features(tl: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Every row of a :func:`timeline` with its own-history features (see
    :func:`day_features`) and head-to-head values.  ``days`` may pass a
    precomputed :func:`day_features` table."""
    if days is None:
        days = day_features(day_summaries(tl))
    return with_head_to_head(tl.join(days.select(WID, "day", *OWN_FEATURES), [WID, "day"]), tl)


def with_head_to_head(rows: DataFrame, tl: DataFrame) -> DataFrame:
    """Rows with their head-to-head values; a row without an opponent ID has
    no earlier meetings (0, 0.5, 0.5)."""
    h2h = head_to_head_features(tl)
    return (
        rows.join(h2h, [WID, OID, "day"], "left")
        .withColumn("h2h_matches", F.coalesce("h2h_matches", F.lit(0).cast("bigint")))
        .withColumn("h2h_win_rate", F.coalesce("h2h_win_rate", F.lit(0.5)))
        .withColumn("h2h_last_result", F.coalesce("h2h_last_result", F.lit(0.5)))
    )


STATE_COLUMNS = [WID, "day", "cum_n", "cum_w", "last5_rate"]


def day_states(days: DataFrame) -> DataFrame:
    """(wrestler_id, day, cum_n, cum_w, last5_rate): state after each day."""
    return days.select(*STATE_COLUMNS)


# Positions of a history that one row of the weighted sums covers.
BLOCK = 256


def history_positions(tl: DataFrame, days: DataFrame) -> DataFrame:
    """Rows with ``i``, their 0-based position in their wrestler's history."""
    parts = tl.groupBy(WID, "day", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy(WID, "day").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(WID, "day", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    starts = starts.join(days.select(WID, "day", "n_hist"), [WID, "day"])
    return tl.join(starts, [WID, "day", "part"]).withColumn("i", F.col("n_hist") + F.col("before") + F.col("p") - 1)


def weighted_rate_custom(tl: DataFrame, weights: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """(seq, weighted_rate) with caller weights ``(n, i, w)`` by position.

    Matches of one day share their history, so each (wrestler, day) is
    evaluated once.  Both the won positions of a wrestler and the weights of a
    history size are packed in blocks, so a history of n rows takes n / BLOCK
    rows.  Empty history gives 0.5; missing or zero-sum weights give null.
    """
    if days is None:
        days = day_features(day_summaries(tl))
    block, place = lambda i: F.floor(F.col(i) / BLOCK).alias("block"), lambda i: (F.col(i) % BLOCK).cast("int")
    won = history_positions(tl, days).where("win = 1").groupBy(WID, block("i")).agg(F.collect_list(place("i")).alias("won"))
    one_each = weights.where("i >= 0 and i < n").groupBy(F.col("n").cast("bigint").alias("n"), F.col("i").cast("bigint").alias("i")).agg(F.sum("w").cast("double").alias("w"))
    packed = one_each.groupBy("n", block("i")).agg(
        F.sum("w").alias("total"), F.map_from_entries(F.collect_list(F.struct(place("i"), "w"))).alias("by_place"))
    packed = packed.select("n", "block", "total", F.transform(F.sequence(F.lit(0), F.lit(BLOCK - 1)), lambda j: F.col("by_place")[j]).alias("w"))
    won_weight = F.aggregate("won", F.lit(0.0), lambda total, at: total + F.coalesce(F.get("w", at), F.lit(0.0)))
    sums = (
        days.select(WID, "day", F.col("n_hist").alias("n"))
        .join(packed, "n")
        .join(won, [WID, "block"], "left")
        .groupBy(WID, "day")
        .agg(F.sum(F.coalesce(won_weight, F.lit(0.0))).alias("num"), F.sum("total").alias("den"))
    )
    by_day = days.select(WID, "day", "n_hist").join(sums, [WID, "day"], "left").select(
        WID, "day", F.when(F.col("n_hist") == 0, F.lit(0.5)).when(F.col("den") > 0, F.col("num") / F.col("den")).alias("weighted_rate"))
    return tl.select("seq", WID, "day").join(by_day, [WID, "day"]).select("seq", "weighted_rate")


def listed_weights(lists: DataFrame) -> DataFrame:
    """The weight table ``(n, i, w)`` from one list of weights per history
    size.  A list of another length, or with a missing weight, is left out as
    a whole."""
    w = F.col("weights")
    whole = lists.where((F.size(w) == F.col("history_size")) & F.forall(w, lambda x: x.isNotNull()))
    return whole.select(F.col("history_size").alias("n"), F.posexplode(w).alias("i", "w"))


def recent_form(prepared: DataFrame, n: int) -> DataFrame:
    """Win and bonus rates over the last ``n`` earlier-day matches, for any
    ``n`` from 1: ``(seq, recent_count, recent_win_rate, recent_bonus_rate)``.

    Running totals at a wrestler's position p and p - n differ by what lies
    between, so a join on the position replaces a window of ``n`` rows.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    rows = timeline(prepared).select("seq", WID, "day", "part", "win", "bonus")
    part, totals = [WID, "day", "part"], {"n": F.lit(1), "w": F.col("win"), "b": F.col("bonus")}
    earlier = Window.partitionBy(WID).orderBy("day", "part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*part).agg(*[F.sum(c).alias(name) for name, c in totals.items()])
    parts = parts.select(*part, *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}0") for name in totals])
    days = parts.groupBy(WID, "day").agg(*[F.min(f"{name}0").alias(f"{name}0") for name in totals])
    in_part = Window.partitionBy(*part).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    at = rows.select(*part, *[F.sum(c).over(in_part).alias(name) for name, c in totals.items()]).join(parts, part).select(
        WID, (F.col("n0") + F.col("n")).alias("place"), (F.col("w0") + F.col("w")).alias("w1"), (F.col("b0") + F.col("b")).alias("b1"))
    form = days.withColumn("place", F.col("n0") - n).join(at, [WID, "place"], "left")
    count = F.least("n0", F.lit(n))
    share = lambda total, before, empty: F.when(count == 0, F.lit(empty)).otherwise((F.col(total) - F.coalesce(before, F.lit(0))) / count)
    form = form.select(WID, "day", count.alias("recent_count"), share("w0", "w1", 0.5).alias("recent_win_rate"), share("b0", "b1", 0.0).alias("recent_bonus_rate"))
    return rows.select("seq", WID, "day").join(form, [WID, "day"]).select("seq", "recent_count", "recent_win_rate", "recent_bonus_rate")
