"""Brute-force DuckDB statements that state what the jobs return.

They are written as plain inequality self-joins over the stored tables
(registered as views under their table names), so they share none of the
window or as-of logic they check.  Tests compare each job with its
statement.
"""

# Prepared matches: date resolved against the season, autumn months moved a
# year back, unresolvable dates dropped.
PREPARED_MATCHES_SQL = """
SELECT seq, season, CAST(season - 1 AS VARCHAR) || '/' || CAST(season AS VARCHAR) AS season_label,
       CAST(CASE WHEN month(sd) >= 8 THEN sd - INTERVAL 1 YEAR ELSE sd END AS DATE) AS match_date,
       event, weight_class, result, result_type, score, opponent, opponent_id, opponent_school,
       wrestler, wrestler_id, wrestler_school
FROM (SELECT *, CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}')
                     THEN try_strptime(CAST(season AS VARCHAR) || '/' || date_text, '%Y/%m/%d') END AS sd
      FROM match_results)
WHERE sd IS NOT NULL
"""

# Every own-history and opponent feature by brute force.  ``h`` pairs each
# row with each of its history rows; ``rate_at`` rates an opponent from all
# of the opponent's rows strictly before a day.
MATCH_FEATURES_SQL = (
    """
WITH p AS (
  SELECT *, CASE WHEN result = 'W' THEN 1 ELSE 0 END AS win,
         CASE WHEN result_type IN ('FALL', 'TF5', 'MD') THEN 1 ELSE 0 END AS bonus,
         row_number() OVER (PARTITION BY wrestler_id ORDER BY match_date, seq) AS pos
  FROM ("""
    + PREPARED_MATCHES_SQL
    + """)
),
n AS (
  SELECT a.seq, count(b.seq) AS n FROM p a LEFT JOIN p b
    ON b.wrestler_id = a.wrestler_id AND b.match_date < a.match_date GROUP BY a.seq
),
h AS (
  SELECT a.seq, a.match_date AS d, a.season AS a_season, a.opponent_id AS a_opp, n.n,
         b.pos, b.win, b.bonus, b.result, b.season, b.opponent_id, b.match_date
  FROM p a JOIN n USING (seq) JOIN p b
    ON b.wrestler_id = a.wrestler_id AND b.match_date < a.match_date
),
probes AS (
  SELECT DISTINCT opponent_id AS id, d FROM h
  UNION SELECT DISTINCT opponent_id, match_date FROM p
  UNION SELECT DISTINCT opponent_id, match_date FROM h
),
rate_at AS (
  SELECT pr.id, pr.d, avg(c.win) AS rate, count(c.seq) AS rows
  FROM probes pr JOIN p c ON c.wrestler_id = pr.id AND c.match_date < pr.d
  GROUP BY pr.id, pr.d
),
last5_at AS (
  SELECT pr.id, pr.d, avg(c.win) AS rate5
  FROM probes pr JOIN p c ON c.wrestler_id = pr.id AND c.match_date < pr.d
  WHERE c.pos > (SELECT count(*) FROM p c2 WHERE c2.wrestler_id = pr.id AND c2.match_date < pr.d) - 5
  GROUP BY pr.id, pr.d
),
own AS (
  SELECT seq,
    count(*) AS n_hist, avg(win) AS career, avg(bonus) AS bonus_rate,
    avg(CASE WHEN win = 1 AND bonus = 1 THEN 1 ELSE 0 END) AS bonus_win_rate,
    max(n) - coalesce(max(CASE WHEN result IS DISTINCT FROM 'W' THEN pos END), 0) AS win_streak,
    max(n) - coalesce(max(CASE WHEN result IS DISTINCT FROM 'L' THEN pos END), 0) AS loss_streak,
    avg(CASE WHEN pos > n - 5 THEN win END) AS r5,
    avg(CASE WHEN pos > n - 10 THEN win END) AS r10,
    avg(CASE WHEN pos > n - 5 THEN bonus END) AS rb5,
    CASE WHEN max(n) = 1 THEN max(win)
         ELSE round(sum(exp((pos - 1) / (n - 1.0)) * win) / sum(exp((pos - 1) / (n - 1.0))), 12) END AS weighted,
    max(date_diff('day', match_date, d)) * 0 + min(date_diff('day', match_date, d)) AS rest,
    count(*) FILTER (WHERE season = a_season) AS season_n,
    avg(win) FILTER (WHERE season = a_season) AS season_rate,
    count(*) FILTER (WHERE opponent_id = a_opp) AS h2h_n,
    avg(win) FILTER (WHERE opponent_id = a_opp) AS h2h_rate,
    arg_max(win, pos) FILTER (WHERE opponent_id = a_opp) AS h2h_last
  FROM h GROUP BY seq
),
sos AS (
  SELECT h.seq, round(avg(r.rate), 12) AS sos,
         round(avg(r.rate) FILTER (WHERE h.pos > h.n - 5), 12) AS opp_avg
  FROM h JOIN rate_at r ON r.id = h.opponent_id AND r.d = h.d GROUP BY h.seq
),
strong AS (
  SELECT h.seq, avg(h.win) FILTER (WHERE r.rate >= 0.4) AS pvs,
         count(*) FILTER (WHERE r.rate >= 0.4) AS n_strong
  FROM h LEFT JOIN rate_at r ON r.id = h.opponent_id AND r.d = h.match_date GROUP BY h.seq
)
SELECT p.seq,
  CAST(coalesce(own.win_streak, 0) AS DOUBLE) AS win_streak,
  CAST(coalesce(own.loss_streak, 0) AS DOUBLE) AS loss_streak,
  coalesce(own.r5, 0.5) AS recent_win_rate_5,
  coalesce(own.r10, 0.5) AS recent_win_rate_10,
  coalesce(own.rb5, 0.0) AS recent_bonus_rate,
  coalesce(own.weighted, 0.5) AS weighted_recent_performance,
  CAST(coalesce(own.rest, 0) AS DOUBLE) AS days_since_last_match,
  CAST(coalesce(own.season_n, 0) AS DOUBLE) AS matches_this_season,
  coalesce(own.season_rate, 0.5) AS season_win_rate,
  coalesce(own.career, 0.5) AS career_win_rate,
  coalesce(sos.opp_avg, 0.5) AS opponent_avg_win_rate,
  coalesce(sos.sos, 0.5) AS strength_of_schedule,
  coalesce(strong.pvs, 0.5) AS performance_vs_strong,
  coalesce(l5.rate5, 0.5) AS opponent_recent_win_rate,
  coalesce(own.r5, 0.5) - coalesce(l5.rate5, 0.5) AS form_differential,
  CAST(coalesce(own.h2h_n, 0) AS DOUBLE) AS h2h_matches,
  coalesce(own.h2h_rate, 0.5) AS h2h_win_rate,
  coalesce(CAST(own.h2h_last AS DOUBLE), 0.5) AS h2h_last_result,
  coalesce(own.r5, 0.5) - coalesce(own.r10, 0.5) AS recent_momentum,
  coalesce(own.bonus_rate, 0.0) AS bonus_rate,
  coalesce(own.bonus_win_rate, 0.0) AS bonus_win_rate,
  CASE WHEN coalesce(strong.n_strong, 0) > 0 THEN 0.0 ELSE 0.5 END AS performance_vs_strong_compat,
  CAST(least(coalesce(own.n_hist, 0), 5) AS BIGINT) AS recent_count,
  ra.rate AS opponent_rate, CAST(coalesce(ra.rows, 0) AS BIGINT) AS opponent_rows
FROM p LEFT JOIN own USING (seq) LEFT JOIN sos USING (seq) LEFT JOIN strong USING (seq)
LEFT JOIN last5_at l5 ON l5.id = p.opponent_id AND l5.d = p.match_date
LEFT JOIN rate_at ra ON ra.id = p.opponent_id AND ra.d = p.match_date
"""
)

MATCH_COLS_SQL = (
    "season, date_text, event, weight_class, result, result_type, score, opponent, opponent_id, "
    "opponent_school, wrestler, wrestler_id, wrestler_school"
)
PREPARED_COLS_SQL = (
    "seq, season, season_label, match_date, event, weight_class, result, result_type, score, opponent, "
    "opponent_id, opponent_school, wrestler, wrestler_id, wrestler_school"
)


def feature_columns_sql(cols: str) -> str:
    """Selected columns of :data:`MATCH_FEATURES_SQL`, keyed by seq."""
    return f"SELECT seq, {cols} FROM ({MATCH_FEATURES_SQL})"


SEASON_DATE_SQL = """
SELECT seq, CAST(CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}')
    THEN try_strptime(CAST(season AS VARCHAR) || '/' || date_text, '%Y/%m/%d') END AS DATE) AS season_date
FROM match_results
"""

ROLLED_DATE_SQL = f"""
SELECT seq, CAST(CASE WHEN month(season_date) >= 8 THEN season_date - INTERVAL 1 YEAR ELSE season_date END AS DATE)
  AS match_date
FROM ({SEASON_DATE_SQL})
"""

SEASON_LABEL_SQL = """
SELECT DISTINCT season, CAST(season - 1 AS VARCHAR) || '/' || CAST(season AS VARCHAR) AS season_label
FROM match_results
"""

ROW_INDEX_SQL = f"""
SELECT a.seq, count(b.seq) AS row_index
FROM ({PREPARED_MATCHES_SQL}) a LEFT JOIN ({PREPARED_MATCHES_SQL}) b
  ON (b.match_date, b.wrestler_id, b.seq) < (a.match_date, a.wrestler_id, a.seq)
GROUP BY a.seq
"""

LATEST_MATCH_ANCHOR_SQL = f"""
SELECT wrestler, arg_min(wrestler_id, (match_date, wrestler_id, seq)) AS wrestler_id,
       max(match_date) AS cutoff_date
FROM ({PREPARED_MATCHES_SQL}) GROUP BY wrestler
"""

HISTORY_BEFORE_SQL = f"""
SELECT p.*, c.cutoff_date FROM ({PREPARED_MATCHES_SQL}) p
JOIN (SELECT wrestler_id, max(match_date) AS cutoff_date FROM ({PREPARED_MATCHES_SQL}) GROUP BY wrestler_id) c
  USING (wrestler_id)
WHERE p.match_date < c.cutoff_date
"""

LAST_N_MATCHES_SQL = f"""
SELECT a.*, CAST(count(*) AS INTEGER) AS recent_pos FROM ({HISTORY_BEFORE_SQL}) a
JOIN ({HISTORY_BEFORE_SQL}) b ON b.wrestler_id = a.wrestler_id AND (b.match_date, b.seq) >= (a.match_date, a.seq)
GROUP BY ALL HAVING count(*) <= 5
"""

RESULT_TYPE_COUNTS_SQL = f"""
SELECT wrestler_id, result_type, count(*) AS matches FROM ({HISTORY_BEFORE_SQL})
WHERE result_type IS NOT NULL GROUP BY wrestler_id, result_type
"""

OPPONENT_RATE_AT_CUTOFF_SQL = f"""
SELECT h.seq, h.wrestler_id, h.opponent_id, h.cutoff_date,
       (SELECT avg(CASE WHEN c.result = 'W' THEN 1 ELSE 0 END) FROM ({PREPARED_MATCHES_SQL}) c
         WHERE c.wrestler_id = h.opponent_id AND c.match_date < h.cutoff_date) AS opponent_rate
FROM ({HISTORY_BEFORE_SQL}) h
"""

DEDUP_MATCHES_SQL = f"""
SELECT min(seq) AS seq, {MATCH_COLS_SQL} FROM match_results GROUP BY ALL
"""

DROP_INCOMPLETE_SQL = """
SELECT * FROM match_results WHERE
  season IS NOT NULL AND opponent_id IS NOT NULL AND wrestler_id IS NOT NULL AND
  coalesce(date_text, '') <> '' AND coalesce(event, '') <> '' AND coalesce(weight_class, '') <> '' AND
  coalesce(result, '') <> '' AND coalesce(result_type, '') <> '' AND coalesce(score, '') <> '' AND
  coalesce(opponent, '') <> '' AND coalesce(opponent_school, '') <> '' AND coalesce(wrestler, '') <> '' AND
  coalesce(wrestler_school, '') <> ''
"""

UNION_MATCHES_SQL = f"""
SELECT seq, {MATCH_COLS_SQL} FROM match_results
UNION ALL SELECT seq, {MATCH_COLS_SQL} FROM match_updates
"""

COUNT_DUPLICATES_SQL = f"""
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS duplicate_rows, count(*) AS groups
FROM (SELECT count(*) AS n FROM match_results GROUP BY {MATCH_COLS_SQL} HAVING count(*) > 1)
"""

PROFILE_COLUMNS_SQL = """
SELECT c.position, c.column_name, c.data_type, c.non_null, t.row_count FROM (
  SELECT 1 AS position, 'seq' AS column_name, 'bigint' AS data_type, count(seq) AS non_null FROM match_results
  UNION ALL SELECT 2, 'season', 'int', count(season) FROM match_results
  UNION ALL SELECT 3, 'date_text', 'string', count(date_text) FROM match_results
  UNION ALL SELECT 4, 'event', 'string', count(event) FROM match_results
  UNION ALL SELECT 5, 'weight_class', 'string', count(weight_class) FROM match_results
  UNION ALL SELECT 6, 'result', 'string', count(result) FROM match_results
  UNION ALL SELECT 7, 'result_type', 'string', count(result_type) FROM match_results
  UNION ALL SELECT 8, 'score', 'string', count(score) FROM match_results
  UNION ALL SELECT 9, 'opponent', 'string', count(opponent) FROM match_results
  UNION ALL SELECT 10, 'opponent_id', 'bigint', count(opponent_id) FROM match_results
  UNION ALL SELECT 11, 'opponent_school', 'string', count(opponent_school) FROM match_results
  UNION ALL SELECT 12, 'wrestler', 'string', count(wrestler) FROM match_results
  UNION ALL SELECT 13, 'wrestler_id', 'bigint', count(wrestler_id) FROM match_results
  UNION ALL SELECT 14, 'wrestler_school', 'string', count(wrestler_school) FROM match_results
) c, (SELECT count(*) AS row_count FROM match_results) t
"""

COVERAGE_COUNTS_SQL = """
SELECT 'team_season' AS level, season, wrestler_school, count(*) AS matches, count(DISTINCT wrestler_id) AS wrestlers
FROM match_results GROUP BY season, wrestler_school
UNION ALL
SELECT 'season', season, NULL, count(*), count(DISTINCT wrestler_id) FROM match_results GROUP BY season
UNION ALL
SELECT 'all', NULL, NULL, count(*), count(DISTINCT wrestler_id) FROM match_results
"""


# Recency weights of the custom weighted rate: in a history of n rows, the
# last ten positions i get weight i - (n - 10) + 1, older ones none.
WEIGHTED_RATE_CUSTOM_SQL = f"""
WITH p AS (SELECT *, CASE WHEN result = 'W' THEN 1 ELSE 0 END AS win,
                  row_number() OVER (PARTITION BY wrestler_id ORDER BY match_date, seq) - 1 AS i
           FROM ({PREPARED_MATCHES_SQL})),
n AS (SELECT a.seq, count(b.seq) AS n FROM p a LEFT JOIN p b
        ON b.wrestler_id = a.wrestler_id AND b.match_date < a.match_date GROUP BY a.seq),
w AS (SELECT history_size AS n, unnest(weights) AS w, generate_subscripts(weights, 1) - 1 AS i FROM recency_weights
      WHERE len(weights) = history_size AND list_aggregate(weights, 'count') = history_size)
SELECT a.seq, CASE WHEN n.n = 0 THEN 0.5 WHEN sum(w.w) > 0 THEN sum(w.w * b.win) / sum(w.w) END AS weighted_rate
FROM p a JOIN n USING (seq) LEFT JOIN p b ON b.wrestler_id = a.wrestler_id AND b.match_date < a.match_date
LEFT JOIN w ON w.n = n.n AND w.i = b.i
GROUP BY a.seq, n.n
"""

RECENT_FORM_SQL = f"""
WITH p AS (SELECT * FROM ({PREPARED_MATCHES_SQL})),
h AS (SELECT a.seq, coalesce((b.result = 'W')::int, 0) AS win, coalesce((b.result_type IN ('FALL', 'TF5', 'MD'))::int, 0) AS bonus,
             row_number() OVER (PARTITION BY a.seq ORDER BY b.match_date DESC, b.seq DESC) AS back
      FROM p a JOIN p b ON b.wrestler_id = a.wrestler_id AND b.match_date < a.match_date)
SELECT p.seq, count(h.win) AS recent_count, coalesce(avg(h.win), 0.5) AS recent_win_rate, coalesce(avg(h.bonus), 0.0) AS recent_bonus_rate
FROM p LEFT JOIN h ON h.seq = p.seq AND h.back <= 15
GROUP BY p.seq
"""
