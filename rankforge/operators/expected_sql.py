"""Plain SQL statements of what the reports return, for cross-checking.

Each constant is a self-contained SQL query (DuckDB dialect) over the
source tables registered as views under their own names. The tests run
them next to the Spark jobs and compare results. ``{as_of}`` stands for the
as-of time in Unix seconds; :func:`expected_sql` fills it in.
"""

from __future__ import annotations

# The listed combined modes and their boards, names and high-pp thresholds.
_MODES = """modes(combined_mode, rx, play_mode, board, mode_name, pp_threshold) AS (
  VALUES (0, 0, 0, 'leaderboard', 'std', 700), (1, 0, 1, 'leaderboard', 'taiko', 700),
         (2, 0, 2, 'leaderboard', 'ctb', 700), (3, 0, 3, 'leaderboard', 'mania', 600),
         (4, 1, 0, 'relaxboard', 'std', 1300), (5, 1, 1, 'relaxboard', 'taiko', 800),
         (6, 1, 2, 'relaxboard', 'ctb', 700), (8, 2, 0, 'autoboard', 'std', 500))"""

_CANDIDATES = _MODES + """,
cand AS (
  SELECT m.board, m.mode_name, coalesce(lower(u.country), 'xx') AS country, s.user_id, s.pp,
         coalesce((u.privileges & 1) <> 0 AND s.latest_pp_awarded > {as_of} - 5184000, false) AS eligible,
         u.username, u.country AS user_country
  FROM user_stats s
  JOIN modes m ON s.mode = m.combined_mode
  JOIN users u ON u.id = s.user_id
  WHERE s.pp > 0)"""

_CHANGES = _CANDIDATES + """,
changes AS (
  SELECT board, mode_name, CAST(NULL AS VARCHAR) AS country, user_id, pp,
         CASE WHEN eligible THEN 'upsert' ELSE 'delete' END AS op
  FROM cand
  UNION ALL
  SELECT board, mode_name, country, user_id, pp,
         CASE WHEN eligible THEN 'upsert' ELSE 'delete' END AS op
  FROM cand WHERE NOT eligible OR country <> 'xx')"""

_MERGED = _CHANGES + """,
merged AS (
  SELECT b.board, b.mode_name, b.country, b.user_id, b.pp FROM board_entries b
  WHERE NOT EXISTS (SELECT 1 FROM changes c
                    WHERE c.board = b.board AND c.mode_name = b.mode_name
                      AND c.country IS NOT DISTINCT FROM b.country AND c.user_id = b.user_id)
  UNION ALL
  SELECT board, mode_name, country, user_id, pp FROM changes WHERE op = 'upsert')"""

_DUE = """due AS (
  SELECT * FROM users
  WHERE frozen NOT IN (0, 1) AND frozen <= {as_of})"""

_PLAYS = """plays AS (
  SELECT DISTINCT 0 AS rx, * FROM scores
  UNION ALL SELECT DISTINCT 1 AS rx, * FROM scores_relax
  UNION ALL SELECT DISTINCT 2 AS rx, * FROM scores_ap)"""

RANK_ELIGIBILITY_SQL = "WITH " + _CANDIDATES + """
SELECT board, mode_name, country, user_id, pp, eligible FROM cand"""

GLOBAL_LEADERBOARDS_SQL = "WITH " + _CANDIDATES + """
SELECT board, mode_name, CAST(NULL AS VARCHAR) AS country, user_id, pp FROM cand WHERE eligible"""

COUNTRY_LEADERBOARDS_SQL = "WITH " + _CANDIDATES + """
SELECT board, mode_name, country, user_id, pp FROM cand WHERE eligible AND country <> 'xx'"""

LEADERBOARD_CHANGES_SQL = "WITH " + _CHANGES + """
SELECT board, mode_name, country, user_id, pp, op FROM changes"""

RECALC_RANKS_SQL = "WITH " + _MERGED + """
SELECT board, mode_name, country, user_id, pp FROM merged"""

LEADERBOARD_RANKS_SQL = """
SELECT board, mode_name, country, user_id, pp,
       row_number() OVER (PARTITION BY board, mode_name, country
                          ORDER BY pp DESC, CAST(user_id AS VARCHAR) DESC) AS rank
FROM board_entries"""

BOARD_TOP_N_SQL = "WITH " + _CANDIDATES + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY board, mode_name
                               ORDER BY pp DESC, CAST(user_id AS VARCHAR) DESC) AS r
  FROM cand WHERE eligible)
SELECT board, mode_name, CAST(r AS INTEGER) AS rank, user_id, username, user_country AS country, pp
FROM ranked WHERE r <= 10"""

COUNTRY_TOP_N_SQL = "WITH " + _CANDIDATES + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY board, mode_name, country
                               ORDER BY pp DESC, CAST(user_id AS VARCHAR) DESC) AS r
  FROM cand WHERE eligible AND country <> 'xx')
SELECT board, mode_name, country, CAST(r AS INTEGER) AS rank, user_id, username, pp
FROM ranked WHERE r <= 10"""

USER_RANK_LOOKUP_SQL = "WITH " + _CANDIDATES + """
SELECT board, mode_name, user_id, country, pp,
       row_number() OVER (PARTITION BY board, mode_name
                          ORDER BY pp DESC, CAST(user_id AS VARCHAR) DESC) AS global_rank,
       CASE WHEN country = 'xx' THEN NULL
            ELSE row_number() OVER (PARTITION BY board, mode_name, country
                                    ORDER BY pp DESC, CAST(user_id AS VARCHAR) DESC) END AS country_rank
FROM cand WHERE eligible"""

STALE_BOARD_ENTRIES_SQL = "WITH " + _MERGED + """,
clean AS (
  SELECT board, mode_name, CAST(NULL AS VARCHAR) AS country, user_id FROM cand WHERE eligible
  UNION ALL
  SELECT board, mode_name, country, user_id FROM cand WHERE eligible AND country <> 'xx')
SELECT m.board, m.mode_name, m.country, m.user_id, m.pp,
       CASE WHEN EXISTS (SELECT 1 FROM cand c WHERE c.board = m.board AND c.mode_name = m.mode_name
                                               AND c.user_id = m.user_id)
            THEN 'other_country' ELSE 'no_candidate' END AS reason
FROM merged m
WHERE NOT EXISTS (SELECT 1 FROM clean k WHERE k.board = m.board AND k.mode_name = m.mode_name
                    AND k.country IS NOT DISTINCT FROM m.country AND k.user_id = m.user_id)"""

BOARD_STATE_DIFF_SQL = "WITH " + _MERGED + """,
keyed AS (
  SELECT board, mode_name, country, user_id, pp AS old_pp, NULL::BIGINT AS new_pp FROM board_entries
  UNION ALL
  SELECT board, mode_name, country, user_id, NULL::BIGINT, pp FROM merged),
both_sides AS (
  SELECT board, mode_name, country, user_id,
         max(old_pp) AS old_pp, max(new_pp) AS new_pp,
         count(old_pp) AS in_old, count(new_pp) AS in_new
  FROM keyed GROUP BY board, mode_name, country, user_id)
SELECT board, mode_name, country, user_id,
       CASE WHEN in_new = 0 THEN 'removed' WHEN in_old = 0 THEN 'added' ELSE 'changed' END AS status,
       old_pp, new_pp
FROM both_sides
WHERE in_old = 0 OR in_new = 0 OR old_pp <> new_pp"""

BOARD_CHANGE_SUMMARY_SQL = "WITH " + _CHANGES + """
SELECT board, mode_name, CASE WHEN country IS NULL THEN 'global' ELSE 'country' END AS scope, op,
       count(*) AS changes
FROM changes GROUP BY 1, 2, 3, 4"""

UPDATE_COUNTRY_LIST_SQL = """
SELECT upper(u.country) AS country, count(*) AS user_count
FROM users u JOIN user_stats s ON s.user_id = u.id
WHERE strlen(u.country) = 2 AND upper(u.country) <> 'XX' AND (u.privileges & 1) <> 0
  AND s.latest_pp_awarded > {as_of} - 5184000
GROUP BY 1"""

COUNTRY_DISTINCT_PLAYERS_SQL = """
SELECT upper(u.country) AS country, count(DISTINCT u.id) AS players
FROM users u JOIN user_stats s ON s.user_id = u.id
WHERE strlen(u.country) = 2 AND upper(u.country) <> 'XX' AND (u.privileges & 1) <> 0
  AND s.latest_pp_awarded > {as_of} - 5184000
GROUP BY 1"""

PURGE_SUPPORTER_BADGES_SQL = """
SELECT b."user", b.badge FROM user_badges b
WHERE NOT (coalesce(b.badge IN (36, 59), false)
           AND EXISTS (SELECT 1 FROM users u WHERE u.id = b."user" AND u.donor_expire < {as_of}))"""

FIX_SUPPORTER_BADGES_SQL = """
SELECT id,
       CASE WHEN (privileges & 4) <> 0 AND donor_expire < {as_of}
            THEN privileges & ~CAST(8388612 AS BIGINT) ELSE privileges END AS privileges,
       CAST(CASE WHEN donor_expire < {as_of} THEN 0 WHEN donor_expire > {as_of} THEN 1
                 ELSE can_custom_badge END AS INTEGER) AS can_custom_badge
FROM users"""

SUPPORTER_CHANGES_SQL = """
WITH badge_counts AS (
  SELECT "user" AS uid, count(*) AS n FROM user_badges WHERE badge IN (36, 59) GROUP BY 1),
changed AS (
  SELECT u.id, u.privileges AS old_privileges,
         CASE WHEN (u.privileges & 4) <> 0 AND u.donor_expire < {as_of}
              THEN u.privileges & ~CAST(8388612 AS BIGINT) ELSE u.privileges END AS new_privileges,
         u.can_custom_badge AS old_can_custom_badge,
         CAST(CASE WHEN u.donor_expire < {as_of} THEN 0 WHEN u.donor_expire > {as_of} THEN 1
                   ELSE u.can_custom_badge END AS INTEGER) AS new_can_custom_badge,
         CASE WHEN u.donor_expire < {as_of} THEN coalesce(b.n, 0) ELSE 0 END AS badges_removed
  FROM users u LEFT JOIN badge_counts b ON b.uid = u.id)
SELECT * FROM changed
WHERE old_privileges IS DISTINCT FROM new_privileges
   OR old_can_custom_badge IS DISTINCT FROM new_can_custom_badge
   OR badges_removed > 0"""

RESTRICT_EXPIRED_FREEZES_SQL = """
SELECT id,
       CASE WHEN frozen NOT IN (0, 1) AND frozen <= {as_of} THEN privileges & ~CAST(1 AS BIGINT)
            ELSE privileges END AS privileges,
       CASE WHEN frozen NOT IN (0, 1) AND frozen <= {as_of} THEN CAST(0 AS BIGINT) ELSE frozen END AS frozen,
       CASE WHEN frozen NOT IN (0, 1) AND frozen <= {as_of} THEN CAST({as_of} AS BIGINT)
            ELSE ban_datetime END AS ban_datetime
FROM users"""

FREEZE_AUDIT_LOG_SQL = "WITH " + _DUE + """
SELECT (SELECT coalesce(max(id), 0) FROM admin_logs) + row_number() OVER (ORDER BY id) AS id,
       id AS userid,
       'has been automatically restricted due to a pending freeze.' AS text,
       CAST({as_of} AS BIGINT) AS datetime,
       '{actor}' AS through
FROM due"""

BAN_EVENTS_SQL = "WITH " + _DUE + """
SELECT 'ban' AS kind, id AS user_id, CAST(id AS VARCHAR) AS payload, CAST({as_of} AS BIGINT) AS datetime
FROM due
UNION ALL
SELECT 'notice', id, username || ' has been automatically restricted due to a pending freeze.',
       CAST({as_of} AS BIGINT)
FROM due"""

EVICT_RESTRICTED_SQL = "WITH " + _DUE + """
SELECT b.* FROM board_entries b
WHERE NOT EXISTS (
  SELECT 1 FROM due d
  WHERE d.id = b.user_id
    AND (b.country IS NULL
         OR (b.country = coalesce(lower(d.country), 'xx') AND coalesce(lower(d.country), 'xx') <> 'xx')))"""

RESTRICTION_FALLOUT_SQL = "WITH " + _DUE + """
SELECT d.id AS user_id,
       count(b.user_id) FILTER (WHERE b.country IS NULL) AS global_removed,
       count(b.user_id) FILTER (WHERE b.country = coalesce(lower(d.country), 'xx')
                                  AND coalesce(lower(d.country), 'xx') <> 'xx') AS country_removed,
       count(b.user_id) FILTER (WHERE b.country IS NOT NULL
                                  AND NOT (b.country = coalesce(lower(d.country), 'xx')
                                           AND coalesce(lower(d.country), 'xx') <> 'xx')) AS left_behind
FROM due d LEFT JOIN board_entries b ON b.user_id = d.id
GROUP BY d.id"""

ALL_PLAYS_SQL = "WITH " + _PLAYS + """
SELECT rx, id, userid, beatmap_md5, play_mode, completed, pp, time, mods, accuracy FROM plays"""

SUBMITTED_SCORE_BOUNDS_SQL = """
WITH variants(rx, score_table, id_offset) AS (
  VALUES (0, 'scores', 500000000), (1, 'scores_relax', 0), (2, 'scores_ap', 6148914691236517204)),
ids AS (
  SELECT 0 AS rx, id FROM scores UNION ALL SELECT 1, id FROM scores_relax
  UNION ALL SELECT 2, id FROM scores_ap),
per AS (SELECT rx, max(id) AS max_id, count(DISTINCT id) AS stored FROM ids GROUP BY rx)
SELECT v.score_table,
       coalesce(p.max_id + 1 - CAST(v.id_offset AS BIGINT), 0) AS submitted,
       coalesce(p.stored, 0) AS stored
FROM variants v LEFT JOIN per p ON p.rx = v.rx"""

UPDATE_SUBMITTED_SCORE_COUNTS_SQL = """
WITH variants(score_table, id_offset) AS (
  VALUES ('scores', 500000000), ('scores_relax', 0), ('scores_ap', 6148914691236517204)),
counters AS (
  SELECT table_name, max(auto_increment) AS next_id FROM table_counters
  WHERE table_schema = 'game' GROUP BY table_name)
SELECT v.score_table, c.next_id - CAST(v.id_offset AS BIGINT) AS submitted,
       CAST(c.next_id - CAST(v.id_offset AS BIGINT) AS VARCHAR) AS value
FROM variants v JOIN counters c ON c.table_name = v.score_table"""

UPDATE_TOP_PLAYS_SQL = "WITH " + _PLAYS + """,
variants(rx, score_table, whitelist_bit) AS (
  VALUES (0, 'scores', 1), (1, 'scores_relax', 2), (2, 'scores_ap', 2)),
qualified AS (
  SELECT p.rx, p.id, p.pp, u.id AS user_id, u.username,
         row_number() OVER (PARTITION BY p.rx ORDER BY p.pp DESC, p.id ASC) AS r
  FROM plays p
  JOIN users u ON u.id = p.userid
  JOIN variants v ON v.rx = p.rx
  WHERE p.play_mode = 0 AND p.completed = 3
    AND EXISTS (SELECT 1 FROM beatmaps b WHERE b.beatmap_md5 = p.beatmap_md5 AND b.ranked = 2)
    AND (u.privileges & 1) <> 0 AND (u.whitelist & v.whitelist_bit) <> 0)
SELECT v.score_table, coalesce(CAST(round_even(q.pp, 0) AS BIGINT), 0) AS pp,
       coalesce(q.user_id, 0) AS user_id, coalesce(q.username, '') AS username
FROM variants v LEFT JOIN qualified q ON q.rx = v.rx AND q.r = 1"""

RECENT_FIRST_PLACES_SQL = "WITH " + _MODES + ", " + _PLAYS + """,
joined AS (
  SELECT DISTINCT m.combined_mode, sf.rx, sf.mode, sf.beatmap_md5, sf.scoreid, sf.userid,
         u.username, u.country, b.song_name, b.beatmap_id, b.beatmapset_id,
         CAST(round_even(p.pp, 0) AS BIGINT) AS pp, p.time AS score_time, p.mods, p.accuracy
  FROM scores_first sf
  JOIN modes m ON m.rx = sf.rx AND m.play_mode = sf.mode
  JOIN users u ON u.id = sf.userid
  JOIN beatmaps b ON b.beatmap_md5 = sf.beatmap_md5
  JOIN plays p ON p.rx = sf.rx AND p.id = sf.scoreid
  WHERE (u.privileges & 3) = 3),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY combined_mode
                               ORDER BY score_time DESC, scoreid DESC, beatmap_id ASC) AS r
  FROM joined)
SELECT combined_mode, CAST(r AS INTEGER) AS position, scoreid, userid, username, country, song_name,
       beatmap_id, beatmapset_id, pp, score_time, mods, accuracy
FROM ranked WHERE r <= 10"""

HIGH_PP_PLAYS_SQL = "WITH " + _MODES + ", " + _PLAYS + """,
joined AS (
  SELECT m.combined_mode, p.id, p.userid, CAST(round_even(p.pp, 0) AS BIGINT) AS pp, p.time,
         u.username, u.country, b.song_name, b.beatmap_id, b.beatmapset_id, p.mods, p.accuracy
  FROM plays p
  JOIN modes m ON m.rx = p.rx AND m.play_mode = p.play_mode
  JOIN users u ON u.id = p.userid
  JOIN beatmaps b ON b.beatmap_md5 = p.beatmap_md5
  WHERE p.pp >= m.pp_threshold AND p.completed = 3 AND p.time > {as_of} - 86400
    AND (u.privileges & 1) <> 0 AND b.ranked IN (2, 3)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY combined_mode
                               ORDER BY time DESC, id DESC, beatmap_id ASC) AS r
  FROM joined)
SELECT combined_mode, CAST(r AS INTEGER) AS position, id, userid, pp, time, username, country,
       song_name, beatmap_id, beatmapset_id, mods, accuracy
FROM ranked WHERE r <= 10"""

_WEEKLY_COUNTS = _PLAYS + """,
weekly AS (
  SELECT b.beatmap_id, b.beatmapset_id, b.song_name, count(*) AS play_count
  FROM plays p JOIN beatmaps b ON b.beatmap_md5 = p.beatmap_md5
  WHERE p.time > {as_of} - 604800 AND b.ranked IN (2, 3)
  GROUP BY b.beatmap_id, b.beatmapset_id, b.song_name)"""

TRENDING_BEATMAPS_SQL = "WITH " + _WEEKLY_COUNTS + """,
ranked AS (
  SELECT *, row_number() OVER (ORDER BY play_count DESC, beatmap_id ASC) AS r FROM weekly)
SELECT CAST(r AS INTEGER) AS position, beatmap_id, beatmapset_id, song_name, play_count
FROM ranked WHERE r <= 10"""

REGISTERED_USERS_SQL = """
SELECT count(*) AS cnt FROM users WHERE (privileges & 1) <> 0"""

RANKED_BEATMAPS_SQL = """
SELECT count(*) AS cnt FROM beatmaps WHERE ranked IN (2, 3)"""

TOTAL_PLAYTIME_YEARS_SQL = """
SELECT CAST(coalesce(sum(s.playtime), 0) // 31536000 AS BIGINT) AS years
FROM user_stats s
WHERE EXISTS (SELECT 1 FROM users u WHERE u.id = s.user_id AND (u.privileges & 1) <> 0)"""

NEW_REGISTRATIONS_SQL = """
SELECT count(*) AS cnt FROM users
WHERE (privileges & 1) <> 0 AND register_datetime > {as_of} - 86400"""

SITE_TOTALS_SQL = """
SELECT (SELECT count(*) FROM users WHERE (privileges & 1) <> 0) AS registered_users,
       (SELECT count(*) FROM beatmaps WHERE ranked IN (2, 3)) AS ranked_beatmaps,
       (SELECT CAST(coalesce(sum(s.playtime), 0) // 31536000 AS BIGINT)
          FROM user_stats s
         WHERE EXISTS (SELECT 1 FROM users u WHERE u.id = s.user_id AND (u.privileges & 1) <> 0))
         AS total_playtime_years,
       (SELECT count(*) FROM users
         WHERE (privileges & 1) <> 0 AND register_datetime > {as_of} - 86400) AS new_registrations_24h"""

FREEZE_EXPIRED_TIMERS_SQL = "WITH " + _DUE + """
SELECT id AS user_id, username, country, privileges AS old_privileges,
       privileges & ~CAST(1 AS BIGINT) AS new_privileges
FROM due"""

STREAM_PLAY_COUNTS_SQL = """
WITH variants(rx, score_table, id_offset) AS (
  VALUES (0, 'scores', 500000000), (1, 'scores_relax', 0), (2, 'scores_ap', 6148914691236517204)),
ids AS (
  SELECT 0 AS rx, id FROM scores UNION ALL SELECT 1, id FROM scores_relax
  UNION ALL SELECT 2, id FROM scores_ap),
per AS (SELECT rx, max(id) AS max_id, count(DISTINCT id) AS plays FROM ids GROUP BY rx)
SELECT v.score_table, coalesce(p.plays, 0) AS plays,
       coalesce(p.max_id + 1 - CAST(v.id_offset AS BIGINT), 0) AS id_bound
FROM variants v LEFT JOIN per p ON p.rx = v.rx"""

STREAM_NEW_REGISTRATIONS_SQL = """
SELECT count(DISTINCT id) FILTER (WHERE register_datetime > {as_of} - 86400) AS cnt,
       count(DISTINCT id) AS registered_users
FROM users WHERE (privileges & 1) <> 0"""


FREEZE_TIMER_REPLAY_SQL = """
WITH runs AS (SELECT unnest(generate_series(CAST({t0} AS BIGINT), CAST({as_of} AS BIGINT), 1800)) AS t)
SELECT u.id AS user_id, min(r.t) AS restricted_at, u.privileges & ~CAST(1 AS BIGINT) AS privileges
FROM users u JOIN runs r ON u.frozen NOT IN (0, 1) AND u.frozen <= r.t
GROUP BY u.id, u.privileges"""

LEVEL_TOP_PLAYS_SQL = "WITH " + _PLAYS + """,
best AS (
  SELECT p.rx, p.play_mode, p.beatmap_md5, p.userid, u.username, p.id AS score_id, p.pp, p.accuracy,
         p.mods, p.time,
         row_number() OVER (PARTITION BY p.rx, p.play_mode, p.beatmap_md5, p.userid
                            ORDER BY p.pp DESC, p.id ASC) AS pick
  FROM plays p JOIN users u ON u.id = p.userid
  WHERE p.completed = 3 AND (u.privileges & 1) <> 0
    AND EXISTS (SELECT 1 FROM beatmaps b WHERE b.beatmap_md5 = p.beatmap_md5 AND b.ranked IN (2, 3))),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY rx, play_mode, beatmap_md5
                               ORDER BY pp DESC, score_id ASC) AS r
  FROM best WHERE pick = 1)
SELECT r.rx, r.play_mode, b.beatmap_id, CAST(r.r AS INTEGER) AS rank, r.score_id, r.userid, r.username,
       r.pp, r.accuracy, r.mods, r.time
FROM ranked r JOIN beatmaps b ON b.beatmap_md5 = r.beatmap_md5 AND b.ranked IN (2, 3)
WHERE r.r <= 50"""

FIRST_PLACE_COUNTS_SQL = "WITH " + _MODES + """,
held AS (
  SELECT DISTINCT m.combined_mode, sf.userid, sf.beatmap_md5
  FROM scores_first sf JOIN modes m ON m.rx = sf.rx AND m.play_mode = sf.mode
  WHERE EXISTS (SELECT 1 FROM beatmaps b WHERE b.beatmap_md5 = sf.beatmap_md5 AND b.ranked IN (2, 3))),
counts AS (
  SELECT h.combined_mode, h.userid, u.username, count(*) AS first_places
  FROM held h JOIN users u ON u.id = h.userid
  WHERE (u.privileges & 1) <> 0
  GROUP BY h.combined_mode, h.userid, u.username)
SELECT combined_mode,
       row_number() OVER (PARTITION BY combined_mode ORDER BY first_places DESC, userid ASC) AS rank,
       userid, username, first_places
FROM counts"""


PLAYER_HISTORY_SQL = "WITH " + _MODES + """,
entries AS (
  SELECT DISTINCT m.board, m.mode_name, h.user_id, h.taken_at, h.pp
  FROM user_stats_history h JOIN modes m ON m.combined_mode = h.mode
  WHERE h.pp > 0 AND h.latest_pp_awarded > h.taken_at - 5184000
    AND h.user_id IN (SELECT id FROM users WHERE (privileges & 1) <> 0)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY board, mode_name, taken_at
                               ORDER BY pp DESC, CAST(user_id AS VARCHAR) DESC) AS position
  FROM entries)
SELECT *, lag(position) OVER (PARTITION BY board, mode_name, user_id ORDER BY taken_at) AS previous_position
FROM ranked"""

PLAYER_PROFILES_SQL = "WITH " + _MODES + ", " + _PLAYS + """,
own AS (
  SELECT m.combined_mode AS mode, p.*,
         p.completed = 3 AND p.beatmap_md5 IN (SELECT beatmap_md5 FROM beatmaps WHERE ranked IN (2, 3)) AS counts
  FROM plays p JOIN modes m ON m.rx = p.rx AND m.play_mode = p.play_mode),
totals AS (SELECT userid, mode, count(*) AS plays, max(time) AS last_played FROM own GROUP BY ALL),
best AS (
  SELECT userid, mode, id AS best_scoreid, pp AS best_pp FROM own WHERE counts
  QUALIFY row_number() OVER (PARTITION BY userid, mode ORDER BY pp DESC, id) = 1),
most AS (
  SELECT userid, mode, beatmap_md5 AS most_played_md5 FROM own GROUP BY userid, mode, beatmap_md5
  QUALIFY row_number() OVER (PARTITION BY userid, mode ORDER BY count(*) DESC, beatmap_md5) = 1),
held AS (
  SELECT f.userid, m.combined_mode AS mode, count(DISTINCT f.beatmap_md5) AS first_places
  FROM scores_first f JOIN modes m ON m.rx = f.rx AND m.play_mode = f.mode GROUP BY ALL)
SELECT s.user_id, s.mode, u.username, coalesce(t.plays, 0) AS plays, t.last_played, b.best_scoreid, b.best_pp,
       o.most_played_md5, coalesce(h.first_places, 0) AS first_places
FROM user_stats s
JOIN modes m ON m.combined_mode = s.mode
JOIN users u ON u.id = s.user_id AND (u.privileges & 1) <> 0
LEFT JOIN totals t ON t.userid = s.user_id AND t.mode = s.mode
LEFT JOIN best b ON b.userid = s.user_id AND b.mode = s.mode
LEFT JOIN most o ON o.userid = s.user_id AND o.mode = s.mode
LEFT JOIN held h ON h.userid = s.user_id AND h.mode = s.mode"""

PLAYER_RETENTION_SQL = "WITH " + _PLAYS + """,
cohorts AS (
  SELECT id, register_datetime AS registered,
         CAST(floor((register_datetime + 259200) / 604800.0) AS BIGINT) * 604800 - 259200 AS cohort
  FROM users),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT c.cohort, (p.time - c.registered) // 604800 AS week, count(DISTINCT c.id) AS players, s.cohort_size
FROM plays p JOIN cohorts c ON c.id = p.userid AND p.time >= c.registered JOIN sizes s ON s.cohort = c.cohort
GROUP BY ALL"""

RECALC_PLAYER_PP_SQL = "WITH " + _MODES + ", " + _PLAYS + """,
best AS (
  SELECT p.userid, m.combined_mode AS mode, p.beatmap_md5, max(p.pp) AS pp
  FROM plays p JOIN modes m ON m.rx = p.rx AND m.play_mode = p.play_mode
  WHERE p.completed = 3 AND p.beatmap_md5 IN (SELECT beatmap_md5 FROM beatmaps WHERE ranked IN (2, 3))
  GROUP BY ALL),
placed AS (SELECT *, row_number() OVER (PARTITION BY userid, mode ORDER BY pp DESC) - 1 AS better FROM best),
totals AS (SELECT userid, mode, count(*) AS levels, sum(pp * power(0.95, better)) AS total_pp FROM placed GROUP BY ALL)
SELECT s.user_id, s.mode, coalesce(t.levels, 0) AS levels, coalesce(t.total_pp, 0.0) AS total_pp, s.pp AS old_pp
FROM user_stats s JOIN modes m ON m.combined_mode = s.mode
LEFT JOIN totals t ON t.userid = s.user_id AND t.mode = s.mode"""

REBUILD_FIRST_PLACES_SQL = "WITH " + _PLAYS + """,
holders AS (
  SELECT id AS scoreid, userid, beatmap_md5, rx, play_mode AS mode FROM plays
  WHERE completed = 3 AND userid IN (SELECT id FROM users WHERE (privileges & 1) <> 0)
    AND beatmap_md5 IN (SELECT beatmap_md5 FROM beatmaps)
  QUALIFY row_number() OVER (PARTITION BY rx, play_mode, beatmap_md5 ORDER BY pp DESC, id) = 1)
SELECT h.*, CASE
  WHEN EXISTS (FROM scores_first f WHERE f.rx = h.rx AND f.mode = h.mode AND f.beatmap_md5 = h.beatmap_md5
               AND f.scoreid = h.scoreid AND f.userid = h.userid) THEN 'kept'
  WHEN EXISTS (FROM scores_first f WHERE f.rx = h.rx AND f.mode = h.mode AND f.beatmap_md5 = h.beatmap_md5) THEN 'replaced'
  ELSE 'new' END AS status
FROM holders h"""

PURGE_INCOMPLETE_SCORES_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS score_table, count(*) FILTER (completed < 3 AND time < {{as_of}} - 86400) AS deleted,
       count(*) FILTER (NOT (completed < 3 AND time < {{as_of}} - 86400)) AS kept
FROM {table}""" for table in ("scores", "scores_relax", "scores_ap"))

DANGLING_REFERENCES_SQL = " UNION ALL ".join([f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) FILTER ({column} NOT IN (SELECT {key} FROM {target})) AS dangling_rows,
       count(DISTINCT {column}) FILTER ({column} NOT IN (SELECT {key} FROM {target})) AS dangling_values
FROM {table}""" for target, key, pointing in (
    ("users", "id", (("user_stats", "user_id"), ("user_stats_history", "user_id"), ("board_entries", "user_id"),
                     ("scores", "userid"), ("scores_relax", "userid"), ("scores_ap", "userid"),
                     ("scores_first", "userid"), ("admin_logs", "userid"), ("user_badges", '"user"'))),
    ("beatmaps", "beatmap_md5", (("scores", "beatmap_md5"), ("scores_relax", "beatmap_md5"),
                                 ("scores_ap", "beatmap_md5"), ("scores_first", "beatmap_md5"))),
) for table, column in pointing] + ["""
SELECT 'scores_first', 'scoreid', count(*), count(*) FILTER (NOT found),
       count(DISTINCT (rx, scoreid)) FILTER (NOT found)
FROM (SELECT rx, scoreid, CASE rx WHEN 0 THEN scoreid IN (SELECT id FROM scores)
                                  WHEN 1 THEN scoreid IN (SELECT id FROM scores_relax)
                                  WHEN 2 THEN scoreid IN (SELECT id FROM scores_ap) ELSE false END AS found
      FROM scores_first)"""]).replace("'\"user\"'", "'user'")


COUNTRY_TOP_PLAYERS_SQL = "WITH " + _CANDIDATES + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY board, mode_name ORDER BY pp DESC, CAST(user_id AS VARCHAR) DESC) AS global_rank
  FROM cand WHERE eligible)
SELECT country, board, mode_name, user_id, username, pp, global_rank FROM ranked WHERE country <> 'xx'
QUALIFY row_number() OVER (PARTITION BY country, board, mode_name ORDER BY global_rank) = 1"""

STALE_ENTRY_CLEANUP_SQL = "WITH " + _MERGED + """,
marked AS (
  SELECT m.*, EXISTS (SELECT 1 FROM changes c WHERE c.op = 'upsert' AND c.board = m.board AND c.mode_name = m.mode_name
                      AND c.country IS NOT DISTINCT FROM m.country AND c.user_id = m.user_id) AS fresh
  FROM merged m)
SELECT board, mode_name, country, count(*) FILTER (NOT fresh) AS removed, count(*) FILTER (fresh) AS kept
FROM marked GROUP BY board, mode_name, country"""

STATS_HISTORY_PERIODS_SQL = """
WITH runs AS (SELECT taken_at, row_number() OVER (ORDER BY taken_at) AS run FROM (SELECT DISTINCT taken_at FROM user_stats_history)),
rows AS (SELECT DISTINCT h.*, r.run FROM user_stats_history h JOIN runs r USING (taken_at)),
steps AS (
  SELECT *, coalesce(lag(run) OVER w = run - 1 AND lag(pp) OVER w = pp
                     AND lag(latest_pp_awarded) OVER w IS NOT DISTINCT FROM latest_pp_awarded, false) AS goes_on
  FROM rows WINDOW w AS (PARTITION BY user_id, mode ORDER BY run)),
periods AS (SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY user_id, mode ORDER BY run) AS period FROM steps)
SELECT user_id, mode, min(pp) AS pp, min(latest_pp_awarded) AS latest_pp_awarded,
       min(taken_at) AS valid_from, max(taken_at) AS valid_to, count(*) AS runs
FROM periods GROUP BY user_id, mode, period"""

FIRST_PLACE_HISTORY_SQL = "WITH " + _PLAYS + """,
competing AS (
  SELECT *, max(pp) OVER (PARTITION BY rx, play_mode, beatmap_md5 ORDER BY time, id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best
  FROM plays
  WHERE completed IN (2, 3) AND userid IN (SELECT id FROM users WHERE (privileges & 1) <> 0)
    AND beatmap_md5 IN (SELECT beatmap_md5 FROM beatmaps))
SELECT rx, play_mode AS mode, beatmap_md5, id AS scoreid, userid, pp, time AS taken_at,
       lag(userid) OVER turns AS previous_userid, lead(time) OVER turns AS lost_at
FROM competing WHERE best IS NULL OR pp > best
WINDOW turns AS (PARTITION BY rx, play_mode, beatmap_md5 ORDER BY time, id)"""

NEXT_LEVELS_SQL = "WITH " + _PLAYS + """,
followed AS (
  SELECT userid, beatmap_md5, lead(beatmap_md5) OVER (PARTITION BY userid ORDER BY time, rx, id) AS next_md5
  FROM plays WHERE beatmap_md5 IN (SELECT beatmap_md5 FROM beatmaps WHERE ranked IN (2, 3)))
SELECT beatmap_md5, CAST(row_number() OVER best AS INT) AS position, next_md5, players, moves
FROM (SELECT beatmap_md5, next_md5, count(DISTINCT userid) AS players, count(*) AS moves
      FROM followed WHERE next_md5 <> beatmap_md5 GROUP BY ALL)
WINDOW best AS (PARTITION BY beatmap_md5 ORDER BY players DESC, moves DESC, next_md5)
QUALIFY position <= 10"""

ACTIVE_PLAYERS_DAILY_SQL = "WITH " + _PLAYS + """,
tagged AS (SELECT CAST(play_mode + 4 * rx AS INT) AS mode, userid, time - (time % 86400 + 86400) % 86400 AS day FROM plays),
active AS (SELECT mode, userid, day, count(*) AS n FROM tagged GROUP BY ALL
           UNION ALL SELECT NULL, userid, day, count(*) FROM tagged GROUP BY ALL),
days AS (SELECT day, mode, sum(n)::BIGINT AS plays FROM active GROUP BY ALL)
SELECT d.day, d.mode, d.plays, count(DISTINCT a.userid) FILTER (a.day = d.day) AS players_1d,
       count(DISTINCT a.userid) FILTER (a.day > d.day - 7 * 86400) AS players_7d, count(DISTINCT a.userid) AS players_30d
FROM days d JOIN active a ON a.mode IS NOT DISTINCT FROM d.mode AND a.day <= d.day AND a.day > d.day - 30 * 86400
GROUP BY ALL"""


def expected_sql(sql: str, as_of: int, actor: str = "", t0: int | None = None) -> str:
    """``sql`` with the as-of time (and audit actor, replay start) filled in."""
    out = sql.replace("{as_of}", str(int(as_of))).replace("{actor}", actor.replace("'", "''"))
    if t0 is not None:
        out = out.replace("{t0}", str(int(t0)))
    return out
