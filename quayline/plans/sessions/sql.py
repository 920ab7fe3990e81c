"""Reference DuckDB SQL for the session reports, used by the tests to validate the Spark results."""

PAIRS_SQL = """
SELECT sessionid, userid, channel, ts
FROM session_timestamp JOIN user_session_channel USING (sessionid)
"""

ACTIVITY_SQL = f"""
SELECT *, CAST(ts AS DATE) AS day, CAST(date_trunc('month', ts) AS DATE) AS month,
       strftime(ts, '%Y-%m') AS date
FROM ({PAIRS_SQL}) WHERE ts IS NOT NULL AND userid IS NOT NULL
"""

MONTHLY_ACTIVE_USERS_SQL = f"""
SELECT strftime(ts, '%Y-%m') AS date, count(DISTINCT userid) AS user_count
FROM ({PAIRS_SQL}) GROUP BY ALL ORDER BY date NULLS LAST
"""

MONTHLY_ACTIVE_USERS_BY_CHANNEL_SQL = f"""
SELECT strftime(ts, '%Y-%m') AS date, channel, count(DISTINCT userid) AS user_count
FROM ({PAIRS_SQL}) GROUP BY ALL ORDER BY channel NULLS LAST, date NULLS LAST
"""

MONTHLY_ACTIVE_USERS_NULL_SAFE_SQL = """
SELECT strftime(ts, '%Y-%m') AS date_ym, count(DISTINCT userid) AS user_count
FROM session_timestamp t JOIN user_session_channel u ON t.sessionid IS NOT DISTINCT FROM u.sessionid
WHERE ts IS NOT NULL GROUP BY ALL
"""

MONTHLY_ACTIVE_USERS_INCREMENTAL_SQL = f"""
SELECT date,
       nullif(count(DISTINCT userid) FILTER (ts < TIMESTAMP '2021-12-27'), 0) AS previous_count,
       count(DISTINCT userid) AS user_count
FROM ({ACTIVITY_SQL}) GROUP BY date
"""

ACTIVE_USERS_BY_PERIOD_SQL = f"""
SELECT grain, CAST(date_trunc(grain, ts) AS DATE) AS period_start,
       count(DISTINCT userid) AS user_count, count(DISTINCT sessionid) AS session_count
FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter']) AS grain FROM ({ACTIVITY_SQL}))
GROUP BY ALL
"""

ROLLING_ACTIVE_USERS_SQL = f"""
WITH user_days AS (SELECT DISTINCT userid, day FROM ({ACTIVITY_SQL}))
SELECT activity_day,
       count(DISTINCT userid) FILTER (day = activity_day) AS users_1d,
       count(DISTINCT userid) FILTER (day > activity_day - 7) AS users_7d,
       count(DISTINCT userid) AS users_30d,
       users_1d / users_30d AS stickiness
FROM (SELECT DISTINCT day AS activity_day FROM user_days)
JOIN user_days ON day BETWEEN activity_day - 29 AND activity_day
GROUP BY activity_day
"""

ACTIVE_USER_TOTALS_SQL = f"""
SELECT CASE grouping(date, channel)
         WHEN 0 THEN 'month_channel' WHEN 1 THEN 'month' WHEN 2 THEN 'channel' ELSE 'all'
       END AS total_level,
       date, channel, count(DISTINCT userid) AS user_count
FROM ({ACTIVITY_SQL}) GROUP BY CUBE (date, channel) HAVING count(*) > 0
"""

TOP_USERS_BY_MONTH_SQL = f"""
WITH activity AS ({ACTIVITY_SQL})
SELECT date,
       CAST(row_number() OVER (PARTITION BY date ORDER BY session_count DESC, userid) AS INT) AS place,
       userid, session_count, session_count / total AS session_share
FROM (SELECT date, userid, count(DISTINCT sessionid) AS session_count FROM activity GROUP BY ALL)
JOIN (SELECT date, count(DISTINCT sessionid) AS total FROM activity GROUP BY ALL) USING (date)
QUALIFY place <= 10
"""

CHANNEL_MONTHS_SQL = f"""
SELECT channel, month, date, count(DISTINCT userid) AS users FROM ({ACTIVITY_SQL}) GROUP BY ALL
"""

CHANNEL_GROWTH_TREND_SQL = f"""
WITH months AS ({CHANNEL_MONTHS_SQL})
SELECT m.channel, m.date, m.users AS user_count, coalesce(p.users, 0) AS previous_count,
       user_count - previous_count AS user_change,
       100 * user_change / nullif(previous_count, 0) AS growth_pct
FROM months m LEFT JOIN months p
  ON p.channel IS NOT DISTINCT FROM m.channel AND p.month = m.month - INTERVAL 1 MONTH
"""

CHANNEL_TREND_SIMILARITY_SQL = f"""
WITH changes AS (SELECT * FROM ({CHANNEL_GROWTH_TREND_SQL}) WHERE previous_count > 0)
SELECT a.channel AS channel_a, b.channel AS channel_b, count(*) AS shared_months,
       CASE WHEN count(*) >= 3 AND count(DISTINCT a.user_change) > 1
                 AND count(DISTINCT b.user_change) > 1
            THEN round(corr(a.user_change, b.user_change), 6) END AS correlation
FROM changes a JOIN changes b ON a.date = b.date AND a.channel < b.channel
GROUP BY ALL
"""

CHANNEL_OVERLAP_SQL = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY date, channel) AS users
    FROM (SELECT DISTINCT date, channel, userid FROM ({ACTIVITY_SQL})))
SELECT a.date, a.channel AS channel_a, b.channel AS channel_b, count(*) AS shared_users,
       a.users AS users_a, b.users AS users_b, count(*) / (a.users + b.users - count(*)) AS overlap
FROM members a JOIN members b ON a.date = b.date AND a.userid = b.userid AND a.channel < b.channel
GROUP BY a.date, a.channel, b.channel, a.users, b.users
"""

CHANNEL_ACTIVE_USERS_PROJECTION_SQL = f"""
WITH history AS (
    SELECT channel, date_diff('month', DATE '2021-01-01', month) AS x, users
    FROM ({CHANNEL_MONTHS_SQL}) WHERE x BETWEEN 1 AND 12),
filled AS (
    SELECT g.channel, g.x, coalesce(h.users, 0) AS y
    FROM (SELECT channel, unnest(range(1, 13)) AS x FROM (SELECT DISTINCT channel FROM history)) g
    LEFT JOIN history h ON h.channel IS NOT DISTINCT FROM g.channel AND h.x = g.x)
SELECT channel, CAST(count(*) FILTER (y > 0) AS INT) AS active_months,
       round(regr_slope(y, x), 6) AS monthly_growth,
       round(regr_intercept(y, x) + 13 * regr_slope(y, x), 6) AS projected_users
FROM filled GROUP BY channel
"""

CHANNEL_USERS_MERGED_SPELLINGS_SQL = f"""
SELECT date, nullif(lower(trim(channel, ' ')), '') AS channel,
       count(DISTINCT userid) AS user_count, count(DISTINCT channel) AS spellings
FROM ({ACTIVITY_SQL}) GROUP BY 1, 2
"""

CHANNEL_TRANSITIONS_SQL = f"""
SELECT from_channel, to_channel, count(*) AS moves, count(DISTINCT userid) AS user_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_channel) AS share
FROM (SELECT userid, min(channel) AS to_channel,
             lag(min(channel)) OVER (PARTITION BY userid ORDER BY ts) AS from_channel
      FROM ({ACTIVITY_SQL}) WHERE channel IS NOT NULL GROUP BY userid, ts)
WHERE from_channel IS NOT NULL GROUP BY from_channel, to_channel
"""

USER_GROWTH_ACCOUNTING_SQL = f"""
WITH user_months AS (
    SELECT *, min(month) OVER (PARTITION BY userid) AS first_month
    FROM (SELECT DISTINCT userid, month FROM ({ACTIVITY_SQL}))),
states AS (
    SELECT coalesce(c.month, p.month + INTERVAL 1 MONTH) AS month, c.first_month,
           c.userid IS NOT NULL AS is_active, p.userid IS NOT NULL AS was_active
    FROM user_months c FULL JOIN user_months p
      ON c.userid = p.userid AND c.month = p.month + INTERVAL 1 MONTH)
SELECT strftime(month, '%Y-%m') AS date,
       count(*) FILTER (is_active) AS user_count,
       count(*) FILTER (month = first_month) AS new_users,
       count(*) FILTER (is_active AND was_active) AS retained_users,
       count(*) FILTER (month > first_month AND NOT was_active) AS returning_users,
       count(*) FILTER (NOT is_active) AS lost_users
FROM states WHERE month <= (SELECT max(month) FROM user_months) GROUP BY ALL
"""

COHORT_RETENTION_SQL = f"""
WITH activity AS ({ACTIVITY_SQL}),
users AS (
    SELECT *, count(*) OVER (PARTITION BY first_month) AS cohort_size
    FROM (SELECT userid, min(month) AS first_month FROM activity GROUP BY ALL))
SELECT strftime(first_month, '%Y-%m') AS cohort,
       CAST(date_diff('month', first_month, month) AS INT) AS months_since,
       count(DISTINCT userid) AS user_count, cohort_size, user_count / cohort_size AS retention
FROM activity JOIN users USING (userid) GROUP BY first_month, month, cohort_size
"""

USER_FIRST_LAST_CHANNEL_SQL = f"""
SELECT userid,
       min(ts) AS first_ts, first(channel ORDER BY ts, channel NULLS LAST) AS first_channel,
       max(ts) AS last_ts, first(channel ORDER BY ts DESC, channel NULLS LAST) AS last_channel,
       count(DISTINCT sessionid) AS session_count, count(DISTINCT channel) AS channel_count
FROM ({ACTIVITY_SQL}) GROUP BY userid
"""

LINKED_USER_GROUPS_SQL = """
WITH RECURSIVE links AS (
    SELECT DISTINCT a.userid AS a, b.userid AS b
    FROM user_session_channel a JOIN user_session_channel b USING (sessionid)
    WHERE a.userid <> b.userid),
labels(userid, group_id) USING KEY (userid) AS (
    SELECT DISTINCT userid, userid FROM user_session_channel WHERE userid IS NOT NULL
    UNION ALL
    SELECT links.b, min(labels.group_id)
    FROM labels JOIN links ON links.a = labels.userid
    JOIN recurring.labels known ON known.userid = links.b
    WHERE labels.group_id < known.group_id GROUP BY links.b)
SELECT userid, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
"""

SESSION_FACTS_BUILD_SQL = f"""
SELECT *, strftime(ts, '%Y-%m-%d') AS date, strftime(ts, '%Y-%m') AS date_ym FROM ({PAIRS_SQL})
"""

USER_DAYS_BUILD_SQL = f"SELECT DISTINCT day, userid, channel FROM ({ACTIVITY_SQL})"

SESSION_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY ts, sessionid, userid, channel) AS INT) AS row_no, *
FROM ({PAIRS_SQL}) QUALIFY row_no <= 5
"""

SESSION_JOIN_AUDIT_SQL = """
WITH sides AS (
    SELECT coalesce(t.sessionid, u.sessionid) AS id, coalesce(t.n, 0) AS m, coalesce(u.n, 0) AS n
    FROM (SELECT sessionid, count(*) AS n FROM session_timestamp GROUP BY ALL) t
    FULL JOIN (SELECT sessionid, count(*) AS n FROM user_session_channel GROUP BY ALL) u
      ON t.sessionid = u.sessionid)
SELECT CASE WHEN id IS NULL THEN 'null_key' WHEN n = 0 THEN 'time_only' WHEN m = 0 THEN 'user_only'
            WHEN m * n = 1 THEN 'one_to_one' ELSE 'fan_out' END AS status,
       count(id) AS sessions, CAST(sum(m) AS BIGINT) AS time_rows,
       CAST(sum(n) AS BIGINT) AS user_rows, CAST(sum(m * n) AS BIGINT) AS joined_rows
FROM sides GROUP BY ALL
"""

SESSION_LONG_RUNNING_SQL = """
SELECT sessionid, min(ts) AS first_ts, max(ts) AS last_ts, count(ts) AS time_rows,
       CAST(date_diff('month', first_ts, last_ts) + 1 AS INT) AS months_spanned
FROM session_timestamp WHERE sessionid IS NOT NULL
GROUP BY sessionid HAVING last_ts > first_ts + INTERVAL 24 HOUR
"""

SESSION_CUSTOM_LABELS_SQL = """
SELECT sessionid, ts, strftime(ts, '%Y-%m-%d') AS day_label, strftime(ts, '%Y-%m') AS month_label
FROM session_timestamp
"""
