"""DuckDB reference queries that the tests use to verify the results of the NPS Spark jobs."""

from quayline.plans.sessions.sql import ACTIVITY_SQL

SCORE_COLUMNS_SQL = """
count(*) AS answers, count(*) FILTER (score >= 9) AS promoters,
count(*) FILTER (score <= 6) AS detractors, 100 * (promoters - detractors) / answers AS nps
"""

SUMMARY_COLUMNS_SQL = """
CAST(100 * promoters / answers AS FLOAT) AS positive,
CAST(100 * detractors / answers AS FLOAT) AS negative, CAST(round(nps) AS INT) AS nps
"""

_UPSERT_DAYS_SQL = """
SELECT * EXCLUDE (incoming)
FROM (SELECT *, false AS incoming FROM nps_warehouse
      UNION ALL
      SELECT *, true FROM nps WHERE CAST(created_at AS DATE) BETWEEN '{first}' AND '{last}')
QUALIFY row_number() OVER (PARTITION BY id
    ORDER BY created_at DESC, incoming DESC, score DESC, userid DESC, remark DESC) = 1
"""

NPS_REPLICATE_APPEND_SQL = "SELECT * FROM nps_warehouse UNION ALL SELECT * FROM nps"

NPS_REPLICATE_FULL_SQL = "SELECT * FROM nps"

NPS_REPLICATE_DAILY_SQL = _UPSERT_DAYS_SQL.format(first="2021-12-27", last="2021-12-27")

NPS_BACKFILL_RANGE_SQL = _UPSERT_DAYS_SQL.format(first="2021-12-27", last="2022-01-31")

NPS_CATCHUP_RESUME_SQL = """
SELECT logical_date, extracted_rows, inserted_ids,
       CAST((SELECT count(DISTINCT id) FROM nps_warehouse)
            + sum(inserted_ids) OVER (ORDER BY logical_date) AS BIGINT) AS target_ids,
       CASE WHEN logical_date <= DATE '2022-01-10' THEN 1 ELSE 2 END AS run_no
FROM (
    SELECT logical_date, count(id) AS extracted_rows,
           count(id) FILTER (id NOT IN (SELECT id FROM nps_warehouse)) AS inserted_ids
    FROM (SELECT DATE '2021-12-27' + CAST(range AS INT) AS logical_date FROM range(36))
    LEFT JOIN nps ON CAST(created_at AS DATE) = logical_date GROUP BY logical_date)
"""

NPS_EXPORT_BY_DAY_SQL = """
SELECT CAST(created_at AS DATE) AS created_day, count(*) AS row_count, min(id) AS min_id,
       max(id) AS max_id, max(created_at) AS last_created_at,
       count(*) FILTER (remark IS NULL) AS null_remarks,
       CAST(coalesce(sum(length(remark)), 0) AS BIGINT) AS remark_length
FROM nps GROUP BY ALL
"""

NPS_SUMMARY_BUILD_SQL = f"""
SELECT {SUMMARY_COLUMNS_SQL} FROM (SELECT {SCORE_COLUMNS_SQL} FROM nps_warehouse)
"""

NPS_REPLICATE_THEN_SUMMARIZE_SQL = f"""
SELECT answers, {SUMMARY_COLUMNS_SQL}
FROM (SELECT {SCORE_COLUMNS_SQL} FROM ({NPS_BACKFILL_RANGE_SQL}))
"""

NPS_QUERY_SNAPSHOT_SQL = """
SELECT * FROM nps_warehouse WHERE score <= 6 AND created_at >= TIMESTAMP '2021-11-27'
"""

NPS_UPSERT_CHANGES_SQL = """
SELECT id, created_at, score, userid, remark,
       CASE WHEN id NOT IN (SELECT id FROM nps_warehouse) THEN 'inserted'
            WHEN extracted_at IS NOT NULL THEN 'replaced' ELSE 'kept' END AS outcome
FROM (SELECT * FROM nps_changes UNION ALL BY NAME SELECT * FROM nps_warehouse)
QUALIFY row_number() OVER (PARTITION BY id
    ORDER BY created_at DESC, extracted_at DESC, score DESC, userid DESC, remark DESC) = 1
"""

NPS_LATEST_PER_ID_SQL = """
SELECT *, count(*) OVER (PARTITION BY id) AS stored_rows FROM nps_warehouse
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY created_at DESC, score DESC, userid DESC, remark DESC) = 1
"""

NPS_VERSION_HISTORY_SQL = """
SELECT id, CAST(row_number() OVER deliveries AS INT) AS version_no, created_at, score, userid, remark,
       extracted_at AS valid_from, lead(extracted_at) OVER deliveries AS valid_to
FROM (SELECT *, to_json(row(created_at, score, userid, remark)) AS state
      FROM (SELECT DISTINCT * FROM nps_changes)
      QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY extracted_at))
WINDOW deliveries AS (PARTITION BY id ORDER BY extracted_at)
"""

NPS_LATE_ARRIVALS_SQL = """
SELECT extracted_at, count(*) FILTER (age <= 1) AS on_time_rows,
       count(*) FILTER (age >= 2) AS late_rows, count(*) FILTER (age IS NULL) AS undated_rows,
       count(DISTINCT CAST(created_at AS DATE)) FILTER (age >= 2) AS late_days,
       CAST(max(age) AS INT) AS max_age_days
FROM (SELECT DISTINCT *, CAST(extracted_at AS DATE) - CAST(created_at AS DATE) AS age
      FROM nps_changes)
GROUP BY extracted_at
"""

NPS_REPLICA_DIFF_SQL = """
SELECT id, CASE WHEN stored_rows = 0 THEN 'missing' WHEN NOT in_source THEN 'deleted'
                WHEN equal_rows = 0 THEN 'changed' WHEN stored_rows > 1 THEN 'repeated' END
               AS problem,
       stored_rows, equal_rows
FROM (SELECT coalesce(s.id, w.id) AS id, count(s.id) > 0 AS in_source, count(w.id) AS stored_rows,
             count(*) FILTER (s.id = w.id AND to_json(s) = to_json(w)) AS equal_rows
      FROM nps s FULL JOIN nps_warehouse w ON s.id = w.id GROUP BY 1)
WHERE problem IS NOT NULL
"""

NPS_REPAIR_DRIFTED_DAYS_SQL = """
SELECT CAST(created_at AS DATE) AS created_day,
       count(*) FILTER (side = 'before') AS rows_before,
       count(*) FILTER (side = 'after') AS rows_after,
       count(*) FILTER (side = 'removed') AS rows_removed,
       count(*) FILTER (side = 'added') AS rows_added
FROM (SELECT created_at, 'before' AS side FROM nps_warehouse
      UNION ALL SELECT created_at, 'after' FROM nps
      UNION ALL SELECT created_at, 'removed' FROM (FROM nps_warehouse EXCEPT ALL FROM nps)
      UNION ALL SELECT created_at, 'added' FROM (FROM nps EXCEPT ALL FROM nps_warehouse))
GROUP BY created_day HAVING rows_removed + rows_added > 0
"""

NPS_APPLY_DELETES_SQL = "SELECT * FROM nps_warehouse SEMI JOIN nps USING (id)"

_QUOTED_FIELD_PATTERN = '"(?:[^"]|"")*"'
_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|[^",\n]*)'

WELL_QUOTED_FILES_SQL = rf"""
SELECT * FROM nps_staged_files WHERE regexp_full_match(body, '{_FIELD_PATTERN}(?:(?:,|\r?\n){_FIELD_PATTERN})*')
"""

STAGED_RECORDS_SQL = rf"""
SELECT object_id,
       TRY_CAST(regexp_extract(f[1], '^[+-]?\d+$') AS BIGINT) AS id,
       TRY_CAST(regexp_extract(f[2], '^\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?$')
                AS TIMESTAMP) AS created_at,
       TRY_CAST(regexp_extract(f[3], '^[+-]?\d+$') AS INT) AS score,
       TRY_CAST(regexp_extract(f[4], '^[+-]?\d+$') AS BIGINT) AS userid,
       f[5] AS remark,
       CASE WHEN len(f) <> 5 THEN 'bad_shape'
            WHEN id IS NULL OR (f[2] IS NULL) <> (created_at IS NULL)
              OR (f[3] IS NULL) <> (score IS NULL) OR (f[4] IS NULL) <> (userid IS NULL)
            THEN 'bad_value' END AS fault
FROM (
    SELECT object_id, list_transform(
        regexp_extract_all(record || ',', '({_FIELD_PATTERN}),', 1),
        lambda x: nullif(IF(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')) AS f
    FROM (SELECT object_id, regexp_replace(
              unnest(regexp_extract_all(body, '(?:{_QUOTED_FIELD_PATTERN}|[^"\n])+\n?')), '\r?\n$', '') AS record
          FROM ({WELL_QUOTED_FILES_SQL}))
    WHERE record <> '')
"""

NPS_STAGED_VALIDATION_SQL = f"""
SELECT object_id, coalesce(verdict, 'bad_quoting') AS verdict, records, bad_records
FROM nps_staged_files LEFT JOIN (
    SELECT f.object_id, coalesce(min(fault), 'ok') AS verdict,
           count(r.object_id) AS records, count(fault) AS bad_records
    FROM ({WELL_QUOTED_FILES_SQL}) f LEFT JOIN ({STAGED_RECORDS_SQL}) r USING (object_id)
    GROUP BY f.object_id) USING (object_id)
"""

NPS_STAGED_LOAD_SQL = f"""
SELECT * EXCLUDE (fault) FROM ({STAGED_RECORDS_SQL})
QUALIFY count(fault) OVER (PARTITION BY object_id) = 0
"""

NPS_SCORE_SQL = f"""
SELECT answers, {SUMMARY_COLUMNS_SQL} FROM (SELECT {SCORE_COLUMNS_SQL} FROM nps) WHERE answers > 0
"""

NPS_SCORE_DISTRIBUTION_SQL = """
SELECT score, count(*) AS answers, 100 * count(*) / sum(count(*)) OVER () AS "percent",
       (score BETWEEN 0 AND 10) IS TRUE AS on_scale
FROM nps GROUP BY score
"""

NPS_MONTHLY_BY_RESPONDENT_SQL = """
SELECT date, count(*) AS respondents, count(*) FILTER (vote > 0) AS promoters,
       count(*) FILTER (vote < 0) AS detractors, avg(vote) AS nps,
       1.96 * stddev_pop(vote) / sqrt(count(*)) AS margin
FROM (SELECT strftime(created_at, '%Y-%m') AS date,
             CASE WHEN score >= 9 THEN 100 WHEN score <= 6 THEN -100 ELSE 0 END AS vote
      FROM nps WHERE userid IS NOT NULL AND created_at IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY date, userid ORDER BY created_at DESC, id DESC) = 1)
GROUP BY date
"""

NPS_DAILY_TREND_SQL = f"""
SELECT *, CAST(sum(answers) OVER recent AS BIGINT) AS answers_30d,
       100 * sum(promoters - detractors) OVER recent / answers_30d AS nps_30d
FROM (SELECT CAST(created_at AS DATE) AS created_day, {SCORE_COLUMNS_SQL}
      FROM nps WHERE created_at IS NOT NULL GROUP BY created_day)
WINDOW recent AS (ORDER BY created_day RANGE INTERVAL 29 DAYS PRECEDING)
"""

NPS_BY_CHANNEL_SQL = f"""
SELECT channel, {SCORE_COLUMNS_SQL}
FROM nps ASOF LEFT JOIN (
    SELECT userid, ts, min(channel) AS channel
    FROM ({ACTIVITY_SQL}) WHERE channel IS NOT NULL GROUP BY ALL) visits
  ON nps.userid = visits.userid AND nps.created_at >= visits.ts
GROUP BY channel
"""

NPS_BY_ACTIVITY_SQL = f"""
SELECT active_days, {SCORE_COLUMNS_SQL}
FROM (
    SELECT id, score, CAST(count(day) AS INT) AS active_days
    FROM nps LEFT JOIN (SELECT DISTINCT userid, day FROM ({ACTIVITY_SQL})) days
      ON nps.userid = days.userid AND CAST(created_at AS DATE) - day BETWEEN 1 AND 30
    WHERE nps.userid IS NOT NULL AND created_at IS NOT NULL GROUP BY id, score)
GROUP BY active_days
"""
