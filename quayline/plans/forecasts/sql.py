"""Reference DuckDB SQL for the forecast results, used by the tests to verify the Spark jobs."""

DECODED_RESPONSES_SQL = """
SELECT *, CAST(len(daily) AS INT) AS entries,
       CAST(len(list_filter(daily, lambda e: NOT coalesce(
           json_type(e, '$.dt') IN ('BIGINT', 'UBIGINT')
           AND json_type(e, '$.temp.day') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           AND json_type(e, '$.temp.min') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           AND json_type(e, '$.temp.max') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false))) AS INT)
           AS bad_entries,
       CASE WHEN coalesce(body, '') = '' THEN 'no_body'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN daily IS NULL THEN 'no_daily' WHEN entries = 0 THEN 'empty_daily'
            WHEN bad_entries > 0 THEN 'bad_entry' ELSE 'ok' END AS verdict
FROM (
    SELECT *, CASE WHEN json_type(document, '$.daily') = 'ARRAY'
                   THEN json_extract(document, '$.daily[*]') END AS daily
    FROM (SELECT *, TRY_CAST(body AS JSON) AS document FROM forecast_responses))
"""

ENTRIES_SQL = f"""
SELECT response_id, CAST(place - 1 AS INT) AS pos, location_id, fetched_at,
       make_timestamp(CAST(entry -> '$.dt' AS BIGINT) * 1000000) AS instant,
       CAST(instant AS DATE) AS date,
       CAST(entry -> '$.temp.day' AS DOUBLE) AS temp,
       CAST(entry -> '$.temp.min' AS DOUBLE) AS min_temp,
       CAST(entry -> '$.temp.max' AS DOUBLE) AS max_temp
FROM (SELECT response_id, location_id, fetched_at,
             unnest(daily) AS entry, generate_subscripts(daily, 1) AS place
      FROM ({DECODED_RESPONSES_SQL}) WHERE verdict = 'ok')
"""

VERSIONS_SQL = f"SELECT * FROM ({ENTRIES_SQL}) WHERE pos > 0"

NEWEST_USABLE_SQL = f"""
SELECT location_id, response_id FROM ({DECODED_RESPONSES_SQL}) WHERE verdict = 'ok'
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY fetched_at DESC, response_id DESC) = 1
"""

FORECAST_RESPONSE_VALIDATION_SQL = f"""
SELECT response_id, verdict, entries, bad_entries FROM ({DECODED_RESPONSES_SQL})
"""

FORECAST_JSON_INGEST_SQL = f"SELECT * EXCLUDE (instant) FROM ({ENTRIES_SQL})"

FORECAST_REFRESH_SQL = f"""
WITH newest AS ({NEWEST_USABLE_SQL})
SELECT * FROM weather_forecast ANTI JOIN newest USING (location_id)
UNION ALL
SELECT location_id, date, temp, min_temp, max_temp, fetched_at
FROM ({VERSIONS_SQL}) SEMI JOIN newest USING (response_id)
"""

FORECAST_CLONE_WITH_DEFAULTS_SQL = f"""
SELECT * FROM weather_forecast
UNION ALL
SELECT location_id, date, temp, min_temp, max_temp, TIMESTAMP '2021-12-15 00:01:00'
FROM ({VERSIONS_SQL}) SEMI JOIN ({NEWEST_USABLE_SQL}) USING (response_id)
"""

FORECAST_VERSION_RANK_SQL = f"""
SELECT location_id, date,
       row_number() OVER (PARTITION BY location_id, date ORDER BY created_at DESC,
           response_id DESC, pos DESC, temp DESC, min_temp DESC, max_temp DESC) AS seq,
       temp, min_temp, max_temp, created_at, response_id
FROM (SELECT *, fetched_at AS created_at FROM ({VERSIONS_SQL})
      UNION ALL BY NAME SELECT * FROM weather_forecast)
"""

FORECAST_MERGE_SQL = f"""
SELECT location_id, date, temp, min_temp, max_temp, TIMESTAMP '2021-12-15 00:01:00' AS created_at
FROM ({FORECAST_VERSION_RANK_SQL}) WHERE seq = 1
"""

FORECAST_ZONED_LOAD_SQL = f"""
WITH zoned AS (
    SELECT versions.* REPLACE (
        CAST(timezone(coalesce(zones.name, 'Asia/Seoul'), timezone('UTC', instant)) AS DATE) AS date)
    FROM ({VERSIONS_SQL}) versions LEFT JOIN forecast_locations USING (location_id)
    LEFT JOIN pg_timezone_names() zones ON zones.name = time_zone)
SELECT location_id, date, temp, min_temp, max_temp, TIMESTAMP '2021-12-15 00:01:00' AS created_at
FROM (SELECT *, fetched_at AS stamp FROM zoned
      UNION ALL BY NAME SELECT *, created_at AS stamp FROM weather_forecast)
QUALIFY row_number() OVER (PARTITION BY location_id, date
    ORDER BY stamp DESC, response_id DESC, pos DESC, temp DESC, min_temp DESC, max_temp DESC) = 1
"""

FORECAST_LINE_BATCHES_LOAD_SQL = r"""
WITH typed AS (
    SELECT batch_id, place, location_id, handed_at AS created_at, string_split(line, ',') AS fields,
           TRY_CAST(fields[1] AS DATE) AS date, TRY_CAST(fields[2] AS DOUBLE) AS temp,
           TRY_CAST(fields[3] AS DOUBLE) AS min_temp, TRY_CAST(fields[4] AS DOUBLE) AS max_temp,
           regexp_full_match(line, '\d{4}/\d\d/\d\d(,[-+.\deE]+){3}') AS well_formed
    FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM forecast_line_batches)
    WHERE place > 1 AND line IS DISTINCT FROM ''),
accepted AS (
    SELECT * FROM typed
    QUALIFY bool_and(coalesce(well_formed AND isfinite(date) AND isfinite(temp) AND isfinite(min_temp)
                              AND isfinite(max_temp), false)) OVER (PARTITION BY batch_id))
SELECT location_id, date, temp, min_temp, max_temp, created_at
FROM (FROM accepted UNION ALL BY NAME FROM weather_forecast)
QUALIFY row_number() OVER (PARTITION BY location_id, date
    ORDER BY created_at DESC, batch_id DESC, place DESC, temp DESC, min_temp DESC, max_temp DESC) = 1
"""

FORECAST_REQUEST_URLS_SQL = r"""
SELECT location_id,
       CASE WHEN problem IS NULL THEN format(
           base_url.replace('{lat}', '{0}').replace('{lon}', '{1}')
                   .replace('{skip_blocks}', '{2}').replace('{api_key}', 'HIDDEN'),
           coalesce(lat, ''), coalesce(lon, ''), coalesce(skip_blocks, '')) END AS url,
       problem
FROM (
    SELECT *, CASE
        WHEN NOT regexp_full_match(base_url, '([^{}]|\{(lat|lon|skip_blocks|api_key)\})*')
            THEN 'unknown_slot'
        WHEN contains(base_url, '{lat}') AND lat IS NULL
          OR contains(base_url, '{lon}') AND lon IS NULL
          OR contains(base_url, '{skip_blocks}') AND skip_blocks IS NULL
          OR contains(base_url, '{api_key}') AND api_key IS NULL THEN 'missing_value' END AS problem
    FROM forecast_locations)
"""

FORECAST_LINES_EXPORT_SQL = rf"""
SELECT response_id, pos,
       regexp_replace(concat_ws(',', strftime(date, '%Y/%m/%d'), temp, min_temp, max_temp),
                      '\.0(,|$)', '\1', 'g') AS line
FROM ({ENTRIES_SQL})
"""

FORECAST_CUSTOM_TRANSFORM_SQL = f"""
SELECT response_id, coalesce(pos, -1) AS pos, strftime(date, '%Y/%m/%d') AS date_text,
       temp, min_temp, max_temp, date IS NULL AS failed
FROM forecast_responses LEFT JOIN ({ENTRIES_SQL}) USING (response_id)
"""

FORECAST_AS_OF_SQL = f"""
SELECT location_id, date, temp, min_temp, max_temp, fetched_at, response_id
FROM ({VERSIONS_SQL}) WHERE fetched_at <= TIMESTAMP '2021-12-08'
QUALIFY row_number() OVER (
    PARTITION BY location_id, date ORDER BY fetched_at DESC, response_id DESC, pos DESC) = 1
"""

VERSION_STEPS_SQL = f"""
SELECT *, CAST(date - CAST(fetched_at AS DATE) AS INT) AS lead_days,
       lag(temp) OVER versions AS previous_temp, lead(pos) OVER versions IS NULL AS is_final,
       first_value(temp) OVER versions AS first_temp, last_value(temp) OVER versions AS last_temp
FROM ({VERSIONS_SQL})
WINDOW versions AS (PARTITION BY location_id, date ORDER BY fetched_at, response_id, pos
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

FORECAST_REVISIONS_SQL = f"""
SELECT location_id, date, count(*) AS versions,
       count(*) FILTER (temp <> previous_temp) AS revisions, first_temp, last_temp,
       max(abs(temp - previous_temp)) AS largest_step
FROM ({VERSION_STEPS_SQL}) GROUP BY ALL
"""

FORECAST_DRIFT_BY_LEAD_SQL = f"""
SELECT lead_days, count(*) AS pairs, avg(temp - last_temp) AS mean_drift,
       avg(abs(temp - last_temp)) AS mean_abs_drift, sqrt(avg(pow(temp - last_temp, 2))) AS rms_drift
FROM ({VERSION_STEPS_SQL}) WHERE NOT is_final GROUP BY ALL
"""

FORECAST_CORRECTION_FIT_SQL = f"""
SELECT lead_days, count(*) AS pairs,
       CASE WHEN count(DISTINCT temp) > 1 THEN round(regr_intercept(last_temp, temp), 6) END
           AS intercept,
       CASE WHEN count(DISTINCT temp) > 1 THEN round(regr_slope(last_temp, temp), 6) END AS slope
FROM ({VERSION_STEPS_SQL}) WHERE NOT is_final GROUP BY ALL
"""

FORECAST_LOCAL_DATES_SQL = f"""
SELECT response_id, pos, location_id, coalesce(zones.name, 'UTC') AS zone_used, date AS utc_date,
       CAST(timezone(zone_used, timezone('UTC', instant)) AS DATE) AS local_date
FROM ({VERSIONS_SQL}) LEFT JOIN forecast_locations USING (location_id)
LEFT JOIN pg_timezone_names() zones ON zones.name = time_zone
"""

FORECAST_FETCH_GAPS_SQL = f"""
WITH calls AS (SELECT location_id, fetched_at, verdict FROM ({DECODED_RESPONSES_SQL})),
gaps AS (
    SELECT location_id, lag(fetched_at) OVER (PARTITION BY location_id ORDER BY fetched_at)
               AS gap_start, fetched_at AS gap_end
    FROM (SELECT DISTINCT location_id, fetched_at FROM calls WHERE verdict = 'ok')
    QUALIFY gap_end > gap_start + INTERVAL 24 HOUR)
SELECT *, (SELECT count(*) FROM calls
           WHERE calls.location_id = gaps.location_id AND verdict <> 'ok'
             AND fetched_at > gap_start AND fetched_at < gap_end) AS failed_fetches
FROM gaps
"""

FORECAST_FETCH_HEALTH_SQL = f"""
SELECT CAST(fetched_at AS DATE) AS fetch_day, count(*) AS calls,
       count(*) FILTER (verdict <> 'ok') AS failures,
       count(*) FILTER (verdict <> 'ok' AND http_status = 200) AS silent_failures,
       count(DISTINCT location_id) AS locations,
       locations - count(DISTINCT location_id) FILTER (verdict = 'ok') AS unserved_locations
FROM ({DECODED_RESPONSES_SQL}) GROUP BY fetch_day
"""

FORECAST_IMPLAUSIBLE_RESPONSES_SQL = f"""
SELECT response_id, location_id, CAST(count(*) AS INT) AS entries,
       CAST(count(*) - count(DISTINCT date) AS INT) AS repeated_days,
       CAST(count(*) FILTER (instant < instant_before) AS INT) AS backward_steps,
       CAST(count(*) FILTER (min_temp > max_temp) AS INT) AS inverted_ranges
FROM (SELECT *, lag(instant) OVER (PARTITION BY response_id ORDER BY pos) AS instant_before
      FROM ({ENTRIES_SQL}))
GROUP BY response_id, location_id HAVING repeated_days + backward_steps + inverted_ranges > 0
"""

FORECAST_MISSING_DATES_SQL = """
SELECT location_id, date + 1 AS first_missing,
       lead(date) OVER (PARTITION BY location_id ORDER BY date) - 1 AS last_missing,
       CAST(last_missing - date AS INT) AS missing_days
FROM (SELECT DISTINCT location_id, date FROM weather_forecast) QUALIFY missing_days > 0
"""

FORECAST_MONTHLY_SUMMARY_SQL = """
SELECT location_id, strftime(date, '%Y-%m') AS date_ym, count(*) AS day_count,
       round(avg(temp), 6) AS mean_temp, min(min_temp) AS lowest_temp, max(max_temp) AS highest_temp
FROM (SELECT * FROM weather_forecast
      QUALIFY row_number() OVER (PARTITION BY location_id, date
          ORDER BY created_at DESC, temp DESC, min_temp DESC, max_temp DESC) = 1)
GROUP BY ALL
"""
