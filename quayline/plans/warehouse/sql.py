"""The results of the jobs for any table, stated as plain DuckDB SQL for the tests."""

WAREHOUSE_SQL_BY_NAME_SQL = """
WITH events AS (
    SELECT run_no, ts AS moment, userid AS visitor
    FROM session_timestamp JOIN user_session_channel USING (sessionid), (VALUES (1), (2)) runs(run_no)
    WHERE userid IS NOT NULL
    UNION ALL BY NAME SELECT 1 AS run_no, created_at AS moment, score FROM nps_warehouse
    UNION ALL BY NAME SELECT 2 AS run_no, created_at AS moment, score FROM nps)
SELECT run_no, strftime(moment, '%Y-%m') AS date, count(DISTINCT visitor) AS user_count,
       count(*) - count(visitor) AS answers, count(*) FILTER (score >= 9) AS promoters,
       count(*) FILTER (score <= 6) AS detractors
FROM events WHERE moment IS NOT NULL GROUP BY ALL
"""

KEYED_TABLE_REPLICATE_SQL = """
SELECT * FROM weather_forecast
QUALIFY row_number() OVER (PARTITION BY location_id, date
    ORDER BY created_at DESC, temp DESC, min_temp DESC, max_temp DESC) = 1
"""

WAREHOUSE_TABLE_CHECKS_SQL = """
SELECT *, bad_rows = 0 AS passed FROM (
    SELECT 'nps_key' AS rule, 'nps_warehouse' AS table_name, count(*) AS checked_rows,
           count(*) FILTER (n > 1) AS bad_rows
    FROM (SELECT count(*) OVER (PARTITION BY id) AS n FROM nps_warehouse)
    UNION ALL
    SELECT 'nps_dated', 'nps_warehouse', count(*), count(*) - count(created_at) FROM nps_warehouse
    UNION ALL
    SELECT 'forecast_key', 'weather_forecast', count(*), count(*) FILTER (n > 1)
    FROM (SELECT count(*) OVER (PARTITION BY location_id, date) AS n FROM weather_forecast)
    UNION ALL
    SELECT 'forecast_location', 'weather_forecast', count(*), count(*) - count(base_url)
    FROM weather_forecast LEFT JOIN forecast_locations USING (location_id)
    UNION ALL
    SELECT 'name_width', 'name_gender', count(*), count(*) FILTER (length(name) > 32) FROM name_gender
    UNION ALL
    SELECT 'gender_width', 'name_gender', count(*), count(*) FILTER (length(gender) > 8) FROM name_gender)
"""
