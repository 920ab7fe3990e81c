"""Reference DuckDB SQL for the name list results, used by the tests to verify the Spark jobs."""

DATA_LINES_SQL = r"""
SELECT file_id, feed_id, line_no, len(string_split(line, ',')) = 2 AS well_formed,
       split_part(line, ',', 1) AS name, split_part(line, ',', 2) AS gender
FROM (SELECT file_id, feed_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
      FROM (SELECT *, string_split_regex(body, '\r?\n') AS lines FROM name_files))
WHERE line_no > 1 AND line <> ''
"""

NAME_CSV_INGEST_SQL = (
    f"SELECT file_id, name, gender FROM ({DATA_LINES_SQL}) WHERE well_formed"
)

NAME_FILE_VALIDATION_SQL = f"""
SELECT file_id, count(line_no) AS data_lines, count(*) FILTER (NOT well_formed) AS bad_shape,
       count(*) FILTER (well_formed AND length(name) > 32) AS long_names,
       count(*) FILTER (well_formed AND length(gender) > 8) AS long_genders,
       min(line_no) FILTER (NOT well_formed OR length(name) > 32 OR length(gender) > 8)
           AS first_bad_line,
       has_break AND first_bad_line IS NULL AS accepted
FROM (SELECT file_id, coalesce(contains(body, chr(10)), false) AS has_break FROM name_files)
LEFT JOIN ({DATA_LINES_SQL}) USING (file_id) GROUP BY file_id, has_break
"""

NEWEST_ACCEPTED_SQL = f"""
SELECT feed_id, file_id FROM name_files JOIN ({NAME_FILE_VALIDATION_SQL}) USING (file_id)
WHERE accepted
QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY fetched_at DESC, file_id DESC) = 1
"""

REFRESH_FROM_CHOSEN_SQL = f"""
SELECT * FROM name_gender ANTI JOIN chosen USING (feed_id)
UNION ALL
SELECT feed_id, name, gender FROM ({DATA_LINES_SQL}) SEMI JOIN chosen USING (file_id)
"""

NAME_GENDER_REFRESH_SQL = (
    f"WITH chosen AS ({NEWEST_ACCEPTED_SQL}) {REFRESH_FROM_CHOSEN_SQL}"
)

NAME_REFRESH_DIFF_SQL = f"""
SELECT feed_id, name, gender,
       count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (NOT is_stored) AS file_rows
FROM (SELECT *, true AS is_stored FROM name_gender
      UNION ALL SELECT *, false FROM ({NAME_GENDER_REFRESH_SQL}))
GROUP BY ALL HAVING stored_rows <> file_rows
"""

NAME_FEED_FRESHNESS_SQL = f"""
SELECT feed_id,
       CASE WHEN count(file_id) = 0 THEN 'silent' WHEN NOT bool_or(accepted) THEN 'never_valid'
            WHEN first(accepted ORDER BY fetched_at DESC, file_id DESC) THEN 'current'
            ELSE 'failing' END AS status,
       count(file_id) AS downloads, count(*) FILTER (NOT accepted) AS rejected,
       max(fetched_at) FILTER (accepted) AS last_accepted_at,
       count(*) FILTER (file_id IS NULL) AS stored_rows
FROM (SELECT * FROM name_files JOIN ({NAME_FILE_VALIDATION_SQL}) USING (file_id)
      UNION ALL BY NAME SELECT feed_id FROM name_gender)
GROUP BY feed_id
"""

NAME_LIST_CHANGES_SQL = f"""
WITH files AS (
    SELECT file_id, feed_id, fetched_at,
           lag(file_id) OVER (PARTITION BY feed_id ORDER BY fetched_at, file_id) AS file_before
    FROM name_files JOIN ({NAME_FILE_VALIDATION_SQL}) USING (file_id) WHERE accepted),
entries AS (SELECT DISTINCT file_id, name, gender FROM ({DATA_LINES_SQL})),
counts AS (
    SELECT f.*, count(e.name) AS listed, count(b.name) AS kept
    FROM files f LEFT JOIN entries e ON e.file_id = f.file_id
    LEFT JOIN entries b ON b.file_id = f.file_before AND b.name = e.name AND b.gender = e.gender
    GROUP BY ALL)
SELECT c.file_id, c.feed_id, c.fetched_at, CAST(c.listed AS INT) AS listed,
       CAST(c.listed - c.kept AS INT) AS added, CAST(coalesce(b.listed, 0) - c.kept AS INT) AS dropped
FROM counts c LEFT JOIN counts b ON b.file_id = c.file_before
"""

NAME_GENDER_PROFILE_SQL = """
WITH ballots AS (SELECT DISTINCT * FROM name_gender WHERE name <> '' AND gender <> '')
SELECT name, gender, votes, feed_count, gender_count
FROM (SELECT name, gender, count(*) AS votes FROM ballots GROUP BY ALL)
JOIN (SELECT name, count(DISTINCT feed_id) AS feed_count, count(DISTINCT gender) AS gender_count
      FROM ballots GROUP BY ALL) USING (name)
QUALIFY row_number() OVER (PARTITION BY name ORDER BY votes DESC, gender) = 1
"""
