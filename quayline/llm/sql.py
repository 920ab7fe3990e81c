"""DuckDB SQL reference implementations of the exact corpus queries, written for clarity rather than scale."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_WHITESPACE_SQL = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

BASE_MEASUREMENTS_SQL = rf"""
WITH split AS (SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL} AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
           unnest([words[i:i + 7] FOR i IN range(1, len(words) - 6)]) AS content
    FROM split
),
repeated AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS place FROM repeated) GROUP BY doc_id
),
lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF trim(line, {_WHITESPACE_SQL}) <> ''] AS lines
    FROM split
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered.n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
"""

DEDUPLICATED_LINES_SQL = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
),
runs AS (
    SELECT doc_id, place AS first_line,
           [place, lead(place) OVER along, lead(place, 2) OVER along] AS places,
           [bare, lead(bare) OVER along, lead(bare, 2) OVER along] AS ahead
    FROM (SELECT *, trim(line, {_WHITESPACE_SQL}) AS bare FROM lines) WHERE bare <> ''
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
),
windows AS (
    SELECT doc_id, first_line, unnest(places) AS last_line, unnest([ahead[:1], ahead[:2], ahead]) AS content
    FROM runs
),
later AS (
    SELECT * FROM windows
    WHERE last_line IS NOT NULL
      AND (len(content) = 3 OR len(regexp_extract_all(array_to_string(content, ' '), '[^\x20\x09-\x0D]+')) > 50)
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first_line) > 1
),
removed AS (SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS place, true AS gone FROM later),
rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (gone IS NULL), '') AS text,
           count(*) AS n_lines, count(gone) AS n_removed_lines
    FROM lines LEFT JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, coalesce(rebuilt.text, documents.text) AS text,
       coalesce(n_lines, 0) AS n_lines, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM lowered) WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT x.doc_id AS a, y.doc_id AS b FROM sized x JOIN sized y USING (shingle)
    GROUP BY x.doc_id, y.doc_id, x.size, y.size
    HAVING 100 * count(*) >= 80 * (x.size + y.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id, count(*) AS component_size
FROM reached GROUP BY doc_id
"""
