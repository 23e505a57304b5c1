"""DuckDB versions of the corpus reports expressible in SQL, run against a ``documents`` view."""

_SPACE = r"\x20\x09-\x0D"
_WORDS = f"regexp_extract_all({{}}, '[^{_SPACE}]+')"
_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TEXTS = """
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS text FROM documents
),
lines AS (
    SELECT doc, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT doc, string_split(text, chr(10)) AS parts FROM texts)
)"""

# The columns of the quality report that do not depend on the fitted model.
QUALITY_SIGNALS_SQL = f"""
WITH {_TEXTS},
split AS (SELECT doc, doc_id, {_WORDS.format("text")} AS words FROM texts),
words AS (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM split),
windows AS (
    SELECT doc, position, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM words WINDOW w AS (PARTITION BY doc ORDER BY position)
),
repeats AS (
    SELECT doc, count(DISTINCT position + step) AS n_repeated
    FROM (FROM windows WHERE phrase IS NOT NULL
          QUALIFY count(*) OVER (PARTITION BY doc, phrase) > 1),
         range(3) AS steps(step)
    GROUP BY doc
),
duplicates AS (
    SELECT doc, count(*) - count(DISTINCT line) AS n_duplicates
    FROM lines WHERE regexp_matches(line, '[^{_SPACE}]') GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       coalesce(n_duplicates, 0) AS n_dup_lines, coalesce(n_repeated, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split JOIN (SELECT doc, text FROM texts) USING (doc)
LEFT JOIN repeats USING (doc) LEFT JOIN duplicates USING (doc)
"""

_LINE_KEY = _LOWER.format(f"regexp_replace(line, '^[{_SPACE}]+|[{_SPACE}]+$', '', 'g')")

COMMON_LINES_SQL = f"""
WITH {_TEXTS},
keyed AS (SELECT *, {_LINE_KEY} AS key FROM lines),
common AS (
    SELECT key, true AS dropped FROM keyed WHERE key <> '' GROUP BY key
    HAVING count(DISTINCT doc) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (dropped IS NULL), ''))
           AS kept_sha256
FROM keyed LEFT JOIN common USING (key) JOIN (SELECT doc, doc_id FROM texts) USING (doc)
GROUP BY doc, doc_id
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE {_TEXTS},
split AS (SELECT doc, {_WORDS.format(_LOWER.format("text"))} AS words FROM texts),
words AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS position, len(words) AS n
    FROM split
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc, string_agg(word, ' ') OVER w AS shingle FROM words
    WINDOW w AS (PARTITION BY doc ORDER BY position ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY position <= greatest(n - 4, 1)
),
sizes AS (SELECT doc, count(*) AS size FROM shingles GROUP BY doc),
links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc AS one, b.doc AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc <> b.doc GROUP BY ALL)
    JOIN sizes a ON a.doc = one JOIN sizes b ON b.doc = other
    WHERE 100 * shared >= 80 * (a.size + b.size - shared)
),
reached(doc, origin) AS (
    SELECT doc, doc_id FROM texts UNION SELECT other, origin FROM reached JOIN links ON one = doc
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(origin) AS component_id
FROM (SELECT doc, doc_id FROM texts) LEFT JOIN sizes USING (doc) JOIN reached USING (doc)
GROUP BY doc, doc_id, size
"""
