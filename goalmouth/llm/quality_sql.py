"""DuckDB query for the counts and base rules in `quality`."""

DOCUMENT_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words FROM documents
), lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines
    FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id
), windows AS (
    SELECT doc_id, place, word, lead(word) OVER reading AS second, lead(word, 2) OVER reading AS third
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
), twins AS (
    SELECT doc_id, place FROM windows WHERE third IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered FROM twins, range(3) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    coalesce(lines.n_dup_lines, 0) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN lines USING (doc_id) LEFT JOIN repeats USING (doc_id)
"""
