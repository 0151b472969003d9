"""DuckDB SQL reference implementations that the tests compare job output against."""

TEXT_COUNTS_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT row, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs
), runs AS (
    SELECT row, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS run
    FROM placed WINDOW text AS (PARTITION BY row ORDER BY place)
), repeated AS (
    SELECT * FROM runs WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row, run) > 1
), covered AS (
    SELECT row, count(DISTINCT place) AS n
    FROM (SELECT row, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY row
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       length(regexp_replace(body, '[\p{L}\p{M}\x20\x09-\x0D]', '', 'g')) AS n_non_letters,
       len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (row)
"""

SOURCE_SIZES_SQL = r"""
SELECT doc_id, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size,
       (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents
"""

PATTERN_MATCH_COUNTS_SQL = r"""
SELECT doc_id,
       len(list_filter(
           regexp_extract_all(
               translate(body, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([a-z0-9+/_.=-]+)', 2),
           lambda value: len(value) >= 6)) AS n_assign,
       len(list_filter(regexp_extract_all(body, 'AKIA[A-Z0-9]+'), lambda m: len(m) >= 20))
           AS n_access,
       len(list_filter(regexp_extract_all(body, '[0-9a-f]+'), lambda m: len(m) >= 24)) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
"""
