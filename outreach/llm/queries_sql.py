"""DuckDB reference SQL to independently check the corpus queries' exactly specified columns."""

_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WORD = r"'[^\x20\x09-\x0D]+'"
_LOWER_WORDS = f"regexp_extract_all(translate(coalesce(text, ''), {_LOWER}), {_WORD})"

# DuckDB has no CRC-32, so `documents` must include a precomputed held_out column.
UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_LOWER_WORDS}, ' ')) AS token FROM documents),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, n AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL"""

SHINGLE_COMPONENTS = f"""
WITH RECURSIVE
shingles AS (
    SELECT DISTINCT doc_id, words[place:place + 2] AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 1, 2))) AS place
          FROM (SELECT doc_id, {_LOWER_WORDS} AS words FROM documents) WHERE len(words) > 0)),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id)
          GROUP BY doc_id),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM (shingles JOIN sizes USING (doc_id)) a JOIN (shingles JOIN sizes USING (doc_id)) b
      ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY 1, 2, a.n, b.n HAVING 100 * count(*) >= 90 * (a.n + b.n - count(*))),
reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT r.doc_id, links.other FROM reachable r JOIN links ON links.doc_id = r.other)
SELECT doc_id, n AS n_shingles,
       (SELECT min(other) FROM reachable WHERE doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE doc_id = sizes.doc_id) AS n_links
FROM sizes"""

TEXT_COUNTS = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD}) AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, place, [word, lead(word) OVER text, lead(word, 2) OVER text] AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
    SELECT DISTINCT doc_id, unnest([place, place + 1, place + 2])
    FROM (FROM windows WHERE run[3] IS NOT NULL
          QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1))
SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM (SELECT doc_id, len(words) AS n_words,
             length(regexp_replace(body, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
             len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
             len(lines) - len(list_distinct(lines)) AS n_dup_lines,
             (SELECT count(*) FROM repeated WHERE doc_id = texts.doc_id) AS n_repeat_words
      FROM texts)"""

URL_RULE_MATCHES = f"""
SELECT page_id, host, path, CASE
    WHEN ends_with('.' || host, '.example.net') AND starts_with(path, '/en/') THEN 'example.net/en/'
    WHEN ends_with('.' || host, '.example.com') AND starts_with(path, '/de/') THEN 'example.com/de/'
    WHEN ends_with('.' || host, '.org') AND starts_with(path, '/fr/') THEN 'org/fr/'
    WHEN ends_with('.' || host, '.net') AND starts_with(path, '/') THEN 'net/' END AS rule
FROM (SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
             translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWER}) AS host
      FROM pages)"""
