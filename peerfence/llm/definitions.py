"""DuckDB SQL reference implementations of selected corpus queries, used to test the Spark jobs."""

from peerfence.llm.quality_rules import STOP_WORDS

QUALITY_VERDICTS_SQL = r"""
WITH split AS (
  SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
         regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
         [line FOR line IN string_split(body, chr(10))
          IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
  FROM documents),
windows AS (
  SELECT row_no, unnest(range(1, len(words) - 1)) AS start,
         unnest([words[i : i + 2] FOR i IN range(1, len(words) - 1)]) AS spelled
  FROM split),
repeats AS (
  SELECT row_no, count(DISTINCT start + step) AS n
  FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, spelled) > 1), range(3) AS s(step)
  GROUP BY row_no),
counts AS (
  SELECT doc_id, words, lines, len(words) AS n_words,
         length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
         len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
         len(lines) - len(list_distinct(lines)) AS n_dup_lines,
         coalesce(n, 0) AS n_repeat_words,
         greatest(n_words, 1) AS per_word, greatest(len(lines), 1) AS per_line
  FROM split LEFT JOIN repeats USING (row_no)),
judged AS (
  SELECT *, concat_ws(',',
    IF(n_words < 50, 'too_short', NULL),
    IF(2 * n_repeat_words > n_words, 'repetitive', NULL),
    IF(word_chars / per_word NOT BETWEEN 3 AND 10, 'odd_word_length', NULL),
    IF(10 * n_symbols > n_words, 'many_symbols', NULL),
    IF(50 * len([w FOR w IN words IF list_contains(STOP_WORDS, lower(w))]) < per_word,
       'few_stop_words', NULL),
    IF(2 * n_dup_lines > per_line, 'repeated_lines', NULL),
    IF(5 * len([l FOR l IN lines IF len(regexp_extract_all(l, '[^\x20\x09-\x0D]+')) <= 2])
       > 4 * per_line, 'mostly_short_lines', NULL),
    IF(10 * len([l FOR l IN lines IF regexp_matches(l, '^[\s\v]*[-*•‣◦▪][\s\v]')])
       > 9 * per_line, 'mostly_bullets', NULL),
    IF(10 * len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)[ \t\r]*$')])
       > 3 * per_line, 'many_ellipses', NULL)) AS failed_rules
  FROM counts)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       failed_rules = '' AS kept, failed_rules
FROM judged
""".replace("STOP_WORDS", str(sorted(STOP_WORDS)))

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE sets AS MATERIALIZED (
  SELECT row_number() OVER () AS row_no, doc_id,
         list_distinct([array_to_string(words[i : i + 3], ' ')
                        FOR i IN generate_series(1, greatest(len(words) - 3, sign(len(words))))])
           AS shingles
  FROM (SELECT doc_id, regexp_extract_all(
          translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
          '[^\x20\x09-\x0D]+') AS words FROM documents)),
postings AS (SELECT row_no, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
  SELECT a.row_no AS source, b.row_no AS target FROM postings a JOIN postings b USING (shingle)
  GROUP BY a.row_no, b.row_no, a.size, b.size
  HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached(row_no, other) AS (
  SELECT row_no, row_no FROM sets
  UNION SELECT row_no, target FROM reached JOIN links ON source = other)
SELECT own.doc_id, len(own.shingles) AS n_shingles, component_id, component_size
FROM sets own JOIN (
  SELECT reached.row_no, min(doc_id) AS component_id, count(*) AS component_size
  FROM reached JOIN sets ON sets.row_no = other GROUP BY ALL) USING (row_no)
"""
