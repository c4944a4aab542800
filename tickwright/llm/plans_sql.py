"""DuckDB reference implementations of the corpus queries that can be expressed in plain SQL."""

QUALITY_LEDGER = r"""
WITH split AS (
    SELECT doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS characters
    FROM documents
), phrases AS (
    SELECT doc_id, start, count(phrase) OVER (PARTITION BY doc_id, phrase) AS times
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS start,
                 unnest(words) || ' ' || unnest(words[2:]) || ' ' || unnest(words[3:]) AS phrase
          FROM split)
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS covered
    FROM phrases, range(3) AS steps(step) WHERE times > 1 GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(characters) AS word_chars,
           len(regexp_extract_all(characters, '[\p{L}\p{M}]')) AS n_letters,
           len(regexp_extract_all(characters, '\p{Lu}')) AS n_capitals,
           len(regexp_extract_all(characters, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(characters, '[\x00-\x1F\x{FFFD}]')) AS n_garbled,
           coalesce(covered, 0) AS n_repeat_words,
           len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           len(list_filter(lines, lambda line:
               regexp_matches(line, '[.!?…。"''”»)][\x20\x09-\x0D]*$'))) AS n_finished_lines
    FROM split LEFT JOIN repeats USING (doc_id)
), judged AS (
    SELECT *, ((n_words < 50)::INT
           + 2 * (2 * n_repeat_words > n_words)::INT
           + 4 * (10 * n_symbols > n_words)::INT
           + 8 * (2 * n_dup_lines > n_lines)::INT
           + 16 * (2 * n_capitals > n_letters)::INT
           + 32 * (2 * n_letters < word_chars)::INT
           + 64 * (100 * n_garbled > word_chars)::INT
           + 128 * (word_chars < 3 * n_words)::INT
           + 256 * (word_chars > 10 * n_words)::INT
           + 512 * (100 * n_repeat_words > 35 * n_words)::INT
           + 1024 * (100 * n_dup_lines > 35 * n_lines)::INT
           + 2048 * (100 * n_finished_lines < 12 * n_lines)::INT)::BIGINT AS failure_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failure_bits % 4 > 0 AS base_failed,
       failure_bits % 128 = 0 AND bit_count(failure_bits) <= 1 AS kept,
       n_letters, n_capitals, n_garbled, n_lines, n_finished_lines, failure_bits,
       2 AS policy_version
FROM judged
"""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, line, row_number() OVER (ORDER BY doc_id, number) AS position,
           list_distinct(regexp_extract_all(lower(line), '[\p{L}\p{M}\p{N}]+')) AS words
    FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
          FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents))
), tokens AS (
    SELECT position, len(words) AS size, unnest(words) AS word FROM lines
), repeats AS (
    SELECT DISTINCT later.position, true AS removed
    FROM tokens AS later JOIN tokens AS earlier
      ON later.word = earlier.word AND earlier.position < later.position
    WHERE 5 * least(later.size, earlier.size) >= 4 * greatest(later.size, earlier.size)
    GROUP BY later.position, earlier.position, later.size, earlier.size
    HAVING 5 * count(*) >= 4 * (later.size + earlier.size - count(*))
), rebuilt AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (removed IS NULL), '')
           AS text,
           count(*) FILTER (len(words) > 0) AS n_lines, count(removed) AS n_removed_lines
    FROM lines LEFT JOIN repeats USING (position) GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(n_lines, 0) AS n_lines,
       coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""
