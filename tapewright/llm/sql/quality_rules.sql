-- Each document's measurements, its failed rules as bits, and the verdict of the current policy.
WITH parsed AS (
    SELECT row_number() OVER () AS row_id, doc_id, body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents ORDER BY ALL)
),
windows AS (
    SELECT row_id, unnest(range(1, len(words) - 6)) AS start,
           unnest(list_transform(range(1, len(words) - 6),
                                 lambda i: array_to_string(words[i:i + 7], ' '))) AS phrase
    FROM parsed
),
repeats AS (
    SELECT row_id, count(DISTINCT place) AS covered
    FROM (SELECT row_id, unnest(range(start, start + 8)) AS place
          FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY row_id, phrase) > 1))
    GROUP BY row_id
),
measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words,
           len(lines) AS n_lines,
           length(regexp_replace(body, '[^\p{L}\p{M}]', '', 'g')) AS n_letters,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals
    FROM parsed LEFT JOIN repeats USING (row_id)
),
ledger AS (
    SELECT *,
           (n_words < 20)::BIGINT
           + 2 * (100 * n_repeat_words > 30 * n_words)::BIGINT
           + 4 * (100 * n_symbols > 25 * n_words)::BIGINT
           + 8 * (100 * n_dup_lines > 50 * n_lines)::BIGINT
           + 16 * (word_chars NOT BETWEEN 2 * n_words AND 15 * n_words)::BIGINT
           + 32 * (100 * n_letters < 60 * word_chars)::BIGINT
           + 64 * (100 * n_capitals > 50 * n_letters)::BIGINT AS failures
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failures & 3 != 0 AS base_failed, failures = 0 AS kept, failures, 'v2' AS policy_version
FROM ledger
