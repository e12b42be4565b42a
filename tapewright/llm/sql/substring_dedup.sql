-- A word goes if it lies in twenty consecutive words that also start earlier in the corpus.
WITH parsed AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parsed
),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER twenty AS phrase
    FROM numbered
    WINDOW twenty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER twenty = 20
),
covered AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place
    FROM (SELECT * FROM windows
          QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1)
),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM numbered ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM parsed LEFT JOIN kept USING (doc_id)
