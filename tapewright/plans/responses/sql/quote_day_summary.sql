-- uses: delayed_quotes_load
SELECT regexp_extract(code, '\.([^.]*)$', 1) AS exchange, datetime::DATE AS date,
       count(*) AS symbol_count,
       count(*) FILTER (change_p > 0) AS risers,
       count(*) FILTER (change_p < 0) AS fallers,
       coalesce(sum(volume), 0)::BIGINT AS volume,
       first(code ORDER BY abs(change_p) DESC, code) FILTER (change_p IS NOT NULL) AS top_mover,
       first(change_p ORDER BY abs(change_p) DESC NULLS LAST, code) AS top_change_p
FROM (
    SELECT *
    FROM delayed_quotes_load
    WHERE code IS NOT NULL AND datetime IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY code, datetime::DATE ORDER BY timestamp DESC, response_id DESC, position DESC
    )
)
GROUP BY 1, 2
