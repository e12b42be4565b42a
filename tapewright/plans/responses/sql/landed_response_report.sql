SELECT endpoint, fetched_at::DATE AS fetch_date, count(*) AS response_count,
       count(*) - count(size) AS unreadable_count,
       count(*) FILTER (size = 0) AS empty_count,
       coalesce(sum(size), 0)::BIGINT AS record_count
FROM (
    SELECT endpoint, fetched_at,
           CASE json_type(TRY_CAST(body AS JSON))
               WHEN 'OBJECT' THEN 1
               WHEN 'ARRAY' THEN len([kind FOR kind IN json_type(body, '$[*]') IF kind = 'OBJECT'])
           END AS size
    FROM market_responses
    UNION ALL
    SELECT 'series', fetched_at, if(json_type(series) = 'OBJECT', len(json_keys(series)), NULL)
    FROM (SELECT *, TRY_CAST(body AS JSON) -> 'Time Series (15min)' AS series FROM series_payloads)
)
GROUP BY 1, 2
