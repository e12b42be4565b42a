-- uses: fetched_bars
WITH known AS (
    SELECT ticker, datetime::DATE AS date, true AS is_stored FROM stored_bars
    UNION
    SELECT ticker, date, false FROM fetched_bars WHERE in_market_hours
), calendar AS (
    SELECT ticker, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM known
    GROUP BY ticker
)
SELECT ticker, date, count(is_stored) > 0 AS fetched,
       date IN (SELECT date FROM known) AS market_open
FROM calendar
LEFT JOIN known USING (ticker, date)
GROUP BY ticker, date
HAVING bool_or(is_stored) IS NOT TRUE AND (fetched OR isodow(date) <= 5)
