-- uses: clean_daily_bars
WITH stakes AS (
    SELECT regexp_extract(symbol, '\.([^.]*)$', 1) AS exchange, date AS since, bar_number,
           lead(date) OVER history AS replaced_on,
           1000 * (close / first_value(close) OVER history) AS worth
    FROM clean_daily_bars
    WINDOW history AS (PARTITION BY symbol ORDER BY date)
)
SELECT exchange, date, count(*) AS holdings, count(*) FILTER (since < date) AS stale_holdings,
       sum(worth) AS nav,
       nav - lag(nav, 1, 0) OVER (PARTITION BY exchange ORDER BY date)
           - 1000 * count(*) FILTER (since = date AND bar_number = 1) AS daily_pnl
FROM (SELECT DISTINCT exchange, since AS date FROM stakes)
JOIN stakes USING (exchange)
WHERE date >= since AND date < coalesce(replaced_on, 'infinity')
GROUP BY exchange, date
