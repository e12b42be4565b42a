-- uses: fetched_bars
SELECT *, volume / nullif(sum(volume) OVER (PARTITION BY ticker, date), 0) AS volume_share
FROM (
    SELECT ticker, date,
           CASE WHEN in_market_hours THEN 'regular'
                WHEN hour(datetime) < 12 THEN 'pre'
                ELSE 'post' END AS session,
           arg_min(open, datetime) AS open, max(high) AS high, min(low) AS low,
           arg_max(close, datetime) AS close, sum(volume)::BIGINT AS volume, count(*) AS bar_count
    FROM fetched_bars
    WHERE is_newest
    GROUP BY 1, 2, 3
)
