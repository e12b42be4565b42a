-- uses: clean_stored_bars
SELECT *,
       volume / sum(volume) OVER (PARTITION BY ticker) AS volume_share,
       row_number() OVER busiest_first = 1 AS is_peak,
       10 * (sum(volume) OVER busiest_first - volume) < 7 * sum(volume) OVER (PARTITION BY ticker)
           AS in_value_area
FROM (
    SELECT ticker, (floor(close * 4) * 0.25)::DECIMAL(10, 4) AS price_level,
           sum(volume)::BIGINT AS volume
    FROM clean_stored_bars
    GROUP BY 1, 2
)
WHERE volume > 0
WINDOW busiest_first AS (PARTITION BY ticker ORDER BY volume DESC, price_level)
