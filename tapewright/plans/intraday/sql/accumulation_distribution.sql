-- uses: clean_stored_bars
SELECT ticker, datetime, money_flow,
       sum(money_flow) OVER history AS ad_line,
       (sum(coalesce(signed_volume, 0)) OVER history)::BIGINT AS on_balance_volume
FROM (
    SELECT ticker, datetime,
           if(high > low, volume * ((2 * close - high - low) / (high - low)), 0) AS money_flow,
           volume * sign(close - lag(close) OVER (PARTITION BY ticker ORDER BY datetime))
               AS signed_volume
    FROM clean_stored_bars
)
WINDOW history AS (PARTITION BY ticker ORDER BY datetime)
