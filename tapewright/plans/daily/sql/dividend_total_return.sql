-- uses: clean_daily_bars
WITH dividends AS (
    SELECT * FROM company_events
    WHERE event_type = 'dividend'
    QUALIFY event_id = max(event_id) OVER (PARTITION BY symbol, event_date) AND amount > 0
),
bars AS (
    SELECT symbol, date, close, lag(date) OVER history AS date_before,
           lag(close) OVER history AS close_before
    FROM clean_daily_bars
    WINDOW history AS (PARTITION BY symbol ORDER BY date)
),
paid AS (
    SELECT bars.*, coalesce(sum(amount), 0)::DECIMAL(24, 4) AS dividend
    FROM bars
    LEFT JOIN dividends
        ON dividends.symbol = bars.symbol AND event_date > date_before AND event_date <= date
    GROUP BY ALL
)
SELECT symbol, date, dividend, (close + dividend)::DOUBLE / close_before - 1 AS total_return,
       product(coalesce((close + dividend)::DOUBLE / close_before, 1))
           OVER (PARTITION BY symbol ORDER BY date) AS growth,
       (sum(dividend) OVER (PARTITION BY symbol ORDER BY date
                            RANGE INTERVAL 364 DAYS PRECEDING))::DOUBLE / close AS trailing_yield
FROM paid
