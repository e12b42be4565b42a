-- uses: clean_daily_bars
WITH RECURSIVE averages AS (
    SELECT symbol, date, bar_number, close::DOUBLE AS ema_12, close::DOUBLE AS ema_26, 0e0 AS signal
    FROM clean_daily_bars
    WHERE bar_number = 1
    UNION ALL
    SELECT bar.symbol, bar.date, bar.bar_number,
           ema_12 + 2 / 13 * (close - ema_12) AS quick,
           ema_26 + 2 / 27 * (close - ema_26) AS steady,
           signal + 2 / 10 * (quick - steady - signal)
    FROM averages
    JOIN clean_daily_bars AS bar
      ON bar.symbol = averages.symbol AND bar.bar_number = averages.bar_number + 1
)
SELECT symbol, date, ema_12, ema_26, ema_12 - ema_26 AS macd, signal
FROM averages
