-- uses: clean_daily_bars
SELECT *,
       lag(signal, 1, false) OVER setting AS held,
       held AND NOT lag(signal, 2, false) OVER setting AS enters
FROM (
    SELECT symbol, date, close, step, fast, slow,
           bar_number >= slow
               AND slow * sum(close) OVER (history ROWS fast - 1 PRECEDING)
                 > fast * sum(close) OVER (history ROWS slow - 1 PRECEDING) AS signal
    FROM (
        SELECT *, unnest([50, 100, 200]) AS slow
        FROM (SELECT *, unnest([5, 10, 20]) AS fast FROM clean_daily_bars)
    )
    WINDOW history AS (PARTITION BY symbol, fast, slow ORDER BY date)
)
WINDOW setting AS (PARTITION BY symbol, fast, slow ORDER BY date)
