-- uses: clean_daily_bars
SELECT symbol, period, date_trunc(if(period = 'w', 'week', 'month'), date)::DATE AS period_start,
       arg_min(open, date) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, date) AS close, sum(volume)::BIGINT AS volume, count(*) AS bar_count
FROM (SELECT *, unnest(['w', 'm']) AS period FROM clean_daily_bars)
GROUP BY 1, 2, 3
