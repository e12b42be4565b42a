-- uses: clean_stored_bars
WITH slots AS (
    SELECT ticker, strftime(datetime, '%H:%M') AS slot,
           coalesce(round(1e9 * avg(ln(close / open)) FILTER (date < '2025-06-01')), 0) AS train,
           coalesce(round(1e9 * avg(ln(close / open)) FILTER (date >= '2025-06-01')), 0) AS test,
           min(date) AS first_date, max(date) AS last_date
    FROM clean_stored_bars
    WHERE datetime::TIME BETWEEN '09:30:00' AND '16:00:00' AND epoch_us(datetime) % 900000000 = 0
    GROUP BY 1, 2
)
SELECT ticker, entry.slot AS entry_bar, exit.slot AS exit_bar,
       sum(held.train) / 1e9 AS train_return,
       if(ticker IN (SELECT ticker FROM slots WHERE last_date >= '2025-06-01'),
          sum(held.test) / 1e9, NULL) AS test_return
FROM slots AS entry
JOIN slots AS exit USING (ticker)
JOIN slots AS held USING (ticker)
WHERE held.slot BETWEEN entry.slot AND exit.slot
  AND ticker IN (SELECT ticker FROM slots WHERE first_date < '2025-06-01')
GROUP BY 1, 2, 3
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY train_return DESC, exit_bar, entry_bar) = 1
