-- uses: dated_book_days
SELECT portfolio_id, day_count, total_pnl,
       days[day_count // 20 + 1] AS var_95,
       days[day_count // 100 + 1] AS var_99,
       list_avg(days[1:day_count // 20 + 1]) AS shortfall_95,
       list_avg(days[1:day_count // 100 + 1]) AS shortfall_99
FROM (
    SELECT portfolio_id, count(*) AS day_count, sum(day_pnl) AS total_pnl,
           list_sort(list(day_pnl)) AS days
    FROM dated_book_days
    GROUP BY portfolio_id
)
