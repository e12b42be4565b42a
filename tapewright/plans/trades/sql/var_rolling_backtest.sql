-- uses: dated_book_days
SELECT *,
       day_pnl < var_95 AS breach,
       count(*) FILTER (day_pnl < var_95) OVER (PARTITION BY portfolio_id ORDER BY business_date)
           AS breaches_so_far
FROM (
    SELECT *,
           sum(day_pnl) OVER book AS cumulative_pnl,
           CASE WHEN row_number() OVER book > 100
                THEN list_sort(
                    list(day_pnl) OVER (book ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING)
                )[6] END AS var_95
    FROM dated_book_days
    WINDOW book AS (PARTITION BY portfolio_id ORDER BY business_date)
)
