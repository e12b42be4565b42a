-- uses: clean_trades
SELECT if(date_text IS NULL, -1, coalesce(matched_form, 0))::INTEGER AS form,
       count(*) AS row_count,
       count(*) FILTER (day(business_day) <= 12 AND day(business_day) != month(business_day))
           AS ambiguous_count,
       count(*) - count(pnl) AS null_pnl_count,
       coalesce(sum(pnl), 0) AS total_pnl,
       min(business_day) AS first_date,
       max(business_day) AS last_date
FROM clean_trades
GROUP BY 1
