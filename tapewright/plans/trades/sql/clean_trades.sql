-- uses: bronze_trades
SELECT trade_id, portfolio_id, pnl,
       business_date AS date_text,
       list_filter(readings, lambda reading: reading IS NOT NULL)[1] AS business_time,
       business_time::DATE AS business_day,
       if(business_time IS NULL, NULL, list_position(readings, business_time)) AS matched_form
FROM (
    SELECT *,
           [
               try_strptime(regexp_extract(business_date, '^\d+/\d+/\d{4} \d+:\d\d$'),
                            '%m/%d/%Y %H:%M'),
               try_strptime(regexp_extract(business_date, '^\d+/\d+/\d{4}$'), '%m/%d/%Y'),
               try_strptime(regexp_extract(business_date, '^\d+/\d+/\d{4} \d+:\d\d:\d\d$'),
                            '%d/%m/%Y %H:%M:%S'),
               try_strptime(regexp_extract(business_date, '^\d+-\d+-\d{4}$'), '%d-%m-%Y'),
               try_strptime(regexp_extract(business_date, '^\d+-\d+-\d{4} \d+:\d\d:\d\d$'),
                            '%d-%m-%Y %H:%M:%S')
           ] AS readings
    FROM bronze_trades
)
