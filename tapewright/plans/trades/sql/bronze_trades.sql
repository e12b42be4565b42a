SELECT nullif(tradeid, '') AS trade_id,
       TRY_CAST(regexp_extract(portfolioid, '^ *([-+]?\d+) *$', 1) AS BIGINT) AS portfolio_id,
       nullif(businessdate, '') AS business_date,
       TRY_CAST(
           regexp_extract(pnl, '^ *([-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?) *$', 1) AS DECIMAL(35, 2)
       ) AS pnl
FROM trade_rows
