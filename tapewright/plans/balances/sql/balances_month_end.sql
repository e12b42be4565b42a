WITH usable AS (
    SELECT *, date_trunc('month', as_of_date) AS own_month
    FROM balances
    WHERE COLUMNS(['as_of_date', 'company_code', 'account_number', 'currency_code']) IS NOT NULL
      AND isfinite(balance)
), closings AS (
    SELECT company_code, currency_code, account_number, month,
           last(balance ORDER BY as_of_date, balance) AS closing,
           max(own_month) < month AS is_carried
    FROM (
        SELECT *,
               unnest(generate_series(own_month, max(own_month) OVER (), INTERVAL 1 MONTH)) AS month
        FROM usable
    )
    GROUP BY 1, 2, 3, 4
)
SELECT company_code, currency_code, month::DATE AS month, count(*) AS accounts,
       count(*) FILTER (is_carried) AS carried_accounts, sum(closing::DOUBLE) AS closing_total
FROM closings
GROUP BY 1, 2, 3
