SELECT company_code, as_of_date,
       (sum(count(*)) OVER (ORDER BY company_code NULLS LAST, as_of_date NULLS LAST))::BIGINT
           - count(*) AS first_position,
       count(*) AS row_count
FROM balances
GROUP BY 1, 2
