SELECT * REPLACE (nullif(company_code, '') AS company_code) FROM balances
