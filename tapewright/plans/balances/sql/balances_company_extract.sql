SELECT * FROM balances WHERE company_code = 'Company_A'
