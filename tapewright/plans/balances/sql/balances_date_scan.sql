SELECT * FROM balances WHERE as_of_date > TIMESTAMP '2023-05-13 00:00:00'
