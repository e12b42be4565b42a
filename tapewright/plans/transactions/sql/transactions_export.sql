SELECT * FROM bank_transactions
