"""Account balances: datasets, extracts, warehouse loading and month-end totals."""
