"""Trade file processing: cleaning, profit and loss (PnL), and Value-at-Risk (VaR)."""
