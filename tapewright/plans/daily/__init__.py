"""Daily price history: indicators, backtests, portfolios and models."""
