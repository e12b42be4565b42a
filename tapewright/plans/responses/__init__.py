"""Landed market data API responses: daily bars, intraday bars and delayed quotes."""
