"""Decoding, enrichment and publishing of order topic events, and order book reconstruction."""
