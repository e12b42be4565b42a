"""Ingestion of 15-minute bars from nested payloads, and intraday analytics."""
