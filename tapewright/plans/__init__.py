"""Batch jobs, organised into one package per domain.

Each package's modules either transform DataFrames or operate on given paths and tables. Its
`queries` module connects them to the input tables through functions of `(spark, data_dir)`.
"""

from datetime import UTC, datetime

# Fixed run timestamp that keeps the output of the predefined queries reproducible.
QUERY_RUN_TIME = datetime(2025, 7, 1, 5, 0, tzinfo=UTC)
