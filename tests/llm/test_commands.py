"""Smoke tests for the corpus CLI commands, invoked as a scheduler would run them."""

import pytest

from tapewright.llm.__main__ import main


@pytest.mark.parametrize(
    ("line", "column"),
    [
        ("extract", "text"),
        ("decontaminate --edit-percent 10", "text"),
        ("quality", "failures"),
        ("languages", "spans"),
        ("pack --limits 512 8 400 --prompt-column source", "ids"),
        ("shard --shards 3", "record"),
        ("toxicity", "expected_severity"),
        ("dedup-spans --window 50", "text"),
        ("dedup-lines --seen {folder}/seen --batch 0", "text"),
        ("dedup-documents", "text"),
    ],
)
def test_command_writes_output(spark, data_root, folder, line, column):
    command, *options = line.format(folder=folder).split()
    main([command, str(data_root / "sf0.001"), f"{folder}/output", *options], spark)
    assert spark.read.parquet(f"{folder}/output").dropna(subset=column).count() > 0
