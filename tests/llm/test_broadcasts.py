"""Broadcast objects must work where this package is not installed."""

import subprocess
import sys
from pathlib import Path

import numpy as np

from tapewright.llm.broadcasts import broadcast_with_code
from tapewright.llm.edit_index import EditIndex


def test_broadcast_index_unpickles_without_package_installed(spark, folder):
    index = EditIndex([np.arange(1, 4, dtype=np.uint64)], 20, 0.9, seed=0)
    payload = Path(broadcast_with_code(spark, index)._path).read_bytes()
    script = "import pickle, sys; assert len(pickle.load(sys.stdin.buffer).tables) == 1"
    subprocess.run(
        [sys.executable, "-I", "-c", script], input=payload, cwd=folder, check=True
    )
