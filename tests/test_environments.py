"""Run some of the tests again in a session that differs in ways which cannot change once it has started."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path


def run_tests(
    tmp_path: Path, files: list[str], selection: str, **environment: str
) -> None:
    paths = [str(Path(__file__).with_name(name)) for name in files]
    options = [
        "-q",
        "-x",
        "-p",
        "no:cacheprovider",
        f"--basetemp={tmp_path / 'run'}",
        "-k",
        selection,
    ]
    finished = subprocess.run(
        [sys.executable, "-m", "pytest", *options, *paths],
        env=os.environ | environment,
        capture_output=True,
        text=True,
        timeout=900,
    )
    assert finished.returncode == 0, finished.stdout[-4000:]


def test_with_a_hive_metastore(tmp_path):
    selection = "replay or merge_writes or partitioned or gain_columns or same_columns"
    run_tests(
        tmp_path, ["test_tables.py", "test_stream.py"], selection, TEST_CATALOG="hive"
    )
