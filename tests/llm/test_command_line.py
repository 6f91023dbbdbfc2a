"""Tests for the corpus operators' command-line interface."""

import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq

import mailtremor

# sys.path is modified inside the driver process, so Spark's Python workers do not inherit it.
SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from mailtremor.llm.__main__ import main
for name in sys.argv[3:]:
    main([name, "--tables", sys.argv[2], "--output", name])
"""


def test_queries_run_when_workers_cannot_import_package(small_tables, tmp_path):
    query_names = ["predicted_languages", "piece_ids", "stored_tokens"]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    env["PYSPARK_SUBMIT_ARGS"] = (
        "--master local[2] --conf spark.sql.shuffle.partitions=2 pyspark-shell"
    )
    command = [
        sys.executable,
        "-c",
        SCRIPT,
        Path(mailtremor.__file__).parents[1],
        small_tables,
        *query_names,
    ]
    subprocess.run(command, cwd=tmp_path, env=env, check=True, timeout=600)
    expected_count = pq.read_table(f"{small_tables}/documents.parquet").num_rows
    assert [pq.read_table(tmp_path / name).num_rows for name in query_names] == [
        expected_count
    ] * len(query_names)
