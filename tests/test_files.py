"""File round trips and stores: reading exports in order, writing converted files, upserts."""

from __future__ import annotations

import os
import tempfile
from pitwall.sources import store


def lines_df(spark, files: dict[str, list[str]]):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string")


def export(header: str, data: list[str]) -> list[str]:
    return [f"meta {i}" for i in range(1, 7)] + [header] + data


def test_a_replayed_run_leaves_the_logged_one(spark):
    root = tempfile.mkdtemp(prefix="pitwall-replay-")
    for _ in range(2):
        store.append_run(spark.range(3), root, "batch-0")
    assert store.committed_rows(spark, root).count() == 3
    assert spark.read.parquet(os.path.join(root, "log")).count() == 1
