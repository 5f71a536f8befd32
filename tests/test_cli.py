"""The command line runs a job over a folder of tables and can store its result."""

from __future__ import annotations

import tempfile

from vitrine import cli


def test_run_writes_a_new_folder(spark, small_root):
    out = f"{tempfile.mkdtemp(prefix='vitrine-cli-')}/next_ids"
    assert cli.main(["run", "next_ids", small_root, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 3
