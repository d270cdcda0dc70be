"""The command-line runner."""

from __future__ import annotations

import os
import tempfile

from spokes.__main__ import jobs, main


def test_every_job_is_listed(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "top_countries(k: 'int' = 10)" in out
    assert len(jobs()) >= 118


def test_run_writes_the_result(spark, sf_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-", dir=os.environ.get("TMPDIR", "/tmp")), "result")
    assert main(["run", "order_value_bands", sf_dir, "low=1000", "--out", out]) == 0
    rows = {r.category: r.orders for r in spark.read.parquet(out).collect()}
    assert set(rows) == {"Low", "Average", "High"}
