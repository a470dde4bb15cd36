"""The command-line runner finds jobs by name and writes their result."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pytest

from marketlake.__main__ import find_job
from marketlake.plans import analytics, ingest

ROOT = Path(__file__).resolve().parents[1]


def test_find_job():
    assert find_job("kpi_gmv_orders") is analytics.kpi_gmv_orders
    assert find_job("stage_delivery") is ingest.stage_delivery
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    with pytest.raises(SystemExit):
        find_job("delivery_dates")


def test_writes_result(spark, small, tmp_path):
    out = str(tmp_path / "out")
    env = dict(os.environ, PYTHONPATH=str(ROOT))
    done = subprocess.run([sys.executable, "-m", "marketlake", "most_delayed_regions", small, "--out", out,
                           "--master", "local[2]"], cwd=str(tmp_path), env=env, timeout=600,
                          capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-2000:]
    assert spark.read.parquet(out).count() > 0
