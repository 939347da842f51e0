"""The command line prints the four reports and insists on a data folder."""

from __future__ import annotations

import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_cli_prints_reports(data_root):
    out = subprocess.run([sys.executable, "-m", "reelscope", os.path.join(data_root, "sf0.001"),
                          "--master", "local[2]"], cwd=REPO, capture_output=True, text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    for heading in ("Top Genre Trend Opportunities", "Top Director Performance",
                    "Top TV Series Benchmarking", "French Localization Insight"):
        assert f"=== {heading} ===" in out.stdout


def test_cli_requires_a_folder():
    out = subprocess.run([sys.executable, "-m", "reelscope"], cwd=REPO, capture_output=True, text=True, timeout=120)
    assert out.returncode == 2 and "root" in out.stderr
