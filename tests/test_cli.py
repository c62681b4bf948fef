"""Command-line entry points end with a non-zero status on errors."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(args):
    env = dict(os.environ, PYTHONPATH=ROOT)
    return subprocess.run([sys.executable, *args], cwd=ROOT, env=env, capture_output=True, text=True, timeout=600)


def test_report_fails_on_missing_input():
    out = tempfile.mkdtemp(prefix="report-")
    result = _run(["-m", "meteolake.plans.daily_report", os.path.join(out, "no-such-input"), out])
    assert result.returncode != 0


def test_job_runner_lists_jobs():
    result = _run(["-m", "meteolake", "--list"])
    assert result.returncode == 0 and "monthly_metrics" in result.stdout.split()
