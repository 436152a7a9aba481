"""Tests for the command-line interface."""

import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq

from lintel.cli import discover_jobs

ROOT = Path(__file__).parents[1]


def test_every_job_has_docstring_and_readme_entry():
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name, job in discover_jobs().items()
        if not job.__doc__ or f"`{name}`" not in readme
    ] == []
