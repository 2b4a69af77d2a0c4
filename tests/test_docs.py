"""Tests that the job catalog documentation stays in sync with the code."""

import inspect
from pathlib import Path

from barlake.plans.catalog import all_jobs


def test_every_job_is_listed_with_its_description():
    catalog = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    for name, job in all_jobs().items():
        description = " ".join(inspect.getdoc(job).split()).replace("``", "`")
        assert f"| `{name}` | {description} |" in catalog
