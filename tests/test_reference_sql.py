"""Each job stated by reference SQL gives the same rows as that SQL run with DuckDB."""

from __future__ import annotations

import os

import pytest

from fleetflow.plans import jobs, reference_sql
from tests import compare

JOBS = {name: getattr(jobs, "business_keys" if name == "business_key" else name) for name in reference_sql.BY_JOB}


def folders(data_dir: str) -> list[str]:
    found = [f"{data_dir}/sf0.001"]
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")) if not os.path.isdir(f"{data_dir}/odd") else data_dir, "odd")
    if os.path.isdir(odd):
        found.append(odd)
    return found


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_dir, name):
    for folder in folders(data_dir):
        con = compare.duck(folder)
        got = compare.rows_of_spark(JOBS[name](spark, folder))
        want = compare.rows_of_duck(con, reference_sql.BY_JOB[name])
        problems = compare.diff(got, want)
        assert not problems, f"{name} on {folder}:\n" + "\n".join(problems)
