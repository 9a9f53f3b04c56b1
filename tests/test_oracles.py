"""Every job whose result SQL can state, compared with DuckDB over the same tables.

Runs on the smallest scale and on the deliberately messy copy of the tables
(nulls, repeated rows and repeated keys) when it is present.
"""

import os

import pytest

from compare import diff, duck_views
from eventide.plans import sql
from eventide.plans.registry import JOBS

CHECKED = [name for name in JOBS if name in sql.available()]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duck_views(path)


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_sql(spark, data, name):
    path, con = data
    assert diff(JOBS[name](spark, path), con, sql.load(name)) == ""


def test_most_jobs_have_sql():
    assert len(CHECKED) >= 60
