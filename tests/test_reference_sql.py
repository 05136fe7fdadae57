"""Every job that has reference SQL returns the same rows as DuckDB running it."""

import os

import pytest

from tests import compare
from yieldlens import jobs
from yieldlens.reference_sql import reference_queries

NAMES = sorted(n for n in reference_queries() if hasattr(jobs, n))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, scale, name):
    tables_dir = os.path.join(data_root, scale)
    problems = compare.diff(getattr(jobs, name)(spark, tables_dir), reference_queries()[name], tables_dir)
    assert not problems, problems
