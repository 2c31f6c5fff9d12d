"""Every job with SQL returns the rows the SQL states, on clean and on dirty tables."""

from __future__ import annotations

import pytest

from flowsight.plans import jobs
from flowsight.plans.sql import oracle_queries
from tests.conftest import assert_same_rows, table_folder

QUERIES = sorted(oracle_queries())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_job_matches_sql(spark, name, folder):
    path = table_folder(folder)
    assert_same_rows(getattr(jobs, name)(spark, path), path, oracle_queries()[name])
