"""Every job that has reference SQL returns the same rows as DuckDB running it."""

import pytest

from gavel.plans import jobs
from gavel.plans.oracles import oracle_queries
from tests.conftest import data_root
from tests.sqlcheck import same_rows

ORACLES = oracle_queries()


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, name, table_set):
    job = getattr(jobs, name, None)
    if job is None:
        pytest.skip(f"{name} is not a batch job")
    data_dir = f"{data_root()}/{table_set}"
    ok, detail = same_rows(job(spark, data_dir), data_dir, ORACLES[name])
    assert ok, detail
