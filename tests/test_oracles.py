import pytest

from tests.compare import canonical, duck
from tests.oracle_cases import CASES

SLOW = {"incremental_panel_refresh", "ingest_lines_stream"}


@pytest.fixture(scope="module")
def small_duck(small_dir):
    return duck(small_dir)


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_its_sql_definition(spark, small_dir, small_duck, name):
    job, sql = CASES[name]
    got = job(spark, small_dir).toPandas()
    want = small_duck.execute(sql).df()
    assert list(got.columns) == list(want.columns)
    assert canonical(got) == canonical(want)


@pytest.mark.parametrize("name", sorted(set(CASES) - SLOW))
def test_job_matches_its_sql_definition_on_odd_rows(spark, odd_dir, odd_duck, name):
    job, sql = CASES[name]
    got = job(spark, odd_dir).toPandas()
    want = odd_duck.execute(sql).df()
    assert canonical(got) == canonical(want)
