"""Every job that has reference SQL returns what the SQL states, on two scales and on the odd tables."""

import pytest

from tests.support import compare, duck
from tradecast import jobs
from tradecast.sql import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf001, name):
    got = getattr(jobs, name)(spark, sf001)
    ref = duck(sf001).execute(SQL[name]).df()
    assert compare(got, ref) == []


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    got = getattr(jobs, name)(spark, odd)
    ref = duck(odd).execute(SQL[name]).df()
    assert compare(got, ref) == []
