"""Every job that has reference SQL returns exactly the rows DuckDB computes from it."""

import pytest

from hostelry.plans.expected import reference_sql
from tests.conftest import assert_same_rows, data_root

from hostelry.plans import catalog

SQL = reference_sql()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, sf):
    root = data_root(sf)
    df = catalog.JOBS[name](spark, root)
    assert_same_rows(df, SQL[name], root)
