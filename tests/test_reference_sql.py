"""Every query with reference SQL returns exactly the rows the SQL states."""

import pytest

from kerbside.plans.sql import names
from tests.catalog import QUERIES
from tests.compare import diff
from tests.conftest import tables

WITH_SQL = [n for n in names() if n in QUERIES]


def test_every_sql_file_has_a_query():
    assert set(names()) <= set(QUERIES)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, name, sf):
    folder = tables(sf)
    problem = diff(QUERIES[name](spark, folder), folder, name)
    assert problem is None, problem
