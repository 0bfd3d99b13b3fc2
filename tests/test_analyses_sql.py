"""Each job agrees with its plain SQL statement run by DuckDB over the same tables."""

import pytest

from creditlens import jobs
from creditlens.plans import reference_sql, reference_sql_names
from tests.compare import assert_same_rows, duckdb_result

NAMES = [n for n in reference_sql_names() if hasattr(jobs, n)]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    got = getattr(jobs, name)(spark, data_dir).collect()
    expected = duckdb_result(data_dir, reference_sql(name))
    assert_same_rows(got, expected)
