"""Each job with reference SQL returns the same bag of rows as DuckDB does."""

import pytest

from martkit import jobs
from martkit.plans import reference_sql, reference_sql_names
from martkit.testing import diff, duckdb_rows, spark_rows

NAMES = reference_sql_names()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    root = str(data_dir / folder)
    expected = duckdb_rows(reference_sql(name), root)
    actual = spark_rows(getattr(jobs, name)(spark, root))
    assert diff(expected, actual) == ""
