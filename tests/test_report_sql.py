import pytest

from tests.helpers import duckdb_rows, rows
from voltaic.plans import report_sql, runs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(report_sql.QUERIES))
def test_report_matches_report_sql(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    got = getattr(runs, name)(spark, tables)
    expected = duckdb_rows(tables, report_sql.QUERIES[name])
    assert rows(got.collect()) == rows(expected)
