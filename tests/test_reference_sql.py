"""Every query with reference SQL must return exactly the rows DuckDB returns for it."""

import pytest

from marginflow.operators.reference_sql import TIMED_REPORT_SQL
from marginflow.plans import published, reports
from tests.compare import diff, duck, rows_of_spark, rows_of_sql
from tests.conftest import data_dir

DATASETS = ("sf0.01", "odd")


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(TIMED_REPORT_SQL))
def test_timed_report_matches_reference_sql(spark, name, dataset):
    root = f"{data_dir()}/{dataset}"
    actual = rows_of_spark(getattr(reports, name)(spark, root, calculated_at="2025-01-01 00:00:00"))
    expected = rows_of_sql(duck(root), TIMED_REPORT_SQL[name])
    assert actual == expected, diff(actual, expected)
