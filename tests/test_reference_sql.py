"""Jobs checked against their reference SQL, run by DuckDB over the same tables,
on the regular tables and on the odd ones (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from tabscope.plans import profiling

from .compare import assert_same, duck
from .conftest import tables

CASES = [
    (profiling.column_info, profiling.COLUMN_INFO_SQL),
    (profiling.dataset_overview, profiling.DATASET_OVERVIEW_SQL),
    (profiling.missing_by_column, profiling.MISSING_BY_COLUMN_SQL),
    (profiling.duplicate_count, profiling.DUPLICATE_COUNT_SQL),
    (profiling.numeric_summary, profiling.NUMERIC_SUMMARY_SQL),
    (profiling.categorical_summary, profiling.CATEGORICAL_SUMMARY_SQL),
    (profiling.top_categories, profiling.TOP_CATEGORIES_SQL),
    (profiling.kpi_summary, profiling.KPI_SUMMARY_SQL),
    (profiling.iqr_outlier_counts, profiling.IQR_OUTLIER_COUNTS_SQL),
    (profiling.id_columns, profiling.ID_COLUMNS_SQL),
    (profiling.approx_top_accounts, profiling.APPROX_TOP_ACCOUNTS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return tables(request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, con, job, sql):
    assert_same(job(spark, folder), con, sql)
