"""Series jobs against reference SQL over the test tables."""

from __future__ import annotations

import os

import pytest

from rillet.plans import series as S
from rillet.plans import series_reference_sql as R
from tests.conftest import data_root
from tests.oracle import assert_matches_sql

CASES = [
    (S.parse_payloads, R.PARSE_PAYLOADS_SQL),
    (S.clean_observations, R.CLEAN_OBSERVATIONS_SQL),
    (S.latest_observations, R.LATEST_OBSERVATIONS_SQL),
    (S.series_refresh_result, R.SERIES_REFRESH_SQL),
    (S.series_latest_value, R.SERIES_LATEST_VALUE_SQL),
    (S.series_merge_source_wins, R.SERIES_MERGE_SOURCE_WINS_SQL),
    (S.revised_observations, R.REVISED_OBSERVATIONS_SQL),
    (S.int_series_truncation, R.INT_SERIES_TRUNCATION_SQL),
    (S.series_views, R.SERIES_VIEWS_SQL),
    (S.uncataloged_series, R.UNCATALOGED_SERIES_SQL),
    (S.late_payloads, R.LATE_PAYLOADS_SQL),
    (S.payload_repeated_dates, R.PAYLOAD_REPEATED_DATES_SQL),
    (S.payload_status, R.PAYLOAD_STATUS_SQL),
    (S.series_status, R.SERIES_STATUS_SQL),
    (S.series_database_tables, R.SERIES_DATABASE_TABLES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    tables_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql)
