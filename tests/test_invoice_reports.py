"""Calibration of invoice statuses against SQL that compares every pair of invoices."""

import pytest

from shelfcast.plans import invoice_reports
from tests.helpers import assert_same_rows, duckdb_rows, spark_rows


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_status_calibration_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(spark_rows(invoice_reports.invoice_status_calibration(spark, tables)),
                     duckdb_rows(tables, invoice_reports.INVOICE_STATUS_CALIBRATION_SQL))
