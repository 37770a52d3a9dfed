"""Payments against invoices, and what customers still owe."""

import datetime as dt
from decimal import Decimal

import pytest

from shelfcast.operators import receivables as rec
from shelfcast.plans import receivables
from tests.helpers import assert_same_rows, duckdb_rows, spark_rows

CASES = [
    (receivables.find_payments, receivables.FIND_PAYMENTS_SQL),
    (receivables.reconcile_payments, receivables.RECONCILE_PAYMENTS_SQL),
    (receivables.receivables_ageing, receivables.RECEIVABLES_AGEING_SQL),
]
PAYMENT_SCHEMA = ("id long, invoice_id string, amount decimal(20,2), payment_date timestamp_ntz, "
                  "status string")
DAY = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(spark_rows(job(spark, tables)), duckdb_rows(tables, sql))


def _payments(spark, rows):
    # Made-up payments for the test.
    return spark.createDataFrame([(i, invoice, amount and Decimal(amount), DAY, status)
                                  for i, invoice, amount, status in rows], PAYMENT_SCHEMA)


def test_outcomes(spark):
    totals = spark.createDataFrame(
        [(i, status, Decimal(10)) for i, status in [
            ("a", "PAID"), ("b", "SENT"), ("c", "PAID"), ("d", "OVERDUE"), ("e", None)]],
        "id string, status string, total_amount decimal(20,2)")
    payments = _payments(spark, [
        (1, "a", "12", "SUCCESS"), (1, "a", "12", "SUCCESS"), (2, "a", "-2", "SUCCESS"),
        (3, "b", "11", "SUCCESS"), (4, "c", "4", "SUCCESS"), (5, "d", "10", "FAILED"),
        (6, "d", None, "SUCCESS"), (7, None, "9", "SUCCESS")])
    got = {r.id: (r.outcome, r.payment_count, r.status_conflict)
           for r in rec.reconcile_payments(totals, payments).collect()}
    assert got == {"a": ("settled", 2, False), "b": ("in_credit", 1, True),
                   "c": ("part_paid", 1, True), "d": ("unpaid", 0, False), "e": ("unpaid", 0, False)}


def test_payments_without_invoice_have_a_reason(spark):
    ids = "id string"
    payments = _payments(spark, [(1, "a", "1", "SUCCESS"), (2, "bad", "1", "SUCCESS"),
                                 (3, "zz", "1", "FAILED"), (4, None, "1", "SUCCESS"),
                                 (4, None, "1", "SUCCESS")])
    out = rec.payments_without_invoice(payments, spark.createDataFrame([("a",)], ids),
                                       spark.createDataFrame([("bad",)], ids))
    assert {r.id: r.reason for r in out.collect()} == {
        2: "invoice has no total", 3: "unknown invoice", 4: "names no invoice"}
    assert out.count() == 3
