"""Invoice amounts, totals, numbering, customer links and documents."""

import datetime as dt
from decimal import Decimal

import pytest

from shelfcast.operators import invoices as inv
from shelfcast.plans import billing
from tests.helpers import assert_same_rows, duckdb_rows, spark_rows

CASES = [
    (billing.invoice_line_amounts, billing.INVOICE_LINE_AMOUNTS_SQL),
    (billing.invoice_totals, billing.INVOICE_TOTALS_SQL),
    (billing.assign_invoice_numbers, billing.ASSIGN_INVOICE_NUMBERS_SQL),
    (billing.attach_customers, billing.ATTACH_CUSTOMERS_SQL),
    (billing.find_invoices, billing.FIND_INVOICES_SQL),
    (billing.create_invoices, billing.CREATE_INVOICES_SQL),
]

LINE_SCHEMA = ("id string, invoice_id string, item_name string, description string, "
               "quantity int, unit_price decimal(20,2), tax_rate decimal(7,4)")
INVOICE_SCHEMA = ("id string, invoice_number string, customer_id string, issue_date date, "
                  "due_date date, discount decimal(20,2), status string, currency string, "
                  "notes string, created_at timestamp_ntz")


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(spark_rows(job(spark, tables)), duckdb_rows(tables, sql))


def _invoice(i, number=None, discount=None, created=None, customer=None):
    return (i, number, customer, dt.date(2024, 1, 1), None,
            Decimal(discount) if discount is not None else None, "DRAFT", "INR", None,
            created or dt.datetime(2024, 1, 1))


def test_totals_round_tax_per_line(spark):
    lines = spark.createDataFrame([
        ("l1", "a", "x", None, 1, Decimal("0.25"), Decimal("10")),
        ("l2", "a", "x", None, 1, Decimal("0.25"), Decimal("10")),
        ("l3", "a", "y", None, 3, Decimal("19.99"), None),
        ("l4", "c", "z", None, None, Decimal("1.00"), None),
    ], LINE_SCHEMA)
    invoices = spark.createDataFrame([_invoice("a", discount="5"), _invoice("b", discount="5"),
                                      _invoice("c")], INVOICE_SCHEMA)
    totals, rejected = inv.invoice_totals(invoices, lines)
    got = {r.id: (r.subtotal, r.tax_amount, r.total_amount) for r in totals.collect()}
    assert got == {"a": (Decimal("60.47"), Decimal("0.06"), Decimal("55.53")),
                   "b": (Decimal("0.00"), Decimal("0.00"), Decimal("-5.00"))}
    assert [r.id for r in rejected.collect()] == ["c"]
    amounts, invalid = inv.invoice_line_amounts(lines)
    assert {r.id: r.tax_amount for r in amounts.collect()}["l1"] == Decimal("0.03")
    assert [(r.line_id, r.invoice_id) for r in invalid.collect()] == [("l4", "c")]


def test_negative_tax_rounds_away_from_zero(spark):
    lines = spark.createDataFrame([("l1", "a", "x", None, -1, Decimal("0.25"), Decimal("10"))],
                                  LINE_SCHEMA)
    amounts, _ = inv.invoice_line_amounts(lines)
    assert amounts.collect()[0].tax_amount == Decimal("-0.03")


def test_numbers_continue_counter_and_never_truncate(spark):
    pending = spark.createDataFrame(
        [_invoice(f"i{k}", created=dt.datetime(2024, 1, 1, 0, 0, k % 3)) for k in range(7)],
        INVOICE_SCHEMA).drop("invoice_number")
    counters = spark.createDataFrame([(2026, 99999)], "year int, last_number bigint")
    numbered, new = inv.assign_invoice_numbers(pending, counters, dt.date(2026, 5, 1))
    rows = sorted(numbered.collect(), key=lambda r: (r.created_at, r.id))
    assert [r.invoice_number for r in rows] == [f"INV-2026-{100000 + k}" for k in range(7)]
    assert {r.next_counter for r in rows} == {100006}
    numbered, new = inv.assign_invoice_numbers(pending.limit(1), counters, dt.date(2027, 1, 2))
    assert numbered.collect()[0].invoice_number == "INV-2027-00001"
    assert new.collect()[0].last_number == 1


def test_numbering_is_independent_of_partitioning(spark):
    pending = spark.createDataFrame(
        [_invoice(f"i{k:03d}", created=dt.datetime(2024, 1, 1 + k % 5)) for k in range(200)],
        INVOICE_SCHEMA).drop("invoice_number")
    counters = spark.createDataFrame([], "year int, last_number bigint")
    a = {r.id: r.invoice_number for r in
         inv.assign_invoice_numbers(pending, counters, dt.date(2024, 6, 1))[0].collect()}
    b = {r.id: r.invoice_number for r in
         inv.assign_invoice_numbers(pending.repartition(13), counters,
                                    dt.date(2024, 6, 1))[0].collect()}
    assert a == b and len(set(a.values())) == 200


def test_blank_customers_are_not_linked(spark):
    # Made-up customer records for the test.
    customers = spark.createDataFrame([
        ("c1", None, "", "  ", "\t", " \t "),
        ("c2", None, None, None, None, "x"),
    ], "id string, name string, email string, phone string, gstin string, address string")
    invoices = spark.createDataFrame([_invoice("a", customer="c1"), _invoice("b", customer="c2"),
                                      _invoice("c", customer="zz")], INVOICE_SCHEMA)
    got = {r.id: r.customer_id for r in inv.attach_customers(invoices, customers).collect()}
    assert got == {"a": None, "b": "c2", "c": None}


def test_documents_match_totals(spark, odd_dir):
    docs = billing.invoice_documents(spark, odd_dir).collect()
    totals = {r.id: r for r in billing.invoice_totals(spark, odd_dir).collect()}
    assert docs
    for d in docs:
        assert d.invoice_number is not None
        assert d.object_key == f"invoices/{d.invoice_number}.pdf"
        t = totals[d.id]
        assert (d.subtotal, d.tax_amount, d.total_amount) == (t.subtotal, t.tax_amount,
                                                              t.total_amount)
        assert sum((i.total_price for i in d.items), Decimal("0")) == d.subtotal
        assert [i.id for i in d.items] == sorted(i.id for i in d.items)
