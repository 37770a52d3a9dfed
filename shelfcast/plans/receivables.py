"""Payment jobs: look payments up, set them against invoices, age what is open."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import invoices as inv
from shelfcast.operators import receivables as rec
from shelfcast.plans.billing import AS_OF, LINE_AMOUNTS_SQL, REAL_CUSTOMERS_SQL
from shelfcast.session import table_path
from shelfcast.sources.tables import read_table, write_parquet


def find_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All successful payments, each once."""
    payments = read_table(spark, tables_dir, "payments").dropDuplicates(["id"])
    return inv.find_payments(payments, status="SUCCESS")


def _totals(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return inv.invoice_totals(read_table(spark, tables_dir, "invoices"),
                              read_table(spark, tables_dir, "invoice_lines"))


def reconcile_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is paid and open on every invoice; payments without an invoice are reported."""
    payments = read_table(spark, tables_dir, "payments")
    totals, rejected = _totals(spark, tables_dir)
    write_parquet(rec.payments_without_invoice(payments, totals, rejected),
                  table_path(spark, "payments_without_invoice"))
    return rec.reconcile_payments(totals, payments).select(
        "id", "total_amount", "paid_amount", "payment_count", "last_payment", "balance",
        "outcome", "status_conflict")


def receivables_ageing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each customer still owes on issued invoices, by how long it is overdue."""
    totals, _ = _totals(spark, tables_dir)
    balances = rec.reconcile_payments(totals, read_table(spark, tables_dir, "payments"))
    return rec.receivables_ageing(balances, read_table(spark, tables_dir, "invoice_customers"), AS_OF)


# --- the same results in DuckDB SQL ------------------------------------------

FIND_PAYMENTS_SQL = """
SELECT DISTINCT ON (id) id, invoice_id, amount, payment_date, method, transaction_id, status
FROM payments WHERE status = 'SUCCESS'"""

# Invoice totals with the sum, number and last date of the payments that count.
BALANCES_SQL = LINE_AMOUNTS_SQL + """,
paid AS (
  SELECT invoice_id, sum(amount) AS amount, count(*) AS n, max(payment_date) AS last_payment
  FROM (SELECT DISTINCT ON (id) * FROM payments)
  WHERE status = 'SUCCESS' AND amount IS NOT NULL GROUP BY 1
),
sides AS (
  SELECT i.*, CAST(COALESCE(s.st, 0) + COALESCE(s.tx, 0) - COALESCE(i.discount, 0)
                   AS DECIMAL(20,2)) AS total_amount,
         CAST(COALESCE(p.amount, 0) AS DECIMAL(20,2)) AS paid_amount,
         CAST(COALESCE(p.n, 0) AS BIGINT) AS payment_count, p.last_payment
  FROM invoices i LEFT JOIN sums s ON s.invoice_id = i.id LEFT JOIN paid p ON p.invoice_id = i.id
  WHERE i.id NOT IN (SELECT invoice_id FROM bad)
),
balances AS (SELECT *, CAST(total_amount - paid_amount AS DECIMAL(20,2)) AS balance FROM sides)"""

RECONCILE_PAYMENTS_SQL = "WITH " + BALANCES_SQL + """
SELECT id, total_amount, paid_amount, payment_count, last_payment, balance,
       CASE WHEN balance = 0 THEN 'settled' WHEN balance < 0 THEN 'in_credit'
            WHEN paid_amount > 0 THEN 'part_paid' ELSE 'unpaid' END AS outcome,
       COALESCE(status = 'PAID' AND balance > 0 OR status IN ('SENT', 'OVERDUE') AND balance <= 0,
                false) AS status_conflict
FROM balances"""

RECEIVABLES_AGEING_SQL = "WITH " + BALANCES_SQL + ", " + REAL_CUSTOMERS_SQL + """,
owed AS (
  SELECT COALESCE(r.id, 'unassigned') AS customer_id, COALESCE(b.currency, 'INR') AS currency,
         b.balance, COALESCE(DATE '2017-08-16' - COALESCE(b.due_date, b.issue_date), 0) AS late
  FROM balances b LEFT JOIN real r ON b.customer_id = r.id
  WHERE b.invoice_number IS NOT NULL AND b.balance > 0
)
SELECT customer_id, currency, count(*) AS invoice_count,
       CAST(COALESCE(sum(balance) FILTER (late <= 0), 0) AS DECIMAL(20,2)) AS not_due,
       CAST(COALESCE(sum(balance) FILTER (late BETWEEN 1 AND 30), 0) AS DECIMAL(20,2)) AS days_1_30,
       CAST(COALESCE(sum(balance) FILTER (late BETWEEN 31 AND 60), 0) AS DECIMAL(20,2)) AS days_31_60,
       CAST(COALESCE(sum(balance) FILTER (late BETWEEN 61 AND 90), 0) AS DECIMAL(20,2)) AS days_61_90,
       CAST(COALESCE(sum(balance) FILTER (late > 90), 0) AS DECIMAL(20,2)) AS over_90,
       CAST(sum(balance) AS DECIMAL(20,2)) AS open_balance
FROM owed GROUP BY ALL"""
