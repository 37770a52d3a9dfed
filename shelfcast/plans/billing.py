"""Billing jobs over whole invoice tables.

A billing run takes every pending (unnumbered) invoice, sets aside those with
a line that cannot be priced, links customers that carry real details,
numbers the rest consecutively on the current year's counter, totals them
and saves the invoices, their priced lines, the counters and one
render-ready document record per new invoice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import invoices as inv
from shelfcast.session import table_path
from shelfcast.sources.tables import publish, read_table, write_parquet

# The billing date of the runs below: numbers are issued in its year.
AS_OF = dt.date(2017, 8, 16)
INVOICE_COLUMNS = ["id", "invoice_number", "customer_id", "issue_date", "due_date",
                   "discount", "status", "currency", "notes", "created_at"]


def _tables(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, "invoices"),
            read_table(spark, tables_dir, "invoice_lines"),
            read_table(spark, tables_dir, "invoice_customers"))


def invoice_line_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and tax of every priceable line; unpriceable lines are reported."""
    lines = read_table(spark, tables_dir, "invoice_lines")
    amounts, invalid = inv.invoice_line_amounts(lines)
    write_parquet(invalid, table_path(spark, "invoice_lines_rejected"))
    return amounts.select("id", "invoice_id", "total_price", "tax_amount")


def invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subtotal, tax, discount and total per invoice; rejected invoices are reported."""
    invoices, lines, _ = _tables(spark, tables_dir)
    totals, rejected = inv.invoice_totals(invoices, lines)
    write_parquet(rejected, table_path(spark, "invoices_rejected"))
    return totals.select("id", "subtotal", "tax_amount", "discount", "total_amount")


def assign_invoice_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number every unnumbered invoice on the current year's counter; save the counters."""
    invoices = read_table(spark, tables_dir, "invoices")
    counters = inv.year_counters(invoices)
    pending = invoices.where(F.col("invoice_number").isNull()).drop("invoice_number")
    numbered, new_counters = inv.assign_invoice_numbers(pending, counters, AS_OF)
    save_counters(spark, counters, new_counters)
    return numbered.select("id", "invoice_number", "next_counter")


def save_counters(spark: SparkSession, counters: DataFrame, new_counters: DataFrame) -> None:
    """Write the per-year counters with the new values replacing their years."""
    kept = counters.join(new_counters.select("year"), "year", "left_anti")
    write_parquet(kept.unionByName(new_counters).coalesce(1),
                  table_path(spark, "invoice_sequence"))


def attach_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each invoice with its customer link, kept only for customers with real details."""
    invoices, _, customers = _tables(spark, tables_dir)
    return inv.attach_customers(invoices, customers).select("id", "customer_id")


def find_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overdue invoices for follow-up (status matched exactly)."""
    invoices = read_table(spark, tables_dir, "invoices")
    return inv.find_invoices(invoices, status="OVERDUE")


def invoice_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested render-ready record per issued invoice."""
    invoices, lines, customers = _tables(spark, tables_dir)
    return inv.invoice_documents(invoices, lines, customers)


def create_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing run over pending invoices: reject, link, number, total and save."""
    invoices, lines, customers = _tables(spark, tables_dir)
    counters = inv.year_counters(invoices)
    pending = invoices.where(F.col("invoice_number").isNull())
    totals, rejected = inv.invoice_totals(pending, lines)
    write_parquet(rejected, table_path(spark, "billing_rejected"))
    linked = inv.attach_customers(totals.drop("invoice_number"), customers)
    numbered, new_counters = inv.assign_invoice_numbers(linked, counters, AS_OF)
    created = publish(spark, numbered.drop("next_counter"), table_path(spark, "billed_invoices"))
    amounts, _ = inv.invoice_line_amounts(lines)
    write_parquet(amounts.join(created.select(F.col("id").alias("invoice_id")), "invoice_id",
                               "left_semi"),
                  table_path(spark, "billed_invoice_lines"))
    save_counters(spark, counters, new_counters)
    write_parquet(inv.invoice_documents(created.select(*INVOICE_COLUMNS), lines, customers),
                  table_path(spark, "billed_invoice_documents"))
    return created.select("id", "invoice_number", "customer_id", "subtotal", "tax_amount",
                          "discount", "total_amount", "status")


# --- the same results in DuckDB SQL ------------------------------------------

# Priced lines: total and per-line tax rounded half away from zero.
LINE_AMOUNTS_SQL = """
priced AS (
  SELECT id, invoice_id, CAST(unit_price * quantity AS DECIMAL(20,2)) AS total_price,
         CAST(COALESCE(round(CAST(unit_price * quantity AS DECIMAL(20,2)) * tax_rate * 0.01, 2), 0)
              AS DECIMAL(20,2)) AS tax_amount
  FROM invoice_lines WHERE quantity IS NOT NULL AND unit_price IS NOT NULL
),
bad AS (SELECT DISTINCT invoice_id FROM invoice_lines
        WHERE quantity IS NULL OR unit_price IS NULL),
sums AS (SELECT invoice_id, sum(total_price) AS st, sum(tax_amount) AS tx
         FROM priced GROUP BY 1)"""

INVOICE_LINE_AMOUNTS_SQL = "WITH " + LINE_AMOUNTS_SQL + """
SELECT id, invoice_id, total_price, tax_amount FROM priced"""

INVOICE_TOTALS_SQL = "WITH " + LINE_AMOUNTS_SQL + """
SELECT i.id, CAST(COALESCE(s.st, 0) AS DECIMAL(20,2)) AS subtotal,
       CAST(COALESCE(s.tx, 0) AS DECIMAL(20,2)) AS tax_amount,
       CAST(COALESCE(i.discount, 0) AS DECIMAL(20,2)) AS discount,
       CAST(COALESCE(s.st, 0) + COALESCE(s.tx, 0) - COALESCE(i.discount, 0) AS DECIMAL(20,2))
         AS total_amount
FROM invoices i LEFT JOIN sums s ON s.invoice_id = i.id
WHERE i.id NOT IN (SELECT invoice_id FROM bad)"""

# Last counter of 2017 among existing numbers.
COUNTER_2017_SQL = """
base AS (
  SELECT COALESCE(max(CAST(regexp_extract(invoice_number, '^INV-(\\d+)-(\\d+)$', 2) AS BIGINT))
                  FILTER (WHERE regexp_extract(invoice_number, '^INV-(\\d+)-(\\d+)$', 1) = '2017'),
                  0) AS b
  FROM invoices
)"""

ASSIGN_INVOICE_NUMBERS_SQL = "WITH " + COUNTER_2017_SQL + """,
p AS (SELECT id, row_number() OVER (ORDER BY created_at, id) AS rn
      FROM invoices WHERE invoice_number IS NULL)
SELECT p.id, printf('INV-%d-%05d', 2017, b + rn) AS invoice_number,
       CAST(b + (SELECT count(*) FROM p) AS BIGINT) AS next_counter
FROM p, base"""

# Customers with at least one field holding a non-blank character.
REAL_CUSTOMERS_SQL = """
real AS (
  SELECT id FROM invoice_customers
  WHERE regexp_matches(COALESCE(name, ''), '\\S') OR regexp_matches(COALESCE(email, ''), '\\S')
     OR regexp_matches(COALESCE(phone, ''), '\\S') OR regexp_matches(COALESCE(gstin, ''), '\\S')
     OR regexp_matches(COALESCE(address, ''), '\\S')
)"""

ATTACH_CUSTOMERS_SQL = "WITH " + REAL_CUSTOMERS_SQL + """
SELECT i.id, r.id AS customer_id FROM invoices i LEFT JOIN real r ON i.customer_id = r.id"""

FIND_INVOICES_SQL = """
SELECT id, invoice_number, customer_id, issue_date, due_date, discount, status, currency,
       notes, created_at
FROM invoices WHERE status = 'OVERDUE'"""

CREATE_INVOICES_SQL = "WITH " + LINE_AMOUNTS_SQL + ", " + COUNTER_2017_SQL + ", " + \
    REAL_CUSTOMERS_SQL + """,
p AS (
  SELECT i.*, row_number() OVER (ORDER BY i.created_at, i.id) AS rn
  FROM invoices i
  WHERE i.invoice_number IS NULL AND i.id NOT IN (SELECT invoice_id FROM bad)
)
SELECT p.id, printf('INV-%d-%05d', 2017, b + rn) AS invoice_number, r.id AS customer_id,
       CAST(COALESCE(s.st, 0) AS DECIMAL(20,2)) AS subtotal,
       CAST(COALESCE(s.tx, 0) AS DECIMAL(20,2)) AS tax_amount,
       CAST(COALESCE(p.discount, 0) AS DECIMAL(20,2)) AS discount,
       CAST(COALESCE(s.st, 0) + COALESCE(s.tx, 0) - COALESCE(p.discount, 0) AS DECIMAL(20,2))
         AS total_amount,
       p.status
FROM p CROSS JOIN base LEFT JOIN sums s ON s.invoice_id = p.id
LEFT JOIN real r ON p.customer_id = r.id"""
