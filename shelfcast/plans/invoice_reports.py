"""How well a customer's past invoices foretell the status of the next one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.sources.tables import read_table

STATUSES = ("SENT", "PAID", "OVERDUE")


def status_history(invoices: DataFrame) -> DataFrame:
    """Per invoice: its ``status``, and its customer's earlier invoices, ``n`` in all and by status.

    Only days before the invoice's own count.  They are summed per customer
    and day first, so the window of a customer with very many invoices holds
    one row per day.
    """
    rows = invoices.where(F.col("status").isin(*STATUSES)).select("customer_id", "issue_date", "status")
    dated = F.col("customer_id").isNotNull() & F.col("issue_date").isNotNull()
    days = rows.where(dated).groupBy("customer_id", "issue_date").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("status") == s).alias(s) for s in STATUSES])
    before = Window.partitionBy("customer_id").orderBy("issue_date").rowsBetween(
        Window.unboundedPreceding, -1)
    counts = ["n", *STATUSES]
    past = days.select("customer_id", "issue_date", *[
        F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in counts])
    known = rows.where(dated).join(past, ["customer_id", "issue_date"])
    return known.select("status", *counts).unionByName(
        rows.where(~dated).select("status", *[F.lit(0).cast("long").alias(c) for c in counts]))


def invoice_status_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chances of an invoice being sent, paid or overdue against what happened, in ten bins.

    A status's chance is its share of the customer's earlier invoices, with
    one of each status added.  Bins include their upper bound; they are found
    in whole numbers, so no chance falls beside its bin by rounding.
    """
    chances = F.array(*[F.struct(F.lit(s).alias("status"), (F.col(s) + 1).alias("k"),
                                 (F.col("status") == s).alias("is_status")) for s in STATUSES])
    judged = status_history(read_table(spark, tables_dir, "invoices")).select(
        (F.col("n") + 3).alias("n"), F.inline(chances))
    return judged.groupBy("status", F.expr("cast((10 * k + n - 1) div n as int)").alias("bin")).agg(
        F.count(F.lit(1)).alias("invoice_count"), F.avg(F.col("k") / F.col("n")).alias("mean_probability"),
        F.avg(F.col("is_status").cast("double")).alias("positive_rate"))


# The same result in DuckDB SQL, each invoice joined with all earlier ones of its customer.
INVOICE_STATUS_CALIBRATION_SQL = """
WITH judged AS (
  SELECT row_number() OVER () AS r, customer_id, issue_date, status
  FROM invoices WHERE status IN ('SENT', 'PAID', 'OVERDUE')
),
chances AS (
  SELECT s.status, a.r, any_value(a.status) = s.status AS is_status,
         count(b.r) FILTER (b.status = s.status) + 1 AS k, count(b.r) + 3 AS n
  FROM judged a CROSS JOIN (VALUES ('SENT'), ('PAID'), ('OVERDUE')) s(status)
  LEFT JOIN judged b ON b.customer_id = a.customer_id AND b.issue_date < a.issue_date
  GROUP BY s.status, a.r
)
SELECT status, CAST((10 * k + n - 1) // n AS INTEGER) AS bin, count(*) AS invoice_count,
       avg(k / n) AS mean_probability, avg(CAST(is_status AS INTEGER)) AS positive_rate
FROM chances GROUP BY ALL"""
