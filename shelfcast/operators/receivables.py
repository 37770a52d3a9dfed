"""What invoices have been paid, and what customers still owe.

A payment counts when it succeeded and has an amount; money sent back is a
negative amount.  A payment that was delivered more than once appears as equal
rows sharing an ``id`` and counts once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.invoices import MONEY, attach_customers, zero

# Last day late of each overdue column; later ones are in over_90.
AGE_BANDS = {"not_due": 0, "days_1_30": 30, "days_31_60": 60, "days_61_90": 90}
NO_CUSTOMER = "unassigned"
HOME_CURRENCY = "INR"


def reconcile_payments(totals: DataFrame, payments: DataFrame) -> DataFrame:
    """Every invoice total with what was paid on it and what is open.

    Adds ``paid_amount``, ``payment_count``, ``last_payment``, ``balance``,
    ``outcome`` (settled, in_credit, part_paid or unpaid) and
    ``status_conflict``: the invoice is marked PAID with money open, or SENT or
    OVERDUE with none.
    """
    counting = payments.dropDuplicates(["id"]).where(
        (F.col("status") == "SUCCESS") & F.col("amount").isNotNull()
        & F.col("invoice_id").isNotNull())
    paid = counting.groupBy(F.col("invoice_id").alias("id")).agg(
        F.sum("amount").alias("_paid"), F.count(F.lit(1)).alias("_payments"),
        F.max("payment_date").alias("last_payment"))
    out = totals.join(paid, "id", "left").withColumns({
        "paid_amount": F.coalesce(F.col("_paid"), zero()).cast(MONEY),
        "payment_count": F.coalesce(F.col("_payments"), F.lit(0)).cast("long")})
    out = out.withColumn("balance", (F.col("total_amount") - F.col("paid_amount")).cast(MONEY))
    balance, is_open = F.col("balance"), F.col("balance") > 0
    outcome = (F.when(balance == 0, "settled").when(balance < 0, "in_credit")
               .when(F.col("paid_amount") > 0, "part_paid").otherwise("unpaid"))
    conflict = ((F.col("status") == "PAID") & is_open) | (
        F.col("status").isin("SENT", "OVERDUE") & ~is_open)
    return out.withColumns({"outcome": outcome, "status_conflict": F.coalesce(conflict, F.lit(False))}
                           ).drop("_paid", "_payments")


def payments_without_invoice(payments: DataFrame, totals: DataFrame, rejected: DataFrame) -> DataFrame:
    """Payments that belong to no invoice total, each with the ``reason``.

    ``rejected`` lists the invoices without a total.
    """
    once = payments.dropDuplicates(["id"])
    known = totals.select("id", F.lit(None).cast("string").alias("reason")).unionByName(
        rejected.select("id", F.lit("invoice has no total").alias("reason"))).distinct()
    named = once.where(F.col("invoice_id").isNotNull()).join(
        known.select(F.col("id").alias("invoice_id"), "reason", F.lit(True).alias("_known")),
        "invoice_id", "left")
    astray = named.where(F.col("_known").isNull() | F.col("reason").isNotNull()).withColumn(
        "reason", F.coalesce("reason", F.lit("unknown invoice"))).drop("_known")
    # Payments without an invoice id would all meet in one partition of the join.
    unnamed = once.where(F.col("invoice_id").isNull()).withColumn("reason", F.lit("names no invoice"))
    return astray.unionByName(unnamed).select(*payments.columns, "reason")


def days_late(as_of: dt.date) -> Column:
    """Days from the due date, or from the issue date without one, to ``as_of``."""
    return F.datediff(F.lit(as_of), F.coalesce("due_date", "issue_date"))


def receivables_ageing(balances: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Open balances of issued invoices per customer and currency, by days overdue.

    ``balances`` comes from ``reconcile_payments``.  Invoices in credit don't
    reduce what others owe; those without a known customer are gathered under
    ``unassigned``.  An invoice with neither date is not due.
    """
    owed = balances.where(F.col("invoice_number").isNotNull() & (F.col("balance") > 0))
    band = F.lit("over_90")
    for name, last_day in reversed(AGE_BANDS.items()):
        band = F.when(F.coalesce(days_late(as_of), F.lit(0)) <= last_day, name).otherwise(band)
    rows = attach_customers(owed, customers).select(
        F.coalesce("customer_id", F.lit(NO_CUSTOMER)).alias("customer_id"),
        F.coalesce("currency", F.lit(HOME_CURRENCY)).alias("currency"), "balance",
        band.alias("band"))
    sums = [F.coalesce(F.sum(F.when(F.col("band") == name, F.col("balance"))), zero())
            .cast(MONEY).alias(name) for name in (*AGE_BANDS, "over_90")]
    return rows.groupBy("customer_id", "currency").agg(
        F.count(F.lit(1)).alias("invoice_count"), *sums,
        F.sum("balance").cast(MONEY).alias("open_balance"))
