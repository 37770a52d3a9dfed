"""Invoice computations in exact decimal money, for whole tables of invoices.

Money is ``decimal(20,2)`` and tax rates ``decimal(7,4)`` in percent.  A line
total is ``unit_price * quantity``; its tax is ``total * rate / 100`` rounded
to cents half away from zero on every line, 0 without a rate.  The rate is
applied as a multiplication by the decimal ``0.01`` so that no step leaves
exact decimal arithmetic.  A line without quantity or price cannot be priced;
it and its invoice are set aside with a reason instead of being summed.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.ordering import running_totals

MONEY = "decimal(20,2)"


def zero() -> Column:
    return F.lit(Decimal("0.00")).cast(MONEY)


def hundredth() -> Column:
    """The exact decimal 0.01 (a division by 100 would change the scale)."""
    return F.lit(Decimal("0.01"))

# Invoice states.
INVOICE_STATUSES = ("DRAFT", "SENT", "PAID", "OVERDUE")

# Blank means nothing but white space; (?U) makes \S exclude all Unicode
# white space (no-break spaces included), not just ASCII.
NOT_BLANK = r"(?U)\S"
CUSTOMER_TEXT_FIELDS = ("name", "email", "phone", "gstin", "address")


def line_is_valid() -> Column:
    return F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()


def line_total() -> Column:
    return (F.col("unit_price") * F.col("quantity")).cast(MONEY)


def line_tax(total: Column) -> Column:
    raw = total * F.col("tax_rate") * hundredth()
    return F.coalesce(F.round(raw, 2), zero()).cast(MONEY)


def invoice_line_amounts(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(amounts, invalid)``: priced lines and the lines that cannot be priced.

    ``amounts`` keeps every line column and adds ``total_price`` and
    ``tax_amount``; ``invalid`` names each unpriceable line, its invoice and
    the reason.
    """
    total = line_total()
    amounts = (lines.where(line_is_valid())
               .withColumn("total_price", total)
               .withColumn("tax_amount", line_tax(total)))
    reason = (F.when(F.col("quantity").isNull() & F.col("unit_price").isNull(),
                     F.lit("missing quantity and unit_price"))
              .when(F.col("quantity").isNull(), F.lit("missing quantity"))
              .otherwise(F.lit("missing unit_price")))
    invalid = lines.where(~line_is_valid()).select(
        F.col("id").alias("line_id"), "invoice_id", reason.alias("reason"))
    return amounts, invalid


def invoice_sums(amounts: DataFrame, invalid: DataFrame) -> DataFrame:
    """Per invoice id: line sums and the number of unpriceable lines.

    Both sides are aggregated before they meet, so an invoice with very many
    lines shuffles one partial row per task.
    """
    sums = amounts.groupBy("invoice_id").agg(
        F.sum("total_price").alias("_subtotal"), F.sum("tax_amount").alias("_tax"),
        F.count(F.lit(1)).alias("_lines"))
    bad = invalid.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("_invalid_lines"))
    return sums.join(bad, "invoice_id", "full")


def invoice_totals(invoices: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(totals, rejected)`` per invoice.

    ``totals`` adds ``subtotal``, ``tax_amount``, ``total_amount`` and a
    null-free ``discount`` to every invoice without unpriceable lines,
    invoices without lines included (zero sums).  ``rejected`` lists the
    other invoices with the reason.
    """
    amounts, invalid = invoice_line_amounts(lines)
    sums = invoice_sums(amounts, invalid).withColumnRenamed("invoice_id", "id")
    joined = invoices.join(sums, "id", "left")
    ok = F.coalesce(F.col("_invalid_lines"), F.lit(0)) == 0
    subtotal = F.coalesce(F.col("_subtotal"), zero()).cast(MONEY)
    tax = F.coalesce(F.col("_tax"), zero()).cast(MONEY)
    discount = F.coalesce(F.col("discount"), zero()).cast(MONEY)
    totals = (joined.where(ok)
              .withColumn("subtotal", subtotal)
              .withColumn("tax_amount", tax)
              .withColumn("discount", discount)
              .withColumn("total_amount", (subtotal + tax - discount).cast(MONEY))
              .drop("_subtotal", "_tax", "_lines", "_invalid_lines"))
    rejected = joined.where(~ok).select(
        "id", F.concat(F.col("_invalid_lines").cast("string"),
                       F.lit(" line(s) without quantity or unit_price")).alias("reason"))
    return totals, rejected


def customers_with_details(customers: DataFrame) -> DataFrame:
    """Customers having at least one non-blank name, email, phone, GSTIN or address."""
    real = None
    for name in CUSTOMER_TEXT_FIELDS:
        cond = F.coalesce(F.col(name).rlike(NOT_BLANK), F.lit(False))
        real = cond if real is None else (real | cond)
    return customers.where(real)


def attach_customers(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Keep ``customer_id`` only where it names a customer with real details."""
    real = customers_with_details(customers).select(F.col("id").alias("_cid"))
    known = invoices.where(F.col("customer_id").isNotNull())
    linked = known.join(real, known["customer_id"] == real["_cid"], "left")
    # Invoices without a customer would all meet in one partition of the join.
    return (linked.withColumn("customer_id", F.col("_cid")).drop("_cid")
            .unionByName(invoices.where(F.col("customer_id").isNull())))


NUMBER_PATTERN = r"^INV-(\d+)-(\d+)$"


def year_counters(invoices: DataFrame) -> DataFrame:
    """Highest counter per year among existing numbers ``INV-<year>-<counter>``."""
    parsed = invoices.select(
        F.regexp_extract("invoice_number", NUMBER_PATTERN, 1).alias("y"),
        F.regexp_extract("invoice_number", NUMBER_PATTERN, 2).alias("c"))
    return (parsed.where(F.col("y") != "")
            .groupBy(F.col("y").cast("int").alias("year"))
            .agg(F.max(F.col("c").cast("long")).alias("last_number")))


def format_invoice_number(year: Column, counter: Column) -> Column:
    """``INV-<year>-<counter>``, the counter zero-padded to at least five digits."""
    return F.format_string("INV-%d-%05d", year, counter)


def assign_invoice_numbers(pending: DataFrame, counters: DataFrame, as_of: dt.date,
                           order: tuple[str, ...] = ("created_at", "id")
                           ) -> tuple[DataFrame, DataFrame]:
    """Number ``pending`` invoices consecutively in the year of ``as_of``.

    The year's counter continues from ``counters`` (0 when absent).  Returns
    ``(numbered, new_counters)``: the invoices with ``invoice_number`` and
    ``next_counter`` (the year's last assigned counter), and the updated
    counter row of the year.  Positions come from a distributed running
    count, so no single task sees all pending invoices; only two scalars
    (the old counter and the number of pending invoices) reach the driver.
    """
    spark = pending.sparkSession
    year = as_of.year
    base = counters.where(F.col("year") == year).agg(F.max("last_number")).first()[0] or 0
    count = pending.count()
    last = base + count
    numbered = (running_totals(pending, list(order))
                .withColumn("invoice_number",
                            format_invoice_number(F.lit(year), F.lit(base) + F.col("_row")))
                .withColumn("next_counter", F.lit(last).cast("long"))
                .drop("_row"))
    new_counters = spark.createDataFrame([(year, last)], "year int, last_number bigint")
    return numbered, new_counters


def invoice_documents(invoices: DataFrame, lines: DataFrame, customers: DataFrame
                      ) -> DataFrame:
    """One nested, render-ready record per numbered invoice without bad lines.

    Lines are gathered per invoice (an invoice document is printed whole), in
    line-id order, with their amounts; the customer appears only when linked.
    """
    totals, _ = invoice_totals(invoices.where(F.col("invoice_number").isNotNull()), lines)
    amounts, _ = invoice_line_amounts(lines)
    item = F.struct("id", "item_name", "description", "quantity", "unit_price", "tax_rate",
                    "total_price", "tax_amount")
    items = amounts.groupBy("invoice_id").agg(
        F.array_sort(F.collect_list(item)).alias("items"))
    real = customers_with_details(customers).select(
        F.col("id").alias("_cid"),
        F.struct("name", "email", "phone", "address", "gstin").alias("customer"))
    docs = (totals.join(items, totals["id"] == items["invoice_id"], "left")
            .join(real, totals["customer_id"] == real["_cid"], "left"))
    empty_items = F.array().cast(items.schema["items"].dataType)
    return docs.select(
        "id", "invoice_number", "issue_date", "due_date", "currency", "customer",
        F.coalesce(F.col("items"), empty_items).alias("items"),
        "subtotal", "tax_amount", "discount", "total_amount",
        F.concat(F.lit("invoices/"), F.col("invoice_number"), F.lit(".pdf")).alias("object_key"))


def find_invoices(invoices: DataFrame, numbers: DataFrame | None = None,
                  customers: DataFrame | None = None, status: str | None = None) -> DataFrame:
    """Invoices matching all given selectors: exact status, number list, customer list."""
    out = invoices
    if status is not None:
        out = out.where(F.col("status") == F.lit(status))
    if numbers is not None:
        keys = numbers.select(F.col(numbers.columns[0]).alias("invoice_number"))
        out = out.join(keys, "invoice_number", "left_semi")
    if customers is not None:
        keys = customers.select(F.col(customers.columns[0]).alias("customer_id"))
        out = out.join(keys, "customer_id", "left_semi")
    return out.select(*invoices.columns)


def find_payments(payments: DataFrame, invoices: DataFrame | None = None,
                  status: str | None = None) -> DataFrame:
    """Payments of the given invoices (a table of ids) and/or with a status."""
    out = payments
    if status is not None:
        out = out.where(F.col("status") == F.lit(status))
    if invoices is not None:
        keys = invoices.select(F.col(invoices.columns[0]).alias("invoice_id"))
        out = out.join(keys, "invoice_id", "left_semi")
    return out.select(*payments.columns)
