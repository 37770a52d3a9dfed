"""Write conversations as training text and read them back.

Every turn becomes ``<|im_start|>role``, a line break, the text and
``<|im_end|>``, a line break.  Each turn is parsed again as soon as it is
written; one that reads back differently, because its role or text holds
control strings, is written with these escaped, which the parser undoes.
Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Stands for a line break inside an escaped role.
ROLE_BREAK = "<|br|>"


def escape(text: Column) -> Column:
    r"""Put one more backslash into every ``<``, backslashes, ``|``; no ``<|`` is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo ``escape``; text without an escaped string stays as it is."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def write_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def parse(formatted: Column) -> Column:
    """The turns of a formatted text: array of ``role`` and ``text``, unescaped.

    A turn ends at its first ``<|im_end|>``.
    """
    def turn(piece: Column) -> Column:
        own = F.substring_index(piece, END, 1)
        role = F.substring_index(own, "\n", 1)
        text = F.substring(own, F.length(role) + 2, F.length(own))
        return F.struct(unescape(F.replace(role, F.lit(ROLE_BREAK), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    pieces = F.split(formatted, r"<\|im_start\|>", -1)
    return F.transform(F.filter(pieces, lambda _, k: k > 0), turn)


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One training text per conversation, with the spans that a loss covers.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Returns ``conv_id``, ``formatted`` and ``loss_spans``: array of
    ``start`` and ``length`` in characters of ``formatted``, one for each text
    said by ``learn_role``, in order.  Turns are ordered by number, nulls
    first, equal numbers by role and text; repeated rows are repeated turns.
    Null roles and texts are empty; turns without a ``conv_id`` form one
    conversation.
    """
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    plain = said.withColumn("written", write_turn(F.col("role"), F.col("text")))
    same = parse(F.col("written")) == F.array(F.struct("role", "text"))
    safe_role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit(ROLE_BREAK))
    head = F.when(F.col("same"), F.col("role")).otherwise(safe_role)
    body = F.when(F.col("same"), F.col("text")).otherwise(escape(F.col("text")))
    written = plain.withColumn("same", same).select("conv_id", "turn", "role", "text", head.alias("head"), body.alias("body"))
    written = written.withColumn("written", write_turn(F.col("head"), F.col("body")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    placed = written.withColumn("until", F.sum(F.length("written")).over(order))
    span = F.struct((F.col("until") - F.length("body") - len(END) - 1).alias("start"),
                    F.length("body").cast("long").alias("length"))
    whole = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "until", "written", F.when(F.col("role") == learn_role, span).alias("span")))).alias("turns"))
    return whole.select("conv_id", F.array_join("turns.written", "").alias("formatted"),
                        F.filter("turns.span", lambda span: span.isNotNull()).alias("loss_spans"))


def loss_texts(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, unescaped."""
    return F.transform(spans, lambda span: unescape(F.substring(
        formatted, (span["start"] + 1).cast("int"), span["length"].cast("int"))))
