r"""Formatting conversations for training, verified by parsing the formatted text back.

A turn is written as ``### role: text</turn>`` and a line break.  Where a turn read back would differ from its source,
because its text or role holds ``###``, ``</turn>`` or one of the escape codes, it is written with these codes:
``\b`` for a backslash, ``\h`` for ``###``, ``\t`` for ``</turn>`` and ``\c`` for a colon in a role.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEADER, COLON, END = "### ", ": ", "</turn>\n"
#: (text, code); the backslash's own code is written first and read last.
CODES = [("\\", r"\b"), ("###", r"\h"), ("</turn>", r"\t")]
ROLE_CODES = [*CODES, (":", r"\c")]
#: The role whose texts the model is trained to write.
TRAINED_ROLE = "assistant"


def escaped(value: Column, codes: list[tuple[str, str]]) -> Column:
    for text, code in codes:
        value = F.replace(value, F.lit(text), F.lit(code))
    return value


def unescaped(value: Column, codes: list[tuple[str, str]]) -> Column:
    for text, code in reversed(codes):
        value = F.replace(value, F.lit(code), F.lit(text))
    return value


def parsed_turn(turn: Column) -> Column:
    """Struct (role, text) of a written turn without its end mark; null if it breaks the grammar."""
    role = F.substring_index(F.substring(turn, F.lit(len(HEADER) + 1), F.length(turn)), COLON, 1)
    text = F.substring(turn, F.length(role) + len(HEADER + COLON) + 1, F.length(turn))
    lawful = turn.startswith(HEADER) & ~F.contains(role, F.lit("###")) & ~F.contains(text, F.lit("###")) & ~F.contains(turn, F.lit("</turn>"))
    return F.when(lawful, F.struct(unescaped(role, ROLE_CODES).alias("role"), unescaped(text, CODES).alias("text")))


def parsed_conversation(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    turns = F.split(formatted, END, -1)
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), parsed_turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans.

    ``turns`` has conv_id, turn, role and text.  Turns are sorted by number, then role and text; null numbers come first
    and repeated rows stay.  Null roles and texts count as empty; rows with a null conv_id form one conversation.
    ``loss_spans`` holds the start (from 1) and length, in characters of ``formatted``, of each text to be learned.
    An empty table gives an empty result.  Other columns are ignored.
    """
    source = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    plain = F.concat(F.lit(HEADER), "role", F.lit(COLON), "text")
    same = F.coalesce(parsed_turn(plain) == F.struct("role", "text"), F.lit(False))
    written = source.withColumn("same", same).select(
        "conv_id", "turn", "role", "text",
        F.concat(F.lit(HEADER), F.when(F.col("same"), F.col("role")).otherwise(escaped(F.col("role"), ROLE_CODES)), F.lit(COLON)).alias("head"),
        F.when(F.col("same"), F.col("text")).otherwise(escaped(F.col("text"), CODES)).alias("body"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    length = F.length("head") + F.length("body") + len(END)
    placed = written.select(
        "conv_id", F.row_number().over(in_order).alias("place"), F.concat("head", "body", F.lit(END)).alias("piece"),
        F.when(F.col("role") == TRAINED_ROLE, F.struct(
            (F.sum(length).over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("body") - len(END) + 1).alias("start"),
            F.length("body").cast("long").alias("length"))).alias("span"))
    whole = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "piece", "span"))).alias("turns"))
    return whole.select("conv_id", F.array_join("turns.piece", "").alias("formatted"), F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What a reader gets back from each formatted conversation.

    Returns conv_id, n_turns, turns_sha256 (role and text of each turn, each followed by a line break), loss_chars and
    loss_sha256 (the texts that loss_spans marks, one after another), formatted_chars.
    """
    cut = lambda span: F.substring(F.col("formatted"), span["start"].cast("int"), span["length"].cast("int"))
    learned = F.array_join(F.transform("loss_spans", lambda span: unescaped(cut(span), CODES)), "")
    read = formatted.select(
        "conv_id", F.length("formatted").cast("long").alias("formatted_chars"), parsed_conversation(F.col("formatted")).alias("turns"), learned.alias("learned"))
    everything = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(everything, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
