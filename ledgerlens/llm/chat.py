"""Formats chat turns with typed content parts into one training string.

A turn's content is a list of parts: text, image, audio or document. Text is
kept, every other part becomes a placeholder, and its reference and token count
are listed in the same order. Control strings inside texts are escaped with a
backslash that reading back removes, so no text can open or close a turn.

Everything runs on Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
PART = "array<struct<type: string, text: string, uri: string, tokens: bigint>>"

# Control strings of common chat templates, this one's and the placeholders included.
_CONTROL = r"(?:\|[a-z_]+\||/?s)>|/?INST\]|/?SYS>>"
_TURN = r"(?s)<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>"


def escape(text: Column) -> Column:
    """Puts a backslash behind the first character of each control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_CONTROL})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_CONTROL})", "$1$2$3")


def text_part(text: Column) -> Column:
    """The content of a turn that is plain text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("uri"),
                            F.lit(None).cast("bigint").alias("tokens"))).cast(PART)


def _flat(parts: Column) -> Column:
    """All parts as one text: texts escaped, and placeholders that name the type of other parts.

    Neighbouring texts are joined before they are escaped, so a control string cannot come in pieces.
    """
    def add(done: Column, part: Column) -> Column:
        placeholder = F.concat(F.lit("<|"), F.regexp_replace(F.lower(F.coalesce(part["type"], F.lit("unknown"))), "[^a-z_]+", "_"), F.lit("|>"))
        text = F.struct(done["closed"].alias("closed"), F.concat(done["open"], F.coalesce(part["text"], F.lit(""))).alias("open"))
        other = F.struct(F.concat(done["closed"], escape(done["open"]), placeholder).alias("closed"), F.lit("").alias("open"))
        return F.when(part["type"] == "text", text).otherwise(other)

    start = F.struct(F.lit("").alias("closed"), F.lit("").alias("open"))
    return F.aggregate(parts, start, add, lambda done: F.concat(done["closed"], escape(done["open"])))


def format_conversations(turns: DataFrame, learn_from: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row for each conversation of `turns` (conv_id, turn, role, parts).

    Returns conv_id, formatted, loss_spans (start from 1 and length, in characters,
    of the content of the roles in `learn_from`), attachments (type, uri, tokens) and
    attachment_tokens. Turns are ordered by number, then role and content; a
    null number comes first, a null role counts as empty, and so does null content. Repeated
    turns are formatted as often as they occur. A null conv_id is a conversation
    of its own, and an empty table gives an empty result.
    """
    parts = F.coalesce("parts", F.array().cast(PART))
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), _flat(parts).alias("content"),
        F.transform(F.filter(parts, lambda p: ~p["type"].eqNullSafe(F.lit("text"))), lambda p: F.struct(p["type"], p["uri"], p["tokens"])).alias("files"))
    rows = rows.withColumn("head", F.concat(F.lit(START), escape(F.col("role")), F.lit(SEPARATOR)))
    rows = rows.withColumn("whole", F.concat("head", "content", F.lit(END)))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("whole")).over(before), F.lit(0)) + F.length("head") + 1
    rows = rows.select("conv_id", F.struct(
        F.row_number().over(order).alias("at"), "whole", "role", "files", start.alias("start"), F.length("content").cast("bigint").alias("length")).alias("turn"))
    sorted_turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    learned = F.filter("turns", lambda t: t["role"].isin(*learn_from))
    found = sorted_turns.select(
        "conv_id", F.array_join(F.col("turns.whole"), "").alias("formatted"),
        F.transform(learned, lambda t: F.struct(t["start"], t["length"])).alias("loss_spans"),
        F.flatten("turns.files").alias("attachments"))
    counts = F.transform("attachments", lambda a: F.coalesce(a["tokens"], F.lit(0).cast("bigint")))
    return found.withColumn("attachment_tokens", F.aggregate(counts, F.lit(0).cast("bigint"), lambda a, b: a + b))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Reads formatted strings back: conv_id, turns (role, text) and loss_text.

    `loss_text` is what the loss spans cover. Placeholders stay in the texts.
    """
    def captured(group: int) -> Column:
        return F.transform(F.regexp_extract_all("formatted", F.lit(_TURN), F.lit(group)), unescape)

    covered = F.transform("loss_spans", lambda s: unescape(F.substring("formatted", s["start"].cast("int"), s["length"].cast("int"))))
    turns = F.arrays_zip(captured(1).alias("role"), captured(2).alias("text"))
    return formatted.select("conv_id", turns.cast("array<struct<role: string, text: string>>").alias("turns"), F.array_join(covered, "").alias("loss_text"), "formatted")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats plain-text turns (conv_id, turn, role, text), reads them back, and sums up each conversation."""
    formatted = format_conversations(turns.withColumn("parts", text_part(F.col("text"))))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_conversations(formatted).select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
