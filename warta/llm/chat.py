"""Rendering conversations as training text with a loss mask.

The turns of a conversation are collected and sorted as structs. Adjacent turns
of one role share a block, with a mark between them, and the pieces are joined
to one string, all in Spark expressions. Control strings inside a text, of this
template and of other common ones, are broken up by a backslash, which reading
back removes; so no text can open or close a turn.

Turns with a null number come last; equal numbers are ordered by role and text.
Null roles and texts count as empty, and repeated rows are turns of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warta.llm.pii import once

START, BODY, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"
#: Roles whose texts the model learns to write.
LEARNED = ("assistant",)
#: What follows the first character of a control string: this template's marks, then those of other templates.
CONTROL = r"\|\w*\|>|/?s>|/?INST\]|</?SYS>>"

#: Pieces that are placed at once, and code points in a page of text that is read back; both keep long conversations linear.
BLOCK, PAGE = 512, 512
SPANS = "array<struct<start: int, end: int>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), rf"([<\[])(?={CONTROL})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_conversations(turns: DataFrame, learned: tuple[str, ...] = LEARNED) -> DataFrame:
    """One row per conversation: conv_id, ``formatted``, and ``loss_spans``.

    ``turns`` has conv_id, turn, role and text. Each span of the loss mask is the
    start and end, in code points of ``formatted``, of one learned text.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    turn = F.struct(F.isnull("turn").alias("unnumbered"), F.col("turn"), role.alias("role"), text.alias("text"))
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def piece(t: Column, i: Column) -> Column:
        opens = (i == 0) | (F.get("turns", i - 1)["role"] != t["role"])
        closes = (i == F.size("turns") - 1) | (F.get("turns", i + 1)["role"] != t["role"])
        return F.struct(
            F.when(opens, F.concat(F.lit(START), escape(t["role"]), F.lit(BODY))).otherwise(NEXT).alias("head"),
            escape(t["text"]).alias("text"),
            F.when(closes, END).otherwise("").alias("tail"),
            t["role"].isin(*learned).alias("learned"),
        )

    rows = rows.select("conv_id", F.transform("turns", piece).alias("pieces"))
    parts = F.transform("pieces", lambda p: F.concat(p["head"], p["text"], p["tail"]))
    return rows.select("conv_id", F.array_join(parts, "").alias("formatted"), learned_spans(F.col("pieces")).alias("loss_spans"))


def learned_spans(pieces: Column) -> Column:
    """Where the learned texts lie once all pieces are joined."""

    def add(done: Column, p: Column) -> Column:
        start = done["at"] + F.length(p["head"])
        end = start + F.length(p["text"])
        span = F.struct(start.alias("start"), end.alias("end"))
        spans = F.when(p["learned"], F.array_append(done["spans"], span)).otherwise(done["spans"])
        return F.struct((end + F.length(p["tail"])).alias("at"), spans.alias("spans"))

    def add_block(done: Column, first: Column) -> Column:
        nothing = F.struct(done["at"].alias("at"), F.array().cast(SPANS).alias("spans"))
        placed = F.aggregate(F.slice(pieces, first, F.lit(BLOCK)), nothing, add)
        return once(placed, lambda p: F.struct(p["at"].alias("at"), F.array_append(done["blocks"], p["spans"]).alias("blocks")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("blocks"))
    firsts = F.sequence(F.lit(1), F.size(pieces), F.lit(BLOCK))
    return F.aggregate(firsts, start, add_block, lambda done: F.flatten(done["blocks"]))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds."""

    def block(b: Column) -> Column:
        parts = F.split(b, rf"\Q{BODY}\E")
        texts = F.split(F.replace(parts[1], F.lit(END), F.lit("")), rf"\Q{NEXT}\E")
        return F.transform(texts, lambda t: F.struct(unescape(parts[0]).alias("role"), unescape(t).alias("text")))

    blocks = F.split(formatted, rf"\Q{START}\E")
    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks)), block))


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""

    def read(pages: Column) -> Column:
        def text(span: Column) -> Column:
            first, last = (F.floor(span[end] / PAGE).cast("int") for end in ("start", "end"))
            held = F.array_join(F.slice(pages, first + 1, last - first + 1), "")
            return unescape(F.substring(held, span["start"] - first * PAGE + 1, span["end"] - span["start"]))

        return F.transform(loss_spans, text)

    return once(F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{PAGE}}}"), F.lit(0)), read)


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and sum up what can be read back from the output, one row per conversation."""
    out = format_conversations(turns)
    out = out.withColumn("turns", read_turns(F.col("formatted")))
    out = out.withColumn("learned", F.array_join(read_learned(F.col("formatted"), F.col("loss_spans")), ""))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return out.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
