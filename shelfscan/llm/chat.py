"""Formats conversations as training text, with Spark expressions only.

A run of turns with the same role becomes one block, `### role: ` followed by its texts, each of
which ends with `</turn>`. A backslash in a text or role keeps these control strings apart from
text that looks like them, so the conversation can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER = "### "
END = "</turn>"
_ROLE = r"(?s)^\n?### ((?:[^\\:]|\\.)*): "


def escape(text: Column) -> Column:
    """Breaks up `##` and `</turn>` with a backslash, after doubling the backslashes there are."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(doubled, F.lit("##"), F.lit("#\\#")), F.lit(END), F.lit("<\\/turn>"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per `conv_id` with `formatted` and `loss_spans`.

    `turns` has `conv_id`, `turn`, `role` and `text`; other columns are ignored. Turns are sorted
    by number; equal numbers by role, then text, and turns without a number come first. Repeated
    rows are repeated turns. A NULL role or text counts as empty. Rows without `conv_id` form one
    conversation. `loss_spans` holds start (from 0) and length, in characters of `formatted`, of
    each text said by `trained_role`; a model is trained on these and only reads the rest.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(F.col("turn").alias("turn"), role.alias("role"), text.alias("text"))
    sorted_turns = F.sort_array(F.collect_list(turn))

    def add(blocks: Column, t: Column) -> Column:
        """Appends the turn's text to the last block, or a block with it."""
        last = F.try_element_at(blocks, F.lit(-1))
        begun = last["role"] == t["role"]
        texts = F.array(escape(t["text"]))
        block = F.struct(t["role"].alias("role"), F.when(
            begun, F.concat(last["texts"], texts)).otherwise(texts).alias("texts"))
        before = F.when(begun, F.slice(blocks, F.lit(1), F.size(blocks) - 1)).otherwise(blocks)
        return F.concat(before, F.array(block))

    none = F.array().cast("array<struct<role:string,texts:array<string>>>")
    merged = (turns.groupBy("conv_id").agg(sorted_turns.alias("_turns"))
              .select("conv_id", F.aggregate("_turns", none, add).alias("_blocks")))

    def header(b: Column) -> Column:
        role = F.replace(escape(b["role"]), F.lit(":"), F.lit("\\:"))
        return F.concat(F.lit(HEADER), role, F.lit(": "))

    formatted = F.array_join(F.transform("_blocks", lambda b: F.concat(
        header(b), F.array_join(b["texts"], END), F.lit(END + "\n"))), "")

    def spans(state: Column, b: Column) -> Column:
        """Walks over a block: `at` is where it begins."""
        begin = F.struct((state["at"] + F.length(header(b))).alias("at"), state["spans"].alias("spans"))
        inside = F.aggregate(b["texts"], begin, lambda s, t: F.struct(
            (s["at"] + F.length(t) + len(END)).alias("at"),
            F.when(b["role"] == trained_role, F.concat(s["spans"], F.array(F.struct(
                s["at"].alias("start"), F.length(t).alias("length")))))
            .otherwise(s["spans"]).alias("spans")))
        return F.struct((inside["at"] + 1).alias("at"), inside["spans"].alias("spans"))

    start = F.struct(F.lit(0).alias("at"),
                     F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return merged.select("conv_id", formatted.alias("formatted"),
                         F.aggregate("_blocks", start, spans)["spans"].alias("loss_spans"))


def read_turns(formatted: str) -> Column:
    """The turns of a formatted conversation: an array of structs with `role` and `text`."""
    parts = F.split(F.col(formatted), END, -1)

    def read(turns: Column, part: Column) -> Column:
        header = F.regexp_extract(part, _ROLE, 0)
        role = F.when(header == "", F.try_element_at(turns, F.lit(-1))["role"]).otherwise(
            unescape(F.regexp_extract(part, _ROLE, 1)))
        text = unescape(F.substring(part, F.length(header) + 1, F.length(part)))
        return F.concat(turns, F.array(F.struct(role.alias("role"), text.alias("text"))))

    none = F.array().cast("array<struct<role:string,text:string>>")
    return F.aggregate(F.slice(parts, F.lit(1), F.size(parts) - 1), none, read)


def masked_text(formatted: str, loss_spans: str) -> Column:
    """All text under the loss mask, as it was said, without anything between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(F.col(formatted), s["start"] + 1, s["length"]))), "")
