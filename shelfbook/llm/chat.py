"""Chat conversations as training text with a loss mask, by Spark expressions only.

A formatted conversation is a row of blocks, one for each run of turns by the
same role:

    <|start|>role<|text|>first turn<|turn|>next turn<|end|>

In roles and texts every backslash is doubled and every `<|` becomes `<\\|`, so
a control string in a text is never one in the output, and reading it back
gives the same turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfbook.llm.storage import written

START, TEXT, TURN, END = "<|start|>", "<|text|>", "<|turn|>", "<|end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def _split(text: Column, mark: str) -> Column:
    return F.split(text, mark.replace("|", "\\|"))


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per conversation: id and `segments`, an array of (text, loss).

    The texts of the segments in a row are the formatted conversation; those
    with loss are what a model learns to write, one for each assistant turn.
    Turns are sorted by turn, then role, then text; repeated rows are repeated
    turns.  A null role or text is an empty one, and turns without a turn
    number come first.  Rows without an id make up one conversation without id.
    A conversation is one value and has to fit into a task's memory.
    """
    given = turns.select(F.col(id_col).alias("conv"), F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text")).alias("said"))
    sorted_turns = given.groupBy("conv").agg(F.sort_array(F.collect_list("said")).alias("said"))

    def segments(said: Column, i: Column) -> Column:
        before, after = F.get(F.col("said"), i - 1)["role"], F.get(F.col("said"), i + 1)["role"]
        opening = F.when(said["role"].eqNullSafe(before), F.lit(TURN)).otherwise(
            F.concat(F.lit(START), escape(said["role"]), F.lit(TEXT)))
        closing = F.when(said["role"].eqNullSafe(after), F.lit("")).otherwise(F.lit(END))
        return F.array(F.struct(opening.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escape(said["text"]).alias("text"), (said["role"] == LEARNED_ROLE).alias("loss")),
                       F.struct(closing.alias("text"), F.lit(False).alias("loss")))

    return sorted_turns.select(F.col("conv").alias(id_col), F.flatten(F.transform("said", segments)).alias("segments"))


def formatted_text(segments: str = "segments") -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: str = "segments") -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    def block_turns(block: Column) -> Column:
        parts = _split(F.replace(block, F.lit(END), F.lit("")), TEXT)
        return F.transform(_split(parts[1], TURN), lambda text: F.struct(
            unescape(parts[0]).alias("role"), unescape(text).alias("text")))

    blocks = F.filter(_split(formatted, START), lambda block: F.contains(block, F.lit(TEXT)))
    return F.flatten(F.transform(blocks, block_turns))


def describe_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Write the formatted conversations, read them back and describe them.

    Per conversation: id, n_turns, turns_sha256 (of role, line break, text, line
    break for each turn), loss_chars and loss_sha256 of the learned text, and
    formatted_chars.
    """
    stored = written(format_conversations(turns), "conversations").select(
        id_col, formatted_text().alias("formatted"), learned_text().alias("learned"))
    return (stored.withColumn("turns", parse_turns(F.col("formatted")))
            .select(id_col, F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
                        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
