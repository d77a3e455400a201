"""Chat formatting: conversations become one training text each, with a loss mask.

Turns are collected per conversation, sorted, and adjacent turns of one role
form a block. The template marks blocks and the turns in them. Control strings
inside texts are escaped, so the turns can be read back exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK, TEXT, NEXT, END = "<|block|>", "<|text|>", "<|next|>", "<|end|>"

#: The first character of a control string: this template's, and those that common chat models reserve.
CONTROL_HEAD = r"([<\[])(?=\||/?s>|/?INST\]|<?/?SYS>>)"

TURNS = "array<struct<role:string,text:string>>"
BLOCKS = "array<struct<role:string,texts:array<string>>>"


def escape(text: Column) -> Column:
    """Doubles backslashes and puts one inside every control string."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL_HEAD, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def merge_roles(turns: Column) -> Column:
    """Blocks of adjacent turns with one role, from sorted turns."""
    empty = F.struct(F.array().cast(BLOCKS).alias("done"), F.array().cast(BLOCKS).alias("open"))

    def add(state: Column, turn: Column) -> Column:
        last = F.get(state["open"], 0)
        same = F.coalesce(last["role"] == turn["role"], F.lit(False))
        texts = F.when(same, F.concat(last["texts"], F.array(turn["text"]))).otherwise(F.array(turn["text"]))
        done = F.when(same, state["done"]).otherwise(F.concat(state["done"], state["open"]))
        return F.struct(done.alias("done"), F.array(F.struct(turn["role"].alias("role"), texts.alias("texts"))).cast(BLOCKS).alias("open"))

    return F.aggregate(turns, empty, add, lambda state: F.concat(state["done"], state["open"]))


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``segments``.

    ``segments`` are the pieces of ``formatted`` in order, each with ``loss``:
    true for texts of ``learn_role``, false for all else. Rows are ordered by
    turn, then role, then text, nulls first; repeated rows are turns of their
    own. Null roles and texts are taken as empty, and rows with a null id form
    one conversation. Other columns don't matter.
    """
    row = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    collected = turns.groupBy(id_col).agg(F.sort_array(F.collect_list(row)).alias("turns_"))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    no = F.lit(False)

    def pieces(block: Column) -> Column:
        head = lambda i: F.when(i == 0, F.concat(F.lit(BLOCK), escape(block["role"]), F.lit(TEXT))).otherwise(F.lit(NEXT))
        texts = F.transform(block["texts"], lambda text, i: F.array(piece(head(i), no), piece(escape(text), block["role"] == learn_role)))
        return F.concat(F.flatten(texts), F.array(piece(F.lit(END), no)))

    blocks = merge_roles(F.transform("turns_", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))
    segments = collected.select(id_col, F.flatten(F.transform(blocks, pieces)).alias("segments"))
    return segments.select(id_col, F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation, in order."""

    def turns(block: Column) -> Column:
        role = unescape(F.substring_index(F.replace(block, F.lit(BLOCK), F.lit("")), TEXT, 1))
        texts = F.split(F.substring(block, F.instr(block, TEXT) + len(TEXT), F.length(block)), r"<\|next\|>")
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    blocks = F.split(formatted, r"<\|end\|>")
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns)).cast(TURNS)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reports what can be read back: turns, and the text that training learns from."""
    done = format_conversations(turns).withColumn("turns", read_turns(F.col("formatted")))
    learnt = unescape(F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"]), ""))
    return done.withColumn("learnt", learnt).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
