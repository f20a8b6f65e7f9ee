"""Render conversations for training, with escaping proven by a grammar round trip.

A turn is rendered as `<|im_start|>role`, a line break, its text, `<|im_end|>` and a line
break. A deterministic parser reads the turns back. Where a turn does not come back as it
was, its text holds something that the template or the escaping uses; it is then escaped,
and comes back identical. Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
_BREAK = "<|n|>"  # a line break inside a role


def escape(text: Column) -> Column:
    """Put one backslash more between `<` and `|`, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Take one backslash away between `<` and `|`."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def render_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(f"{END}\n"))


def parse(rendered: Column) -> Column:
    """The turns (`role`, `text`) of a rendered conversation, unescaped."""
    def turn(part):
        body = F.substring_index(part, END, 1)
        role = F.substring_index(body, "\n", 1)
        return F.struct(
            unescape(F.replace(role, F.lit(_BREAK), F.lit("\n"))).alias("role"),
            unescape(F.substr(body, F.length(role) + 2)).alias("text"))

    parts = F.split(rendered, r"<\|im_start\|>", -1)
    return F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def safe_turn(role: Column, text: Column) -> Column:
    """The role and text to render: as they are if they survive the round trip, else escaped."""
    back = parse(render_turn(role, text))
    same = (F.size(back) == 1) & (back[0]["role"] == role) & (back[0]["text"] == text)
    return F.when(same, F.struct(role.alias("role"), text.alias("text"))).otherwise(F.struct(
        F.replace(escape(role), F.lit("\n"), F.lit(_BREAK)).alias("role"), escape(text).alias("text")))


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: `formatted`, and `loss_spans`, the spans (`start`, counted
    from 1, and `chars`) of the assistant texts in it, over which a loss is taken.

    Fails if a conversation does not parse back to its source, which the escaping rules out.
    Null texts and roles are empty ones; rows without a conversation id form one together.
    Turns are ordered by number, then role and text, so that repeated numbers have a fixed
    order and repeated rows are all kept. An empty table gives an empty result; other columns
    are not read, whatever their names. A conversation is one string, so it has to fit a row.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    safe = turns.select(F.col(conv_col).alias("id"), F.col(turn_col).alias("turn"),
                        role.alias("role"), text.alias("text")).withColumn(
        "safe", safe_turn(F.col("role"), F.col("text")))
    whole = safe.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "safe"))).alias("turns"))

    begin = F.struct(F.lit(1).alias("next"), F.array().cast(
        "array<struct<start:int,chars:int>>").alias("spans"))

    def add_span(at, turn):
        start = at["next"] + len(START) + F.length(turn["safe"]["role"]) + 1
        size = F.length(turn["safe"]["text"])
        span = F.struct(start.alias("start"), size.alias("chars"))
        return F.struct(
            (start + size + len(END) + 1).alias("next"),
            F.when(turn["role"] == LEARNED_ROLE, F.array_append(at["spans"], span))
            .otherwise(at["spans"]).alias("spans"))

    rendered = whole.select(
        F.col("id"), F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("source"),
        F.array_join(F.transform("turns", lambda t: render_turn(t["safe"]["role"], t["safe"]["text"])),
                     "").alias("formatted"),
        F.aggregate("turns", begin, add_span, lambda at: at["spans"]).alias("loss_spans"))
    proven = F.when(parse(F.col("formatted")) == F.col("source"), F.col("formatted")).otherwise(
        F.raise_error(F.lit("a rendered conversation does not parse back to its source")))
    return rendered.select(F.col("id").alias(conv_col), proven.alias("formatted"), "loss_spans")


def read_back(formatted: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Recover from rendered conversations their `turns` and the unescaped `loss_text`."""
    texts = F.transform("loss_spans", lambda s: unescape(
        F.substr(F.col("formatted"), s["start"], s["chars"])))
    return formatted.select(conv_col, parse(F.col("formatted")).alias("turns"),
                            F.array_join(texts, "").alias("loss_text"), "formatted")


def conversation_digests(formatted: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Digests of what `read_back` recovers, to compare formatted corpora by."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_back(formatted, conv_col).select(
        conv_col, F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
