"""Chat formatting in windows that fit a token budget.

A conversation longer than the budget becomes several training windows.  Prefix
sums of the turns' token counts choose where windows begin, always at a turn.
Every later window repeats the conversation's system turn and a limited amount
of the turns just before it, so the model sees what it answers to; repeated
turns are context only.  The loss mask covers the assistant texts that are new
in the window, so each is learned exactly once.

Template of a turn: ``<|turn|>role\\ntext<|end|>\\n``.  Control strings of this
and other common templates inside a role or text are escaped, reversibly, so a
text can never open or close a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 1024
HISTORY_TURNS = 2
HISTORY_TOKENS = 256

_OPEN, _CLOSE = "<|turn|>", "<|end|>\n"
# Beginnings of control strings: <|...|>, <s>, </s>, <<SYS>>, <</SYS>>,
# [INST] and [/INST].
_ANGLE = r"<(?=\||/?s>|</?SYS>>|/?SYS>>)"
_BRACKET = r"\[(?=/?INST\])"


def escape(text: Column) -> Column:
    """Break control strings; ``unescape`` restores the text exactly."""
    text = F.replace(text, F.lit("\\"), F.lit("\\e"))
    text = F.regexp_replace(text, _ANGLE, r"\\l")
    return F.regexp_replace(text, _BRACKET, r"\\b")


def unescape(text: Column) -> Column:
    for code, plain in (("\\l", "<"), ("\\b", "["), ("\\n", "\n"),
                        ("\\e", "\\")):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def byte_tokens(text: Column) -> Column:
    """The most tokens a byte-level vocabulary can make of a text: one per byte.

    Real counts are a half to a quarter of that.  Where windows should be fuller, pass
    ``chat_windows`` a function that counts more closely.
    """
    return F.octet_length(text)


def chat_windows(conversations: DataFrame, budget: int = BUDGET,
                 history_turns: int = HISTORY_TURNS,
                 history_tokens: int = HISTORY_TOKENS,
                 count_tokens=byte_tokens) -> DataFrame:
    """Format ``conversations(conv_id, turn, role, text)`` into windows.

    Returns one row per window: ``conv_id``, ``window`` (from 0),
    ``context_turns`` (how many leading turns are repeated), ``n_turns``,
    ``formatted`` and ``loss``, the spans ``(start, length)`` in code points of
    ``formatted`` that are learned.

    Turns are ordered by ``turn``, then role and text; NULL turns come first,
    NULL roles and texts are empty.  A turn is never cut: one that exceeds the
    budget alone has a window to itself, with its context.  ``count_tokens``
    turns a column of formatted turns, markers included, into their numbers of
    tokens.
    """
    rows = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\n"))
    rows = rows.withColumn("head", F.concat(F.lit(_OPEN), role, F.lit("\n"))
                           ).withColumn("body", escape(F.col("text")))
    rows = rows.withColumn("tokens", count_tokens(F.concat(
        "head", "body", F.lit(_CLOSE))).cast("bigint"))
    turns = rows.select(
        "conv_id", F.struct(
            F.row_number().over(order).alias("at"),
            F.sum("tokens").over(so_far).alias("end"), "tokens",
            (F.col("role") == "assistant").alias("learn"),
            (F.col("role") == "system").alias("system"),
            "head", "body").alias("t"))
    talks = turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_list("t")).alias("turns"))
    first = F.col("turns")[0]
    talks = talks.withColumn("system", F.when(first["system"], 1).otherwise(0))
    room = F.greatest(F.lit(1).cast("bigint"), F.lit(budget - history_tokens)
                      - F.when(first["system"], first["tokens"]).otherwise(0))
    talks = talks.withColumn("room", room)
    # Where windows begin: (first turn, tokens before it).
    begin = "array<struct<at:int,before:bigint>>"

    def place(begins: Column, turn: Column) -> Column:
        before = F.element_at(begins, -1)["before"]
        fresh = F.struct(turn["at"].alias("at"),
                         (turn["end"] - turn["tokens"]).alias("before"))
        limit = F.when(F.size(begins) == 1, F.lit(budget)).otherwise(
            F.col("room"))
        return F.when((turn["end"] - before > limit) & (turn["at"] > 1),
                      F.concat(begins, F.array(fresh))).otherwise(begins)

    talks = talks.withColumn("begins", F.aggregate(
        "turns", F.array(F.struct(F.lit(1).alias("at"), F.lit(0).cast("bigint")
                                  .alias("before"))).cast(begin), place))
    windows = talks.select("conv_id", "turns", "system", "begins",
                           F.posexplode("begins").alias("window", "here"))
    stop = F.when(F.col("window") + 1 < F.size("begins"),
                  F.get("begins", F.col("window") + 1)["at"]).otherwise(
        F.size("turns") + 1)
    fresh = F.slice("turns", F.col("here.at"), stop - F.col("here.at"))
    is_history = lambda t: (
        (t["at"] < F.col("here.at")) & (t["at"] > F.col("system"))
        & (t["at"] >= F.col("here.at") - history_turns)
        & (F.col("here.before") - t["end"] + t["tokens"] <= history_tokens))
    system = F.when(F.col("window") > 0, F.col("system")).otherwise(0)
    context = F.concat(F.slice("turns", 1, system),
                       F.filter("turns", is_history))
    windows = windows.select("conv_id", "window", context.alias("context"),
                             fresh.alias("fresh"))
    whole = lambda t: F.concat(t["head"], t["body"], F.lit(_CLOSE))
    joined = F.array_join(F.transform(F.concat("context", "fresh"), whole), "")
    context_chars = F.aggregate(
        "context", F.lit(0), lambda n, t: n + F.char_length(whole(t)))

    def mask(state: Column, turn: Column) -> Column:
        start = state["chars"] + F.char_length(turn["head"])
        span = F.struct(start.alias("start"),
                        F.char_length(turn["body"]).alias("length"))
        return F.struct(
            (state["chars"] + F.char_length(whole(turn))).alias("chars"),
            F.when(turn["learn"], F.concat(state["spans"], F.array(span)))
            .otherwise(state["spans"]).alias("spans"))

    no_spans = F.array().cast("array<struct<start:int,length:int>>")
    loss = F.aggregate("fresh", F.struct(context_chars.alias("chars"),
                                         no_spans.alias("spans")), mask,
                       lambda state: state["spans"])
    return windows.select(
        "conv_id", "window", F.size("context").alias("context_turns"),
        (F.size("context") + F.size("fresh")).alias("n_turns"),
        joined.alias("formatted"), loss.alias("loss"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Read whole conversations back out of their formatted windows.

    Returns per conversation: ``turns``, the roles and texts in order with
    repeated context left out; ``loss_text``, the learned texts, concatenated;
    and ``formatted_chars``, the length of all its windows.
    """
    pieces = F.slice(F.split("formatted", r"<\|turn\|>"),
                     F.col("context_turns") + 2,
                     F.col("n_turns") - F.col("context_turns"))

    def parse(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        body = F.substring(piece, F.char_length(head) + 2,
                           F.char_length(piece) - F.char_length(head) - 1
                           - len(_CLOSE))
        return F.struct(unescape(head).alias("role"),
                        unescape(body).alias("text"))

    learned = F.array_join(F.transform("loss", lambda s: unescape(
        F.substring(F.col("formatted"), s["start"] + 1, s["length"]))), "")
    parts = windows.select("conv_id", F.struct(
        "window", F.transform(pieces, parse).alias("turns"),
        learned.alias("loss"), F.char_length("formatted").alias("chars"))
        .alias("w"))
    return parts.groupBy("conv_id").agg(
        F.array_sort(F.collect_list("w")).alias("w")).select(
        "conv_id", F.flatten("w.turns").alias("turns"),
        F.array_join("w.loss", "").alias("loss_text"),
        F.aggregate("w", F.lit(0).cast("bigint"), lambda n, w: n + w["chars"])
        .alias("formatted_chars"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations, read them back and digest what came out."""
    text = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_windows(chat_windows(conversations)).select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(text.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars")
