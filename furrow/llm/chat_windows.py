"""Conversations as training texts of bounded length.

Every turn is wrapped in marks. A conversation that is longer than the budget
becomes several windows, cut between turns where the running total of tokens
enters the next section of the budget. Each later window starts with the
conversation's system turn and a few turns from before the cut, which give
context but are not learnt again: the mask lists the texts of the assistant's
new turns only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.batches import saved
from furrow.llm.turns import ordered_turns
from furrow.operators.running import running_values

#: Tokens of a window, and of the turns that it may repeat.
WINDOW_TOKENS = 1024
HISTORY_TOKENS = 256
HISTORY_TURNS = 2
#: Tokens that the marks of a turn take.
MARK_TOKENS = 5

START, END, LINE_BREAK = "<|im_start|>", "<|im_end|>\n", "<|lf|>"


def count_tokens(text: Column) -> Column:
    """About how many tokens a text has: its words in pieces of up to six letters, and its other marks."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,6}|\p{N}{1,3}|[^\s\p{L}\p{N}]"))


def escaped(text: Column) -> Column:
    """A text in which no mark can occur: every ``<|`` gets a tilde inside, and one that has tildes gets another."""
    return F.regexp_replace(text, r"<(~*)\|", r"<~$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<~(~*)\|", r"<$1|")


def chat_windows(conversations: DataFrame, *, conv_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                 text_column: str = "text", window_tokens: int = WINDOW_TOKENS, history_tokens: int = HISTORY_TOKENS,
                 history_turns: int = HISTORY_TURNS) -> DataFrame:
    """Format conversations as windows of at most ``window_tokens`` tokens.

    Returns ``conv``, ``first`` (the place of the window's first new turn),
    ``chat`` (the text), ``repeated`` (how many turns at its start repeat
    earlier ones) and ``mask``, the stretches of ``chat`` to learn, from
    ``begin`` up to ``end`` in characters.

    Nothing is cut or dropped: a turn of over half the budget has a window of
    its own, however long. Missing roles and texts are empty, turns without a
    number come first, turns of one number go by role and text, repeated rows
    are turns of their own, and rows without a conversation belong to one.
    Other columns are ignored; an empty table gives no windows.
    """
    spark = conversations.sparkSession
    turns = ordered_turns(conversations, conv_column, turn_column, role_column, text_column).select(
        "conv", "place", "role", "text", (count_tokens(F.col("text")) + MARK_TOKENS).alias("tokens"))
    turns = saved(spark, turns, "turns")
    system = turns.where((F.col("place") == 1) & (F.col("role") == "system")).select(
        F.col("conv").alias("_conv"), F.col("tokens").alias("system_tokens"))
    half = F.greatest(F.lit(window_tokens - history_tokens) - F.coalesce("system_tokens", F.lit(0)), F.lit(2)) / 2
    sized = turns.drop("text").join(system, F.col("conv").eqNullSafe(F.col("_conv")), "left").select(
        "conv", "place", "role", "tokens", F.col("system_tokens").isNotNull().alias("guided"), F.floor(half).alias("half"),
        F.expr("place div 1000").alias("part")).withColumn("long", (F.col("tokens") > F.col("half")).cast("int"))
    sized = running_values(sized, ["conv"], "part", ["place"], sums=("tokens", "long"))
    # Long turns stand alone; the others share a window while the running total stays in one half of the budget.
    section = 2 * F.col("long_so_far") - F.col("long")
    stretch = F.when(F.col("long") == 0, F.floor((F.col("tokens_so_far") - 1) / F.col("half")))
    sized = saved(spark, sized.withColumn("section", section).withColumn("stretch", stretch).withColumn(
        "first", F.min("place").over(Window.partitionBy("conv", "section", "stretch"))).select(
        "conv", "place", "first", "guided", (F.col("tokens_so_far") - F.col("tokens")).alias("before")), "turn-windows")

    later = sized.where((F.col("place") == F.col("first")) & (F.col("first") > 1))
    guide = later.where("guided").select("conv", F.lit(1).cast("long").alias("place"), "first")
    recent = later.select(F.col("conv").alias("_conv"), "first", F.col("before").alias("cut"),
                          F.explode(F.sequence(F.greatest(F.col("first") - history_turns, F.lit(1)), F.col("first") - 1)).alias("_place"))
    recent = recent.join(sized.drop("first"), F.col("_conv").eqNullSafe(F.col("conv")) & (F.col("_place") == F.col("place"))).where(
        (F.col("cut") - F.col("before") <= history_tokens) & ~(F.col("guided") & (F.col("place") == 1)))
    wanted = (sized.select("conv", "place", "first").unionByName(guide).unionByName(recent.select("conv", "place", "first"))
              .withColumnsRenamed({"conv": "_conv", "place": "_place"}))
    filled = wanted.join(turns, F.col("_conv").eqNullSafe(F.col("conv")) & (F.col("_place") == F.col("place")))
    role = F.replace(escaped(F.col("role")), F.lit("\n"), F.lit(LINE_BREAK))
    windows = filled.groupBy("conv", "first").agg(F.array_sort(F.collect_list(F.struct(
        "place", (F.col("place") >= F.col("first")).alias("new"), role.alias("role"), escaped(F.col("text")).alias("text")))).alias("turns"))

    def masked(found: Column, turn: Column) -> Column:
        begin = found["at"] + F.char_length(turn["role"]) + len(START) + 1
        end = begin + F.char_length(turn["text"])
        learnt = turn["new"] & (turn["role"] == "assistant")
        return F.struct((end + len(END)).alias("at"), F.when(learnt, F.array_append(found["mask"], F.struct(
            begin.alias("begin"), end.alias("end")))).otherwise(found["mask"]).alias("mask"))

    nothing = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<begin: int, end: int>>)").alias("mask"))
    return windows.select(
        "conv", "first", F.array_join(F.transform("turns", lambda t: F.concat(
            F.lit(START), t["role"], F.lit("\n"), t["text"], F.lit(END))), "").alias("chat"),
        F.size(F.filter("turns", lambda t: ~t["new"])).alias("repeated"), F.aggregate("turns", nothing, masked)["mask"].alias("mask"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Add to each window what its text holds: ``turns``, the new ones with role and text, and ``targets``, the texts to learn."""
    parts = F.split("chat", F.lit(r"<\|im_end\|>\n"))
    turns = F.transform(F.slice(parts, F.col("repeated") + 1, F.size(parts) - 1 - F.col("repeated")), lambda t: F.struct(
        unescaped(F.replace(F.substring_index(F.substr(t, F.lit(len(START) + 1)), "\n", 1), F.lit(LINE_BREAK), F.lit("\n"))).alias("role"),
        unescaped(F.substr(t, F.instr(t, "\n") + 1)).alias("text")))
    return windows.withColumn("turns", turns).withColumn("targets", F.transform("mask", lambda m: unescaped(
        F.substr("chat", m["begin"] + 1, m["end"] - m["begin"]))))
