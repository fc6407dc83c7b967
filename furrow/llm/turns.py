"""Turns of conversations in order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators.documents import number_within_groups


def ordered_turns(conversations: DataFrame, conv_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                  text_column: str = "text") -> DataFrame:
    """Columns ``conv``, ``turn``, ``role``, ``text`` and ``place``, each turn's place in its conversation from 1.

    Turns without a number come first, those of one number go by role and
    text. Missing roles and texts are empty; rows without a conversation
    belong to one of their own. The order is found by one sort over all
    conversations, so a long one spreads over many tasks.
    """
    turns = conversations.select(
        F.col(f"`{conv_column}`").alias("conv"), F.col(f"`{turn_column}`").alias("turn"),
        *[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(name) for c, name in ((role_column, "role"), (text_column, "text"))])
    return number_within_groups(turns, ["conv"], ["turn", "role", F.left("text", F.lit(200)), F.xxhash64("text")], "place")
