"""Training rows for preference tuning from chosen and rejected conversations.

The turns that both conversations of a pair begin with are rendered once as the prompt. What
follows on each side becomes its completion, in segments that say whether the loss counts
them: only what the assistant writes, its end marker included, is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _header(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), F.coalesce(turn["role"], F.lit("user")), F.lit("\n"))


def _content(turn: Column) -> Column:
    """The turn's text with its end marker; markers inside the text lose their power."""
    text = F.coalesce(turn["text"], F.lit(""))
    for marker in (OPEN, CLOSE):
        text = F.replace(text, F.lit(marker), F.lit(marker.replace("<|", "< |")))
    return F.concat(text, F.lit(CLOSE + "\n"))


def _segments(turns: Column) -> Column:
    part = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    return F.flatten(F.transform(turns, lambda t: F.array(part(_header(t), F.lit(False)), part(_content(t), F.coalesce(t["role"] == "assistant", F.lit(False))))))


def preference_rows(turns: DataFrame, key: str = "pair_id") -> DataFrame:
    """(``key``, n_shared, prompt, chosen, rejected) of every pair.

    ``turns`` has ``key``, ``side`` ("chosen" or "rejected"), ``turn``, ``role`` and ``text``. Turns
    go by number, then role and text; repeated rows count once. A null role is a user's and a
    null text is empty. Each task drops the repeats among its own rows before a pair is brought together. A pair without one of its sides has an empty completion there and an empty
    prompt. Rows with a null key are left out.
    """
    side = lambda name: F.sort_array(F.collect_set(F.when(F.col("side") == name, F.struct("turn", "role", "text"))))
    pairs = turns.where(F.col(key).isNotNull()).groupBy(key).agg(side("chosen").alias("a"), side("rejected").alias("b"))
    same = F.zip_with("a", "b", lambda x, y: F.coalesce(x.isNotNull() & y.isNotNull() & x["role"].eqNullSafe(y["role"]) & x["text"].eqNullSafe(y["text"]), F.lit(False)))
    first_difference = F.array_position(same, False).cast("int")
    pairs = pairs.withColumn("n_shared", F.when(first_difference == 0, F.size("a")).otherwise(first_difference - 1))
    rest = lambda name: F.slice(name, F.col("n_shared") + 1, F.size(name) + 1)
    return pairs.select(
        key,
        "n_shared",
        F.array_join(F.transform(F.slice("a", F.lit(1), F.col("n_shared")), lambda t: F.concat(_header(t), _content(t))), "").alias("prompt"),
        _segments(rest("a")).alias("chosen"),
        _segments(rest("b")).alias("rejected"),
    )
