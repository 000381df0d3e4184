"""Format preference data: one shared prompt, and a chosen and a rejected completion.

The two conversations of a pair usually open with the same turns. That longest
common prefix is rendered once, as the prompt; the rest of each conversation is
a completion, with the character ranges that training should learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Only what this role says is learned.
LEARNED_ROLE = "assistant"


def rendered(turn: Column) -> Column:
    """A turn as marked-up text; a null role or text is empty."""
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"), F.coalesce(turn["text"], F.lit("")), F.lit("\n"))


def common_turns(a: Column, b: Column) -> Column:
    """Length of the longest common prefix of two arrays of turns."""
    same = F.zip_with(a, b, lambda x, y: x["role"].eqNullSafe(y["role"]) & x["text"].eqNullSafe(y["text"]))
    apart = F.array_position(F.transform(same, lambda s: F.coalesce(s, F.lit(False))), F.lit(False))
    return F.least(F.when(apart > 0, apart - 1).otherwise(F.size(same)), F.size(a), F.size(b)).cast("int")


def masked_completion(turns: Column) -> Column:
    """Rendered turns, and the ranges (start, end) of the learned role's words in code points."""
    start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("at"),
                     F.array().cast("array<struct<start: int, end: int>>").alias("learn"))

    def add(state: Column, turn: Column) -> Column:
        text = rendered(turn)
        end = state["at"] + F.length(text)
        said = F.coalesce(F.length(turn["text"]), F.lit(0))
        learn = F.when(turn["role"] == LEARNED_ROLE, F.array(F.struct((end - 1 - said).alias("start"), end.alias("end")))).otherwise(
            F.array().cast("array<struct<start: int, end: int>>"))
        return F.struct(F.array_append(state["parts"], text).alias("parts"), end.alias("at"), F.concat(state["learn"], learn).alias("learn"))

    return F.aggregate(turns, start, add, lambda s: F.struct(F.array_join(s["parts"], "").alias("text"), s["learn"].alias("learn")))


def format_preferences(pairs: DataFrame, id_col: str = "pair_id", chosen_col: str = "chosen", rejected_col: str = "rejected") -> DataFrame:
    """Render pairs of conversations, given as arrays of (role, text) turns.

    Returns one row per pair: id, n_prompt_turns, prompt, chosen and rejected
    (text, learn). A completion's learned ranges hold the assistant's words and
    the line feed that ends them. Null conversations count as empty; equal ones
    leave two empty completions, and one that only goes on from the other leaves
    one. Repeated pairs stay repeated.
    """
    empty = F.array().cast("array<struct<role: string, text: string>>")

    def side(name: str) -> Column:
        return F.coalesce(F.transform(F.col(name), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))), empty)

    turns = pairs.select(F.col(id_col), side(chosen_col).alias("chosen"), side(rejected_col).alias("rejected"))
    turns = turns.withColumn("n_prompt_turns", common_turns(F.col("chosen"), F.col("rejected")))

    def rest(name: str) -> Column:
        return masked_completion(F.slice(name, F.col("n_prompt_turns") + 1, F.size(name)))

    return turns.select(id_col, "n_prompt_turns", F.array_join(F.transform(F.slice("chosen", F.lit(1), F.col("n_prompt_turns")), rendered), "").alias("prompt"),
                        rest("chosen").alias("chosen"), rest("rejected").alias("rejected"))
