"""Pairs of members that groups have in common, counted without holding a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Members of one group that are paired at once.
MEMBERS_PER_BLOCK = 256


def pair_counts(members: DataFrame, group: str, member: str) -> DataFrame:
    """In how many groups two members occur together: a, b, groups, with a < b.

    ``members`` has distinct rows. A group is cut into blocks of its sorted
    members, and every two blocks are paired on their own, so a group of many
    thousand members is spread over many tasks like many small ones.
    """
    place = F.row_number().over(Window.partitionBy(group).orderBy(member)) - 1
    size = F.count(F.lit(1)).over(Window.partitionBy(group))
    placed = members.select(group, member, F.floor(place / MEMBERS_PER_BLOCK).alias("own"), size.alias("size")).filter("size > 1")
    blocks = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("size") - 1) / MEMBERS_PER_BLOCK))))
    cells = blocks.groupBy(group, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).agg(
        F.collect_list(F.when(F.col("own") <= F.col("other"), F.col(member))).alias("firsts"),
        F.collect_list(F.when(F.col("own") >= F.col("other"), F.col(member))).alias("seconds"))
    pairs = cells.select("seconds", F.explode("firsts").alias("a")).select("a", F.explode("seconds").alias("b")).filter("a < b")
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("groups"))
