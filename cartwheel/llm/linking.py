"""Connected groups from candidate buckets, without comparing all pairs of a bucket."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import stored


def shared(members: DataFrame) -> DataFrame:
    """Rows (bucket, id) of the buckets that hold more than one id."""
    bucket = Window.partitionBy("bucket")
    counted = members.withColumn("low", F.min("id").over(bucket)).withColumn("high", F.max("id").over(bucket))
    return counted.filter("low < high").select("bucket", "id")


def searching(members: DataFrame, spare: DataFrame) -> DataFrame:
    """Adds ``searches``, which is false in the ``spare`` fullest buckets of each id. ``spare``: id, spare."""
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("held"))
    fullest = Window.partitionBy("id").orderBy(F.desc("held"), "bucket")
    ranked = members.join(sizes, "bucket").withColumn("place", F.row_number().over(fullest))
    return ranked.join(spare, "id").select("bucket", "id", (F.col("place") > F.col("spare")).alias("searches"))


def unlike_buckets(placed: DataFrame) -> DataFrame:
    """Buckets that hold several groups, one of those with the same rows: bucket.

    Ids that have much in common share many buckets, whose pairs would all be
    the same. Rows are compared by their number and 96 bits of hashes.
    """
    row = F.xxhash64("id", "searches")
    mixed = placed.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("held"),
        F.bit_xor(row).alias("hashes"), F.sum(F.shiftright(F.xxhash64(row, F.lit(1)), 32)).alias("total")).filter("low < high")
    return mixed.groupBy("held", "hashes", "total").agg(F.min("bucket").alias("bucket")).select("bucket")


def components(links: DataFrame) -> DataFrame:
    """Smallest id of each connected group: id, component; only ids that have links.

    Every id takes the smallest label around it and then the label of its
    label, so a group settles after about the logarithm of its diameter.
    Hubs are safe: the minimum is combined before rows are shuffled.
    """
    both = stored(links.select(F.col("a").alias("id"), F.col("b").alias("other")).unionByName(
        links.select(F.col("b").alias("id"), F.col("a").alias("other"))), "links")
    labels = stored(both.groupBy("id").agg(F.least("id", F.min("other")).alias("component")), "labels")
    while True:
        around = both.join(labels.withColumnRenamed("id", "other"), "other").select("id", "component")
        nearest = around.unionByName(labels).groupBy("id").agg(F.min("component").alias("component"))
        jumped = nearest.join(labels.select(F.col("id").alias("component"), F.col("component").alias("further")), "component", "left")
        moved = jumped.select("id", F.least("component", "further").alias("component"))
        moved = stored(moved.join(labels.withColumnRenamed("component", "before"), "id"), "labels")
        labels = moved.select("id", "component")
        if moved.filter("component != before").isEmpty():
            return labels


def marked_ends(members: DataFrame, close: Callable[[Column, Column], Column]) -> DataFrame:
    """Pairs (a, b) of each id with its buckets' smallest and largest one, if their marks are close."""
    bucket, row = Window.partitionBy("bucket"), F.struct("id", "mark")
    ends = members.select(row.alias("own"), F.min(row).over(bucket).alias("low"), F.max(row).over(bucket).alias("high"))
    pairs = ends.select(F.explode(F.array(F.struct(F.col("low").alias("a"), F.col("own").alias("b")),
                                          F.struct(F.col("own").alias("a"), F.col("high").alias("b")))).alias("pair")).select("pair.*")
    near = pairs.filter((F.col("a.id") < F.col("b.id")) & close(F.col("a.mark"), F.col("b.mark")))
    return near.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def linked_groups(members: DataFrame, verify: Callable[[DataFrame], DataFrame], marks: DataFrame | None,
                  close: Callable[[Column, Column], Column], spare: DataFrame | None = None) -> DataFrame:
    """Groups of ids linked by verified pairs that share a bucket: id, component.

    ``members`` holds bucket, id. ``verify`` keeps the true links among pairs
    (a, b). Each bucket first tests its ids against its smallest and its largest
    one; most buckets are one group after that. Pairs are formed only in the
    others, and only between ids whose groups still differ, so no link that
    would join two groups is missed. Buckets with the same ids are searched once.

    ``marks`` (id, mark) and ``close`` rule out most false pairs while they are
    formed: ``close`` must hold for the marks of every true link. Without
    ``marks``, the members have them in a column ``mark``, and the first pairs
    are chosen by them too.

    ``spare`` (id, spare) says how many buckets an id shares with every similar
    id beyond the one it needs. That many of its fullest buckets need not be
    searched from its side, which leaves out what is common to many ids.
    """
    if marks is None:
        star = marked_ends(members, close)
    else:
        ends = members.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high")
        star = members.join(ends, "bucket").select(F.explode(F.array(
            F.struct(F.col("low").alias("a"), F.col("id").alias("b")), F.struct(F.col("id").alias("a"), F.col("high").alias("b")))).alias("pair"))
        star = star.select("pair.*").filter("a < b").distinct()
    star = stored(star, "candidates")
    links = stored(verify(star), "links")
    groups = components(links)
    members = members.withColumn("searches", F.lit(True)) if spare is None else stored(searching(members, spare), "searching")
    placed = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    open_members = placed.join(unlike_buckets(placed), "bucket")
    open_members = stored(open_members if marks is None else open_members.join(marks, "id"), "open")
    other = open_members.select("bucket", F.col("id").alias("b"), F.col("component").alias("other"), F.col("mark").alias("other_mark"))
    own = open_members.filter("searches").withColumnRenamed("id", "a").withColumnRenamed("bucket", "own")
    pairs = own.join(other, (F.col("own") == F.col("bucket")) & (F.col("component") != F.col("other")) & close(F.col("mark"), F.col("other_mark")))
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().join(star, ["a", "b"], "left_anti")
    more = stored(verify(pairs), "links")
    return groups if more.isEmpty() else components(links.unionByName(more))
