"""Mix sources to target weights by weighted sampling without replacement.

Every source gets a word budget. Whole passes over the source come first; the
remainder of the budget is filled by Efraimidis-Spirakis sampling: each document
draws an exponential key divided by its quality weight, and documents are taken
in key order until the budget is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import documents, stored
from cartwheel.sources.tables import load

# Mixing weights, dealt to the sources in code-point order and repeated.
SOURCE_WEIGHTS = (5, 2, 1)
# A source is never passed over more often than this.
MAX_EPOCHS = 3
# Documents whose keys are sorted together in one task.
KEYS_PER_BUCKET = 5000
QUALITY_WEIGHTS = {1: 2.0, 0: 0.5}
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Word budget per source: shares by weight, capped at ``max_epochs`` times the source.

    What a capped source cannot use goes to the others by weight. That is one
    level L with sum(min(cap, L * weight)) = total; sorted by cap / weight, the
    capped sources are a prefix, so running sums give L without iterating.
    Input: source, size. Output: source, source_size, source_docs, target.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_docs"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    per = (per.withColumn("weight", F.element_at(cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
           .withColumn("cap", F.col("source_size") * float(max_epochs))
           .withColumn("ratio", F.col("cap") / F.col("weight")))
    order = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    capped = F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    used = F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - capped) / (F.sum("weight").over(everything) - used)
    per = per.withColumn("level", level).withColumn("place", F.row_number().over(order))
    first = F.min_by(F.when(F.col("level") <= F.col("ratio"), F.col("level")),
                     F.when(F.col("level") <= F.col("ratio"), F.col("place"))).over(everything)
    return per.withColumn("target", F.least("cap", first * F.col("weight"))).select(
        "source", "source_size", "source_docs", "target")


def mix_sources(docs: DataFrame, quality: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", seed: int = 17) -> DataFrame:
    """How often the mix takes every document.

    ``quality`` (id, weight) makes documents of higher weight more likely to be
    in the last, partial pass; others weigh 1. Returns one row per input row:
    id, source, size (words), source_size, target, copies, taken (words).

    A null or empty text has size 0 and takes no words. A null source is a
    source of its own. Ties in the sampling key go to the smaller id; repeated
    rows are sampled as rows of their own. An empty table gives an empty result.
    """
    sized = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    if quality is not None:
        weights = quality.toDF("doc_id", "weight").groupBy("doc_id").agg(F.max("weight").alias("weight"))
        sized = sized.join(weights, "doc_id", "left")
    else:
        sized = sized.withColumn("weight", F.lit(1.0))
    uniform = (F.xxhash64(F.lit(seed), "doc_id").bitwiseAND((1 << 52) - 1) + 0.5) / float(1 << 52)
    sized = stored(sized.withColumn("key", -F.log(uniform) / F.coalesce("weight", F.lit(1.0))), "sizes")
    targets = source_targets(sized).withColumnRenamed("source", "name")
    keyed = sized.join(targets, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    # exp(-key) is spread over (0, 1) in reverse key order, so equal steps of it make even, ordered buckets
    buckets = F.ceil(F.col("source_docs") / KEYS_PER_BUCKET)
    keyed = keyed.withColumn("bucket", F.floor((1 - F.exp(-F.col("key"))) * buckets))
    totals = keyed.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(F.col("source").alias("name"), F.col("bucket").alias("part"),
                           F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source", "bucket").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = keyed.join(totals, F.col("source").eqNullSafe(F.col("name")) & (F.col("bucket") == F.col("part"))).withColumn(
        "before", F.col("offset") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - epochs * F.col("source_size")
    partial = (F.col("size") > 0) & (F.col("before") + F.col("size") / 2 <= rest)
    copies = (epochs + partial.cast("int")).cast("int")
    return placed.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
                         (F.col("size") * copies).alias("taken"))


def label_weights(spark: SparkSession, base: str) -> DataFrame:
    """Sampling weights from the quality labels: good documents 2, poor ones 0.5."""
    quality = F.col("quality")
    return load(spark, base, "labels").select(
        "doc_id", F.when(quality == 1, QUALITY_WEIGHTS[1]).when(quality == 0, QUALITY_WEIGHTS[0]).otherwise(1.0).alias("weight"))


def source_mix_job(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix of all documents takes from each, sources weighing 5, 2, 1 in turn."""
    mixed = mix_sources(documents(spark, base), label_weights(spark, base))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def mix_stage(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents as the mix takes them: dropped, kept, or repeated for further passes."""
    copies = mix_sources(docs, label_weights(spark, base)).groupBy("doc_id").agg(F.max("copies").alias("__copies"))
    taken = docs.join(copies.filter("__copies > 0"), "doc_id")
    return taken.withColumn("__pass", F.explode(F.sequence(F.lit(1), "__copies"))).select(docs.columns)
