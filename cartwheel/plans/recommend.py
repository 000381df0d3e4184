"""Recommendation: ALS training, top-k scoring, session blending and request serving.

String or 64-bit ids are mapped to dense integer indexes for ALS through a
saved, distributed id table (``zipWithIndex`` over the distinct ids), never a
hash that could collide. Scoring multiplies blocks of users and products, and
keeps of each block only every user's best products and the range of the scores.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.config import job_dir, ship_package
from cartwheel.functions.columns import trim_spaces
from cartwheel.operators.dedup import latest_by_key
from cartwheel.operators.scoring import best_in_blocks
from cartwheel.plans.commerce import popular_products, product_orders
from cartwheel.plans.shopping import created_lines
from cartwheel.plans.web import distinct_events, user_interactions
from cartwheel.sources.tables import load

# Model settings shared by the explicit and implicit recommenders.
RANK, MAX_ITER, REG_PARAM, SEED = 10, 5, 0.01, 42
IMPLICIT_ALPHA = 40.0
TRAIN_CUTOFF = dt.datetime(2025, 3, 10, tzinfo=dt.timezone.utc)
DEFAULT_K = 5
BATCH_WEIGHT, SESSION_WEIGHT = 0.7, 0.3
# Session weights: a viewed product counts 1, a product added to the cart 3.
SESSION_EVENT_WEIGHTS = {"view_item": 1.0, "add_to_cart": 3.0}


# ---------------------------------------------------------------- id index

def build_index(ids: DataFrame, id_col: str, index_col: str) -> DataFrame:
    """Dense 0-based integer index for the distinct values of ``id_col``.

    Stored and read back: the order of distinct values may change when they are
    computed again, and training, saving and scoring must see the same numbers.
    """
    spark = ids.sparkSession
    distinct = ids.select(id_col).filter(F.col(id_col).isNotNull()).distinct()
    schema = T.StructType([distinct.schema[id_col], T.StructField(index_col, T.IntegerType(), False)])
    indexed = distinct.rdd.zipWithIndex().map(lambda r: (r[0][0], int(r[1])))
    path = job_dir(spark, "id_index")
    spark.createDataFrame(indexed, schema).write.parquet(path)
    return spark.read.schema(schema).parquet(path)


@dataclass
class TrainedModel:
    model: ALSModel
    users: DataFrame      # id -> user index
    items: DataFrame      # id -> item index
    mean: float = 0.0     # training mean, which predictions are relative to


def save_model(tm: TrainedModel, path: str) -> None:
    """Persist the ALS model with its parameters, the training mean and both id indexes."""
    tm.model.write().save(f"{path}/model")
    tm.users.write.parquet(f"{path}/user_index")
    tm.items.write.parquet(f"{path}/item_index")
    tm.items.sparkSession.createDataFrame([(tm.mean,)], "mean double").write.parquet(f"{path}/training_mean")


def load_model(spark: SparkSession, path: str) -> TrainedModel:
    return TrainedModel(ALSModel.load(f"{path}/model"), spark.read.parquet(f"{path}/user_index"),
                        spark.read.parquet(f"{path}/item_index"), spark.read.parquet(f"{path}/training_mean").first()[0])


def _als(implicit: bool) -> ALS:
    als = ALS(rank=RANK, maxIter=MAX_ITER, regParam=REG_PARAM, seed=SEED, userCol="uidx", itemCol="iidx",
              ratingCol="rating", coldStartStrategy="drop", nonnegative=False)
    if implicit:
        als = als.setImplicitPrefs(True).setAlpha(IMPLICIT_ALPHA)
    return als


def _indexed(df: DataFrame, users: DataFrame, items: DataFrame, user_col: str, item_col: str) -> DataFrame:
    return (df.join(users.withColumnRenamed("id", user_col), user_col)
            .join(items.withColumnRenamed("id", item_col), item_col))


def fit(ratings: DataFrame, user_col: str, item_col: str, rating_col: str, implicit: bool) -> TrainedModel:
    """Fit ALS on (user, item, rating) rows with any id types; explicit ratings count less their mean."""
    mean = 0.0 if implicit else ratings.agg(F.avg(rating_col)).first()[0] or 0.0
    users = build_index(ratings.select(F.col(user_col).alias("id")), "id", "uidx")
    items = build_index(ratings.select(F.col(item_col).alias("id")), "id", "iidx")
    train = _indexed(ratings, users, items, user_col, item_col).select(
        "uidx", "iidx", (F.col(rating_col) - mean).cast("float").alias("rating"))
    return TrainedModel(_als(implicit).fit(train), users, items, mean)


# ---------------------------------------------------------------- explicit model

def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One rating per (user, product): the latest, ties to the greater rating."""
    return latest_by_key(ratings.select("user_id", "product_id", "rating", "rated_at"),
                         ["user_id", "product_id"], ["rated_at", "rating"])


def train_explicit(ratings: DataFrame, cutoff: dt.datetime = TRAIN_CUTOFF) -> tuple[TrainedModel, DataFrame, DataFrame]:
    """(model, training rows, test rows): ratings before ``cutoff`` train, the rest test."""
    r = latest_ratings(ratings)
    c = F.lit(cutoff).cast("timestamp")
    train, test = r.filter(F.col("rated_at") < c), r.filter(F.col("rated_at") >= c)
    return fit(train, "user_id", "product_id", "rating", implicit=False), train, test


def holdout_error(tm: TrainedModel, train: DataFrame, test: DataFrame) -> DataFrame:
    """n_train, n_test_scored, rmse and the rmse of always predicting the training mean."""
    scored = tm.model.transform(_indexed(test, tm.users, tm.items, "user_id", "product_id").select("uidx", "iidx", "rating"))
    off = F.col("rating") - tm.mean
    errors = scored.agg(F.count(F.lit(1)).alias("n_test_scored"), F.sqrt(F.avg((off - F.col("prediction")) ** 2)).alias("rmse"),
                        F.sqrt(F.avg(off ** 2)).alias("baseline_rmse"))
    return errors.select(F.lit(train.count()).cast("bigint").alias("n_train"), "*")


# Users and products that are scored together.
USERS_PER_BLOCK, ITEMS_PER_BLOCK = 1024, 4096
# Pairs of blocks that a Python worker holds at once; each takes a few megabytes there.
BLOCKS_PER_BATCH = 4
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def score_all(spark: SparkSession, tm: TrainedModel, k: int, work: str, users: DataFrame | None = None) -> DataFrame:
    """Best products and range of scores of every user: uidx, best (array of iidx, score), smin, smax.

    There is one row per user and block of products. ``users`` (uidx and, if they
    differ, each one's ``k``) limits the work to those users. Products as good as
    the k-th are all kept, so later steps can order ties. Stored below ``work``.
    """
    ship_package(spark)
    factors = tm.model.userFactors
    if users is not None:
        factors = factors.join(users.withColumnRenamed("uidx", "id"), "id")
    size = F.col("k") if "k" in factors.columns else F.lit(k)
    rows = factors.groupBy(F.floor(F.col("id") / USERS_PER_BLOCK)).agg(F.collect_list(F.struct("id", size.alias("k"), "features")).alias("users"))
    columns = tm.model.itemFactors.groupBy(F.floor(F.col("id") / ITEMS_PER_BLOCK)).agg(F.collect_list(F.struct("id", "features")).alias("items"))
    blocks = rows.select("users").repartition(spark.sparkContext.defaultParallelism).crossJoin(columns.select("items"))
    path = f"{work}/scores-{uuid.uuid4().hex}"
    schema = "uidx int, best array<struct<iidx: int, score: double>>, smin double, smax double"
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, BLOCKS_PER_BATCH)
    try:
        blocks.mapInArrow(best_in_blocks, schema).write.parquet(path)
    finally:
        spark.conf.set(BATCH_SETTING, before)
    return spark.read.schema(schema).parquet(path)


def scaled(scores: DataFrame, scored: DataFrame) -> DataFrame:
    """Adds ``batch_score``: each score scaled to 0 to 1 over all products of its user; 1 where all are equal."""
    ranges = scored.groupBy("uidx").agg(F.min("smin").alias("smin"), F.max("smax").alias("smax"))
    share = F.when(F.col("smax") > F.col("smin"), (F.col("score") - F.col("smin")) / (F.col("smax") - F.col("smin"))).otherwise(F.lit(1.0))
    return scores.join(ranges, "uidx").withColumn("batch_score", F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0))).drop("smin", "smax")


def rank_within_user(df: DataFrame, user_col: str, score_col: str, item_col: str) -> DataFrame:
    w = Window.partitionBy(user_col).orderBy(F.col(score_col).desc(), F.col(item_col).asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def user_names(tm: TrainedModel, name: str = "user_id") -> DataFrame:
    return tm.users.select("uidx", F.concat(F.lit("USER-"), F.col("id").cast("string")).alias(name))


def item_names(tm: TrainedModel) -> DataFrame:
    return tm.items.select("iidx", F.concat(F.lit("SKU-"), F.col("id").cast("string")).alias("product_id"))


def best_products(tm: TrainedModel, scored: DataFrame) -> DataFrame:
    """The products that ``score_all`` kept, best first: user_id, rank, product_id, confidence_score, batch_score."""
    best = scaled(scored.select("uidx", F.inline("best")), scored)
    named = best.join(user_names(tm), "uidx").join(item_names(tm), "iidx")
    return rank_within_user(named, "user_id", "score", "product_id").select(
        "user_id", "rank", "product_id", F.round("batch_score", 3).alias("confidence_score"), "batch_score")


def recommend_top_k(spark: SparkSession, tm: TrainedModel, k: int, work: str) -> DataFrame:
    """Top k catalog products per trained user with a 0-to-1 confidence."""
    return best_products(tm, score_all(spark, tm, k, work)).filter(F.col("rank") <= k)


# ---------------------------------------------------------------- implicit model

def train_implicit(interactions: DataFrame) -> TrainedModel:
    return fit(interactions, "user_id", "product_id", "interactions", implicit=True)


def implicit_top_k(tm: TrainedModel, k: int = DEFAULT_K) -> DataFrame:
    """Each trained user's k best products by raw implicit score (string ids restored)."""
    recs = tm.model.recommendForAllUsers(k).select("uidx", F.explode("recommendations").alias("r"))
    recs = recs.select("uidx", F.col("r.iidx").alias("iidx"), F.col("r.rating").cast("double").alias("score"))
    named = (recs.join(tm.users.withColumnRenamed("id", "user_id"), "uidx")
             .join(tm.items.withColumnRenamed("id", "product_id"), "iidx"))
    return rank_within_user(named, "user_id", "score", "product_id").select("user_id", "rank", "product_id", "score")


def ranking_evaluation(web_events: DataFrame, order_events: DataFrame, products: DataFrame, cutoff: dt.datetime = TRAIN_CUTOFF,
                       k: int = DEFAULT_K) -> DataFrame:
    """How well lists made before ``cutoff`` foretell purchases from then on: the model's, and the popular products.

    Users with earlier interactions and later purchases count. One row with the
    users, and hits, precision and mean recall of both kinds of lists.
    """
    cut = F.lit(cutoff).cast("timestamp")
    model = train_implicit(user_interactions(web_events.filter(F.timestamp_millis("timestamp") < cut)))
    listed = implicit_top_k(model, k).select("user_id", "product_id", F.lit(1).alias("listed"))
    popular = popular_products(order_events.filter(F.col("event_time") < cut), products, k).select("product_id", F.lit(1).alias("popular"))
    bought = created_lines(order_events.filter(F.col("event_time") >= cut), products).select(F.col("customer_id").alias("user_id"), "product_id").distinct()
    known = model.users.select(F.col("id").alias("user_id"))
    per_user = (bought.join(known, "user_id", "left_semi").join(listed, ["user_id", "product_id"], "left").join(popular, "product_id", "left")
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.count("popular").alias("popular"), F.count("listed").alias("model")))
    asked = F.when(F.count(F.lit(1)) > 0, F.count(F.lit(1)) * k)
    out = [F.count(F.lit(1)).alias("users")]
    for name in ("popular", "model"):
        hits = F.coalesce(F.sum(name), F.lit(0))
        out += [hits.alias(f"{name}_hits"), (hits / asked).alias(f"{name}_precision"), F.avg(F.col(name) / F.col("n")).alias(f"{name}_recall")]
    return per_user.agg(*out)


# ---------------------------------------------------------------- session blend

def latest_session_scores(web_events: DataFrame) -> DataFrame:
    """session(u, p): weighted views and cart adds of the user's latest session, scaled by the user's max."""
    ev = distinct_events(web_events).filter(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    latest = ev.filter(F.col("session_id").isNotNull()).groupBy("user_id").agg(F.max(F.struct("timestamp", "session_id")).alias("l")).select(
        "user_id", F.col("l.session_id").alias("session_id"))
    weights = F.coalesce(*[F.when(F.col("event_type") == t, F.lit(w)) for t, w in SESSION_EVENT_WEIGHTS.items()])
    touched = (ev.join(latest, ["user_id", "session_id"]).filter(F.col("product_id").isNotNull())
               .withColumn("w", weights).filter(F.col("w").isNotNull())
               .groupBy("user_id", "product_id").agg(F.sum("w").alias("raw")))
    w = Window.partitionBy("user_id")
    return touched.withColumn("session_score", F.col("raw") / F.max("raw").over(w)).drop("raw")


def blend(batch: DataFrame, session: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Top k of 0.7 * batch + 0.3 * session per user, a missing side counting 0.

    Candidates are the user's batch top-k plus the products of their latest
    session: any other product has blend 0.7 * batch below the batch top-k.
    """
    j = batch.select("user_id", "product_id", "batch_score").join(
        session.select("user_id", "product_id", "session_score"), ["user_id", "product_id"], "full_outer")
    score = BATCH_WEIGHT * F.coalesce("batch_score", F.lit(0.0)) + SESSION_WEIGHT * F.coalesce("session_score", F.lit(0.0))
    ranked = rank_within_user(j.withColumn("blend", score), "user_id", "blend", "product_id")
    return ranked.filter(F.col("rank") <= k).select("user_id", "rank", "product_id", F.round("blend", 3).alias("score"), "blend")


def session_batch_scores(tm: TrainedModel, session: DataFrame, scored: DataFrame) -> DataFrame:
    """Scaled batch scores of the session products of the scored users (one dot product per pair)."""
    pairs = session.select("user_id", "product_id").join(user_names(tm), "user_id").join(item_names(tm), "product_id")
    uf = tm.model.userFactors.select(F.col("id").alias("uidx"), F.col("features").alias("uf"))
    itf = tm.model.itemFactors.select(F.col("id").alias("iidx"), F.col("features").alias("itf"))
    dots = pairs.join(uf, "uidx").join(itf, "iidx").withColumn(
        "score", F.aggregate(F.zip_with("uf", "itf", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda acc, x: acc + x))
    return scaled(dots, scored).select("user_id", "product_id", "batch_score")


def hybrid(spark: SparkSession, tm: TrainedModel, web_events: DataFrame, k: int, work: str,
           users: DataFrame | None = None) -> DataFrame:
    """Blend of batch scores and the latest session for every user (or the ``users`` subset, by ``uidx``)."""
    session = latest_session_scores(web_events)
    if users is not None:
        session = session.join(users.join(user_names(tm), "uidx").select("user_id"), "user_id", "left_semi")
    scored = score_all(spark, tm, k, work, users)
    batch = best_products(tm, scored).select("user_id", "product_id", "batch_score").unionByName(
        session_batch_scores(tm, session, scored)).dropDuplicates(["user_id", "product_id"])
    return blend(batch, session, k)


# ---------------------------------------------------------------- serving

def split_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid requests with k, rejected requests with a reason)."""
    r = requests.withColumn("user_key", trim_spaces("user_id")).withColumn(
        "k", F.coalesce("num_recommendations", F.lit(DEFAULT_K)))
    ok = F.col("user_key").isNotNull() & (F.col("k") >= 1)
    reason = F.when(F.col("user_key").isNull(), "missing user_id").otherwise("num_recommendations below 1")
    return r.filter(ok), r.filter(~ok).withColumn("reason", reason)


def numbered(df: DataFrame, name: str, *order) -> DataFrame:
    """Adds the position in the given order, from 1 on, without sorting in one task."""
    schema = T.StructType([*df.schema.fields, T.StructField(name, T.IntegerType())])
    return df.sparkSession.createDataFrame(df.orderBy(*order).rdd.zipWithIndex().map(lambda row: (*row[0], row[1] + 1)), schema)


def serving_modes(tm: TrainedModel, valid: DataFrame, web_events: DataFrame) -> DataFrame:
    """Adds uidx (null for users without factors) and serving_mode."""
    ev = distinct_events(web_events).filter(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    recent = (valid.select("request_id", "user_key", "requested_at")
              .join(ev.select(F.col("user_id").alias("user_key"), F.timestamp_millis("timestamp").alias("t")), "user_key")
              .filter((F.col("t") < F.col("requested_at")) & (F.col("t") >= F.col("requested_at") - F.expr("INTERVAL 24 HOURS")))
              .select("request_id").distinct().withColumn("recent", F.lit(True)))
    mode = F.when(F.col("uidx").isNull(), "fallback").when(F.col("recent").isNotNull(), "hybrid").otherwise("batch_only")
    return valid.join(user_names(tm, "user_key"), "user_key", "left").join(recent, "request_id", "left").withColumn("serving_mode", mode)


def serve(spark: SparkSession, tm: TrainedModel, requests: DataFrame, web_events: DataFrame,
          orders: DataFrame, products: DataFrame, work: str) -> tuple[DataFrame, DataFrame]:
    """Answer requests: 'hybrid' with recent activity, 'batch_only' otherwise, 'fallback' without factors.

    Every list has as many products as were asked for, or the whole catalog.
    ``orders`` counts the orders of products and ranks them in fallback lists.
    A product without a score has 0; such products fill up a list by their ids.
    Returns (responses, rejected requests).
    """
    valid, rejected = split_requests(requests)
    catalog = numbered(products.select("product_id"), "place", "product_id").checkpoint()
    valid = valid.withColumn("k", F.least(F.col("k"), F.lit(catalog.count())))
    req = serving_modes(tm, valid, web_events).select("request_id", "user_id", "user_key", "uidx", "k", "serving_mode").checkpoint()

    def asked(mode: str) -> DataFrame:
        """Users of one mode, each with the longest list asked for."""
        return req.filter(F.col("serving_mode") == mode).groupBy("uidx").agg(F.max("k").alias("k"))

    def lists(mode: str, scores: DataFrame) -> DataFrame:
        own = scores.join(catalog.select("product_id"), "product_id", "left_semi").withColumnRenamed("user_id", "user_key")
        return req.filter(F.col("serving_mode") == mode).join(own, "user_key").select("request_id", "k", "product_id", "score")

    hybrid_users = asked("hybrid")
    most = hybrid_users.agg(F.max("k")).first()[0] or 1
    batch = best_products(tm, score_all(spark, tm, 1, work, asked("batch_only"))).select("user_id", "product_id", F.col("batch_score").alias("score"))
    blended = hybrid(spark, tm, web_events, most, work, hybrid_users).select("user_id", "product_id", F.col("blend").alias("score"))
    popular = numbered(orders.select("product_id", "orders"), "place", F.desc("orders"), "product_id").checkpoint()
    top = popular.agg(F.max("orders")).first()[0]
    spots = req.select("request_id", "k", "serving_mode", F.explode(F.sequence(F.lit(1), "k")).alias("place"))
    fallback = spots.filter("serving_mode = 'fallback'").join(popular, "place").select(
        "request_id", "k", "product_id", (F.col("orders") / F.lit(top)).alias("score"))
    found = lists("batch_only", batch).unionByName(lists("hybrid", blended)).unionByName(fallback).filter("score > 0").checkpoint()
    # a list that is too short takes products without a score; enough of them are among the first k of the catalog
    full = found.groupBy("request_id", "k").agg(F.count(F.lit(1)).alias("n")).filter("n >= k").select("request_id")
    rest = spots.join(full, "request_id", "left_anti").join(catalog, "place").select("request_id", "k", "product_id").join(
        found, ["request_id", "product_id"], "left_anti").withColumn("score", F.lit(0.0))
    ranked = rank_within_user(found.unionByName(rest), "request_id", "score", "product_id").filter(F.col("rank") <= F.col("k"))
    confidence = F.round("score", 3)
    items = F.sort_array(F.collect_list(F.struct((-confidence).alias("neg"), "product_id", confidence.alias("c"))))
    resp = ranked.groupBy("request_id").agg(items.alias("items")).join(req.select("request_id", "user_id", "serving_mode"), "request_id")
    return resp.select("request_id", "user_id", F.transform("items", lambda x: F.struct(
        x["product_id"].alias("product_id"), x["c"].alias("confidence_score"))).alias("recommendations"), "serving_mode"), rejected


# ---------------------------------------------------------------- jobs over a data folder

def recommender_training_job(spark: SparkSession, base: str) -> DataFrame:
    """Train explicit ALS, save it with its id index, and report held-out error."""
    root = job_dir(spark, "recommender_training")
    tm, train, test = train_explicit(load(spark, base, "ratings"))
    save_model(tm, f"{root}/explicit")
    errors = holdout_error(load_model(spark, f"{root}/explicit"), train, test)
    errors.write.mode("append").parquet(f"{root}/metrics")
    return errors


def implicit_recommender_training_job(spark, base):
    """Train implicit ALS on web interactions and return each user's top five products."""
    root = job_dir(spark, "implicit_recommender_training")
    tm = train_implicit(user_interactions(load(spark, base, "web_events")))
    save_model(tm, f"{root}/implicit")
    return implicit_top_k(load_model(spark, f"{root}/implicit"))


def recommender_ranking_evaluation_job(spark, base):
    """Compare the implicit model's lists with the popular products by later purchases."""
    return ranking_evaluation(*[load(spark, base, name) for name in ("web_events", "order_events", "products")])


def _explicit_model(spark: SparkSession, base: str, root: str) -> TrainedModel:
    tm, _, _ = train_explicit(load(spark, base, "ratings"))
    save_model(tm, f"{root}/explicit")
    return load_model(spark, f"{root}/explicit")


def recommend_top_k_job(spark, base):
    """Top five catalog products per trained user with a 0-to-1 confidence."""
    root = job_dir(spark, "recommend_top_k")
    return recommend_top_k(spark, _explicit_model(spark, base, root), DEFAULT_K, root).drop("batch_score")


def recommend_hybrid_job(spark, base):
    """Top five products per user blending batch scores with the latest session."""
    root = job_dir(spark, "recommend_hybrid")
    return hybrid(spark, _explicit_model(spark, base, root), load(spark, base, "web_events"), DEFAULT_K, root).drop("blend")


def recommendation_serving_job(spark, base):
    """Answer every recommendation request in hybrid, batch-only or popular-fallback mode."""
    root = job_dir(spark, "recommendation_serving")
    tm = _explicit_model(spark, base, root)
    products = load(spark, base, "products")
    orders = product_orders(load(spark, base, "order_events"), products)
    resp, rejected = serve(spark, tm, load(spark, base, "rec_requests"), load(spark, base, "web_events"), orders, products, root)
    rejected.write.mode("append").parquet(f"{root}/rejected_requests")
    return resp
