"""Order, payment and basket analyses over silver orders, charges, refunds and order events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.columns import epoch_ms_to_ts, hours_between, trim_spaces, utc_day
from cartwheel.operators.sizing import broadcast_if_small
from cartwheel.operators.sketches import approx_quantiles
from cartwheel.operators.sequence import hour_bucket
from cartwheel.operators.zscore import rolling_zscore
from cartwheel.plans.lakehouse import SILVER_ORDERS_SQL, USER_FEATURES_SQL, silver_from_raw, user_features
from cartwheel.sources.tables import load


# ---------------------------------------------------------------- charges and refunds

def succeeded_charges(payments: DataFrame) -> DataFrame:
    """One row per charge id with a succeeded row.

    amount is the greatest non-null amount among its succeeded rows; the
    time, currency (lower-cased) and order come from its first succeeded row,
    so a repeated row or a pending row followed by a success counts once.
    """
    ok = payments.filter(F.col("status") == "succeeded")
    first = F.min(F.struct("created_at", F.lower("currency").alias("currency"), "order_id"))
    return (ok.groupBy("payment_id")
            .agg(F.max("amount").alias("amount"), first.alias("__first"))
            .select("payment_id", "amount", F.col("__first.created_at").alias("created_at"),
                    F.col("__first.currency").alias("currency"), F.col("__first.order_id").alias("order_id")))


def succeeded_refunds(refunds: DataFrame) -> DataFrame:
    """One row per refund id with a succeeded row, counted as charges are (reason from the first success)."""
    ok = refunds.filter(F.col("status") == "succeeded")
    first = F.min(F.struct("created_at", F.lower("currency").alias("currency"), "payment_id", "reason"))
    return (ok.groupBy("refund_id")
            .agg(F.max("amount").alias("amount"), first.alias("__first"))
            .select("refund_id", "amount", F.col("__first.created_at").alias("created_at"),
                    F.col("__first.currency").alias("currency"), F.col("__first.payment_id").alias("payment_id"),
                    F.col("__first.reason").alias("reason")))


def refund_adjusted_revenue(payments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per (UTC day, currency): charges and refunds counted once per id, and the net."""
    c = succeeded_charges(payments).select(
        utc_day(epoch_ms_to_ts("created_at")).alias("day"), "currency",
        F.lit(1).alias("is_charge"), F.col("amount").alias("charge_amount"),
        F.lit(0).alias("is_refund"), F.lit(None).cast("double").alias("refund_amount"))
    r = succeeded_refunds(refunds).select(
        utc_day(epoch_ms_to_ts("created_at")).alias("day"), "currency",
        F.lit(0).alias("is_charge"), F.lit(None).cast("double").alias("charge_amount"),
        F.lit(1).alias("is_refund"), F.col("amount").alias("refund_amount"))
    agg = c.unionByName(r).groupBy("day", "currency").agg(
        F.sum("is_charge").cast("bigint").alias("charges"),
        F.coalesce(F.sum("charge_amount"), F.lit(0.0)).alias("charged"),
        F.sum("is_refund").cast("bigint").alias("refund_count"),
        F.coalesce(F.sum("refund_amount"), F.lit(0.0)).alias("refunded"),
    )
    return agg.select("day", "currency", "charges", "charged", "refund_count", "refunded",
                      (F.col("charged") - F.col("refunded")).alias("net"))


def payment_reconciliation(silver: DataFrame, payments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Classify each order as unpaid, underpaid, paid or overpaid against its charges and refunds."""
    charges = succeeded_charges(payments).checkpoint()  # read twice: paid per order, and refunds' orders
    refunds_by_order = (succeeded_refunds(refunds).select("payment_id", F.col("amount").alias("refund"))
                        .join(charges.select("payment_id", "order_id"), "payment_id")
                        .groupBy("order_id").agg(F.sum("refund").alias("refunded")))
    paid_by_order = charges.groupBy("order_id").agg(F.sum("amount").alias("paid"))
    money = paid_by_order.join(refunds_by_order, "order_id", "full_outer")
    orders = silver.select("order_id", "status", "total_amount", F.lit(True).alias("__known"))
    j = orders.join(money.filter(F.col("order_id").isNotNull()), "order_id", "full_outer")
    paid = F.coalesce("paid", F.lit(0.0))
    refunded = F.coalesce("refunded", F.lit(0.0))
    balance = paid - refunded - F.col("total_amount")
    outcome = (F.when(F.col("__known").isNull(), "unknown_order")
               .when(paid == 0, "unpaid")
               .when(F.col("total_amount").isNull(), "paid")
               .when(balance < -0.005, "underpaid")
               .when(balance > 0.005, "overpaid")
               .otherwise("paid"))
    return j.select("order_id", "status", "total_amount", paid.alias("paid"), refunded.alias("refunded"),
                    balance.alias("balance"), outcome.alias("outcome"))


def refund_reason_summary(refunds: DataFrame) -> DataFrame:
    """Per week (Monday, UTC) and reason: refunds counted once per id, refunded total and mean.

    Refunds without a reason are grouped as 'unspecified'.
    """
    r = succeeded_refunds(refunds).select(
        F.to_date(F.date_trunc("week", epoch_ms_to_ts("created_at"))).alias("week"),
        F.coalesce("reason", F.lit("unspecified")).alias("reason"), "amount")
    return r.groupBy("week", "reason").agg(
        F.count(F.lit(1)).alias("refund_count"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("refunded"),
        F.avg("amount").alias("mean_refund"))


def repeat_purchase_rate(silver: DataFrame, days: int = 30) -> DataFrame:
    """Per week of a user's first order: users, users ordering again within ``days``, and the rate.

    A repeat is another order of the user created no later than ``days`` after
    the first one. One aggregation per user, then one per cohort week.
    """
    o = silver.filter(F.col("user_id").isNotNull() & F.col("created_at").isNotNull()).select(
        "user_id", "order_id", "created_at")
    first = o.groupBy("user_id").agg(F.min(F.struct("created_at", "order_id")).alias("f"))
    j = o.join(first, "user_id")
    again = ((F.col("order_id") != F.col("f.order_id"))
             & (F.col("created_at") <= F.col("f.created_at") + F.make_interval(days=F.lit(days))))
    per_user = j.groupBy("user_id").agg(F.min("f.created_at").alias("first_order_at"),
                                        F.max(again.cast("int")).alias("repeat"))
    cohort = per_user.groupBy(F.to_date(F.date_trunc("week", "first_order_at")).alias("cohort_week")).agg(
        F.count(F.lit(1)).alias("users"), F.sum("repeat").cast("bigint").alias("repeat_users"))
    return cohort.withColumn("repeat_rate", F.col("repeat_users") / F.col("users"))


def payment_method_mix(silver: DataFrame) -> DataFrame:
    """Per week (Monday, UTC) and payment method: orders, revenue and each method's share of the week.

    Shares come from a second aggregation per week joined back, so no window
    spans a whole week's orders.
    """
    o = silver.filter(F.col("created_at").isNotNull()).select(
        F.to_date(F.date_trunc("week", "created_at")).alias("week"), "payment_method", "total_amount")
    per_method = o.groupBy("week", "payment_method").agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("revenue"))
    per_week = per_method.groupBy("week").agg(F.sum("orders").alias("__wo"), F.sum("revenue").alias("__wr"))
    j = per_method.join(per_week, "week")
    return j.select("week", "payment_method", "orders", "revenue",
                    (F.col("orders") / F.col("__wo")).alias("order_share"),
                    F.when(F.col("__wr") != 0, F.col("revenue") / F.col("__wr")).alias("revenue_share"))


def double_charges(payments: DataFrame) -> DataFrame:
    """Orders with two or more succeeded charges: count, total and time span."""
    return (succeeded_charges(payments)
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("charges"),
                 F.coalesce(F.sum("amount"), F.lit(0.0)).alias("charged_total"),
                 epoch_ms_to_ts(F.min("created_at")).alias("first_charge_at"),
                 epoch_ms_to_ts(F.max("created_at")).alias("last_charge_at"))
            .filter(F.col("charges") >= 2))


# ---------------------------------------------------------------- order timing

def fulfilment_time(raw_orders: DataFrame) -> DataFrame:
    """Hours from an order's first creation time to its first completion."""
    rows = raw_orders.filter(F.col("order_id").isNotNull()).select(
        trim_spaces("order_id").alias("order_id"), "created_at", "updated_at",
        (F.lower(trim_spaces("status")) == "completed").alias("done"))
    agg = rows.groupBy("order_id").agg(
        F.min("created_at").alias("c"),
        F.min(F.when(F.col("done"), F.col("updated_at"))).alias("u"))
    return agg.filter(F.col("u").isNotNull()).select(
        "order_id", epoch_ms_to_ts("c").alias("created_at"), epoch_ms_to_ts("u").alias("completed_at"),
        hours_between(epoch_ms_to_ts("u"), epoch_ms_to_ts("c")).alias("hours_to_complete"))


# ---------------------------------------------------------------- baskets

def order_event_items(order_events: DataFrame) -> DataFrame:
    """One row per basket item of each distinct event, with its line amount."""
    events = order_events.dropDuplicates(["event_id"])
    items = events.select("event_id", "event_type", "order_id", "customer_id", "event_time", "currency",
                          F.posexplode("items").alias("item_index", "item"))
    return items.select(
        "event_id", F.col("item_index").cast("int").alias("item_index"), "event_type", "order_id",
        "customer_id", "event_time", "currency",
        F.col("item.product_id").alias("product_id"), F.col("item.quantity").alias("quantity"),
        F.col("item.unit_price").alias("unit_price"),
        (F.col("item.quantity") * F.col("item.unit_price")).alias("line_amount"))


def revenue_by_category(order_events: DataFrame, products: DataFrame) -> DataFrame:
    """Per (UTC day, catalog category): distinct orders, units and basket revenue of created orders."""
    lines = order_event_items(order_events).filter(
        (F.col("event_type") == "order.created") & (F.col("quantity") > 0) & F.col("unit_price").isNotNull())
    catalog = broadcast_if_small(products.select("product_id", "category"))
    return (lines.join(catalog, "product_id")
            .groupBy(utc_day("event_time").alias("day"), "category")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 F.sum("line_amount").alias("revenue"))
            .select("day", "category", "orders", "units", "revenue"))


def product_orders(order_events: DataFrame, products: DataFrame) -> DataFrame:
    """Number of created orders holding each catalog product; products without any are left out."""
    lines = order_event_items(order_events).filter(
        (F.col("event_type") == "order.created") & (F.col("quantity") > 0) & F.col("product_id").isNotNull())
    catalog = broadcast_if_small(products.select("product_id"))
    return lines.join(catalog, "product_id").groupBy("product_id").agg(F.count_distinct("order_id").alias("orders"))


def popular_products(order_events: DataFrame, products: DataFrame, top: int = 100) -> DataFrame:
    """Catalog products ranked by the number of created orders holding them, top ``top``.

    The ranking uses a top-k sort (per-task heaps merged once), so no single
    task sees the whole product table.
    """
    best = product_orders(order_events, products).orderBy(F.col("orders").desc(), F.col("product_id").asc()).limit(top)
    # both windows run over the at most ``top`` rows left after the top-k sort
    w = Window.orderBy(F.col("orders").desc(), F.col("product_id").asc())
    whole = Window.partitionBy(F.lit(1))
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"), "product_id", "orders",
        F.round(F.col("orders") / F.max("orders").over(whole), 3).alias("score"))


# ---------------------------------------------------------------- amounts over time

def amount_drift(silver: DataFrame, baseline_days: int = 28, deviations: float = 3.0) -> DataFrame:
    """Days whose mean amount leaves baseline_mean ± 3·baseline_std of the 28 days before.

    Each day's sufficient statistics (n, Σx, Σx²) are copied forward to the
    28 days it is a baseline for and summed there: a distributed range
    aggregation instead of a window over the whole calendar.
    """
    orders = silver.filter(F.col("total_amount").isNotNull()).select(
        utc_day("created_at").alias("order_date"), F.col("total_amount").alias("x"))
    daily = orders.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("order_count"), F.avg("x").alias("mean_amount"),
        F.stddev_pop("x").alias("std_amount"), F.sum("x").alias("sx"), F.sum(F.col("x") * F.col("x")).alias("sxx"))
    shifted = daily.select(
        F.explode(F.sequence(F.date_add("order_date", 1), F.date_add("order_date", baseline_days))).alias("order_date"),
        F.col("order_count").alias("n"), "sx", "sxx")
    base = shifted.groupBy("order_date").agg(F.sum("n").alias("bn"), F.sum("sx").alias("bsx"), F.sum("sxx").alias("bsxx"))
    j = daily.join(base, "order_date", "left")
    bmean = F.col("bsx") / F.col("bn")
    bvar = F.when(F.col("bn") > 0, F.greatest(F.col("bsxx") / F.col("bn") - bmean * bmean, F.lit(0.0)))
    j = j.withColumn("baseline_mean", bmean).withColumn("baseline_std", F.sqrt(bvar))
    drifted = F.coalesce(
        (F.col("mean_amount") < F.col("baseline_mean") - deviations * F.col("baseline_std"))
        | (F.col("mean_amount") > F.col("baseline_mean") + deviations * F.col("baseline_std")), F.lit(False))
    return j.select("order_date", "order_count", "mean_amount", "std_amount", "baseline_mean",
                    "baseline_std", drifted.alias("drifted"))


def order_amount_quantiles(silver: DataFrame) -> DataFrame:
    """Per UTC day: exact count, min and max; approximate p50, p90 and p99."""
    orders = silver.filter(F.col("total_amount").isNotNull() & ~F.isnan("total_amount"))
    q = approx_quantiles("total_amount", [0.5, 0.9, 0.99])
    agg = orders.groupBy(utc_day("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("order_count"), q.alias("q"),
        F.min("total_amount").alias("min_amount"), F.max("total_amount").alias("max_amount"))
    return agg.select("day", "order_count", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"), "min_amount", "max_amount")


def amount_zscores(silver: DataFrame) -> DataFrame:
    """Each order's z-score against the user's last twenty orders (itself included)."""
    orders = silver.filter(F.col("user_id").isNotNull() & F.col("total_amount").isNotNull()).select(
        "order_id", "user_id", "created_at", "total_amount")
    return rolling_zscore(orders, "user_id", ["created_at", "order_id"], "total_amount",
                          bucket=hour_bucket(F.col("created_at")))


# ---------------------------------------------------------------- customers

DEFAULT_RFM_AS_OF = dt.date(2025, 4, 1)


def user_rfm(silver: DataFrame, as_of: dt.date = DEFAULT_RFM_AS_OF) -> DataFrame:
    """Recency (days), frequency and monetary value per non-null user."""
    agg = silver.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max("created_at").alias("last_order_at"), F.count(F.lit(1)).alias("frequency"),
        F.sum("total_amount").alias("monetary"))
    return agg.select("user_id", "last_order_at",
                      F.datediff(F.lit(as_of), utc_day("last_order_at")).cast("int").alias("recency_days"),
                      "frequency", "monetary")


def feature_lookup(requests: DataFrame, features: DataFrame) -> DataFrame:
    """Features of the (trimmed) user of each request; nulls for unknown or null users."""
    reqs = requests.select("request_id", trim_spaces("user_id").alias("user_id"))
    feats = features.filter(F.col("user_id").isNotNull()).select("user_id", "total_purchases", "lifetime_value")
    matched = reqs.filter(F.col("user_id").isNotNull()).join(feats, "user_id", "left")
    unmatched = reqs.filter(F.col("user_id").isNull()).select(
        "request_id", "user_id", F.lit(None).cast("bigint").alias("total_purchases"),
        F.lit(None).cast("double").alias("lifetime_value"))
    return matched.select("request_id", "user_id", "total_purchases", "lifetime_value").unionByName(unmatched)


# ---------------------------------------------------------------- jobs over a data folder

def _silver(spark: SparkSession, base: str) -> DataFrame:
    return silver_from_raw(load(spark, base, "raw_orders"))


def refund_adjusted_revenue_job(spark, base):
    """Daily charged, refunded and net amounts per currency, each charge and refund once."""
    return refund_adjusted_revenue(load(spark, base, "payments"), load(spark, base, "refunds"))


def payment_reconciliation_job(spark, base):
    """Each order's amount against its charges and refunds: unpaid, underpaid, paid or overpaid."""
    return payment_reconciliation(_silver(spark, base), load(spark, base, "payments"), load(spark, base, "refunds"))


def refund_reason_summary_job(spark, base):
    """Weekly refunds per reason: count, refunded total and mean refund."""
    return refund_reason_summary(load(spark, base, "refunds"))


def repeat_purchase_rate_job(spark, base):
    """Per first-order week: users, users ordering again within 30 days, and the rate."""
    return repeat_purchase_rate(_silver(spark, base))


def payment_method_mix_job(spark, base):
    """Weekly orders, revenue and share per payment method from silver orders."""
    return payment_method_mix(_silver(spark, base))


def double_charge_detection_job(spark, base):
    """Orders charged successfully more than once, with count, total and time span."""
    return double_charges(load(spark, base, "payments"))


def order_fulfilment_time_job(spark, base):
    """Hours from an order's creation to its first completion."""
    return fulfilment_time(load(spark, base, "raw_orders"))


def order_event_items_job(spark, base):
    """Nested order events flattened to one row per basket item with its line amount."""
    return order_event_items(load(spark, base, "order_events"))


def revenue_by_category_job(spark, base):
    """Daily units, orders and basket revenue per catalog category."""
    return revenue_by_category(load(spark, base, "order_events"), load(spark, base, "products"))


def popular_products_job(spark, base):
    """The 100 catalog products in the most created orders, ranked and scored."""
    return popular_products(load(spark, base, "order_events"), load(spark, base, "products"))


def amount_drift_job(spark, base):
    """Days whose mean order amount leaves three deviations of the previous four weeks."""
    return amount_drift(_silver(spark, base))


def order_amount_quantiles_job(spark, base):
    """Daily order count, min, max and approximate median, p90 and p99 amounts."""
    return order_amount_quantiles(_silver(spark, base))


def rolling_amount_zscore_job(spark, base):
    """Each order's z-score against the user's last twenty orders, with the alert flag."""
    return amount_zscores(_silver(spark, base)).select(
        "order_id", "user_id", "created_at", "total_amount", "window_rows", "rolling_mean",
        "rolling_std", "z_score", "is_alert")


def user_rfm_job(spark, base):
    """Recency, frequency and monetary value per user as of a date."""
    return user_rfm(_silver(spark, base))


def feature_lookup_job(spark, base):
    """User features for the (trimmed) user of every recommendation request."""
    feats = user_features(_silver(spark, base), dt.datetime.now(dt.timezone.utc))
    return feature_lookup(load(spark, base, "rec_requests"), feats)


# ---------------------------------------------------------------- reference SQL (DuckDB)

CHARGES_SQL = """
SELECT a.payment_id, a.amount, f.created_at, f.cur AS currency, f.order_id
FROM (SELECT payment_id, max(amount) AS amount FROM payments WHERE status = 'succeeded' GROUP BY 1) a
JOIN (SELECT payment_id, created_at, lower(currency) AS cur, order_id,
             row_number() OVER (PARTITION BY payment_id
                                ORDER BY created_at, lower(currency), order_id NULLS FIRST) AS rn
      FROM payments WHERE status = 'succeeded') f
  ON a.payment_id = f.payment_id AND f.rn = 1
"""

REFUNDS_SQL = """
SELECT a.refund_id, a.amount, f.created_at, f.cur AS currency, f.payment_id, f.reason
FROM (SELECT refund_id, max(amount) AS amount FROM refunds WHERE status = 'succeeded' GROUP BY 1) a
JOIN (SELECT refund_id, created_at, lower(currency) AS cur, payment_id, reason,
             row_number() OVER (PARTITION BY refund_id
                                ORDER BY created_at, lower(currency), payment_id NULLS FIRST,
                                         reason NULLS FIRST) AS rn
      FROM refunds WHERE status = 'succeeded') f
  ON a.refund_id = f.refund_id AND f.rn = 1
"""

REFUND_ADJUSTED_REVENUE_SQL = f"""
WITH c AS ({CHARGES_SQL}), r AS ({REFUNDS_SQL}),
u AS (
  SELECT CAST(make_timestamp(created_at * 1000) AS DATE) AS day, currency, 1 AS ic, amount AS ca,
         0 AS ir, CAST(NULL AS DOUBLE) AS ra FROM c
  UNION ALL
  SELECT CAST(make_timestamp(created_at * 1000) AS DATE), currency, 0, NULL, 1, amount FROM r
)
SELECT day, currency, CAST(sum(ic) AS BIGINT) AS charges, coalesce(sum(ca), 0.0) AS charged,
       CAST(sum(ir) AS BIGINT) AS refund_count, coalesce(sum(ra), 0.0) AS refunded,
       coalesce(sum(ca), 0.0) - coalesce(sum(ra), 0.0) AS net
FROM u GROUP BY 1, 2
"""

PAYMENT_RECONCILIATION_SQL = f"""
WITH s AS ({SILVER_ORDERS_SQL}), c AS ({CHARGES_SQL}), r AS ({REFUNDS_SQL}),
rb AS (SELECT c.order_id, sum(r.amount) AS refunded FROM r JOIN c ON r.payment_id = c.payment_id GROUP BY 1),
pb AS (SELECT order_id, sum(amount) AS paid FROM c GROUP BY 1),
m AS (SELECT coalesce(pb.order_id, rb.order_id) AS order_id, paid, refunded
      FROM pb FULL JOIN rb ON pb.order_id = rb.order_id),
j AS (SELECT coalesce(s.order_id, m.order_id) AS order_id, s.status, s.total_amount,
             s.order_id IS NOT NULL AS known, m.paid, m.refunded
      FROM s FULL JOIN (SELECT * FROM m WHERE order_id IS NOT NULL) m ON s.order_id = m.order_id),
k AS (SELECT order_id, status, total_amount, known, coalesce(paid, 0.0) AS paid,
             coalesce(refunded, 0.0) AS refunded FROM j)
SELECT order_id, status, total_amount, paid, refunded, paid - refunded - total_amount AS balance,
       CASE WHEN NOT known THEN 'unknown_order'
            WHEN paid = 0 THEN 'unpaid'
            WHEN total_amount IS NULL THEN 'paid'
            WHEN paid - refunded - total_amount < -0.005 THEN 'underpaid'
            WHEN paid - refunded - total_amount > 0.005 THEN 'overpaid'
            ELSE 'paid' END AS outcome
FROM k
"""

DOUBLE_CHARGE_DETECTION_SQL = f"""
SELECT order_id, CAST(count(*) AS BIGINT) AS charges, coalesce(sum(amount), 0.0) AS charged_total,
       make_timestamp(min(created_at) * 1000) AS first_charge_at,
       make_timestamp(max(created_at) * 1000) AS last_charge_at
FROM ({CHARGES_SQL}) c GROUP BY order_id HAVING count(*) >= 2
"""

ORDER_FULFILMENT_TIME_SQL = """
SELECT order_id, make_timestamp(c * 1000) AS created_at, make_timestamp(u * 1000) AS completed_at,
       (u - c) / 3600000.0 AS hours_to_complete
FROM (SELECT trim(order_id, ' ') AS order_id, min(created_at) AS c,
             min(CASE WHEN lower(trim(status, ' ')) = 'completed' THEN updated_at END) AS u
      FROM raw_orders WHERE order_id IS NOT NULL GROUP BY 1)
WHERE u IS NOT NULL
"""

ORDER_EVENT_ITEMS_SQL = """
WITH e AS (SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM order_events) WHERE rn = 1),
x AS (SELECT *, unnest(range(0, len(items))) AS idx FROM e WHERE items IS NOT NULL)
SELECT event_id, CAST(idx AS INTEGER) AS item_index, event_type, order_id, customer_id, event_time,
       currency, items[idx + 1].product_id AS product_id, items[idx + 1].quantity AS quantity,
       items[idx + 1].unit_price AS unit_price,
       items[idx + 1].quantity * items[idx + 1].unit_price AS line_amount
FROM x
"""

REVENUE_BY_CATEGORY_SQL = f"""
SELECT CAST(l.event_time AS DATE) AS day, p.category, CAST(count(DISTINCT l.order_id) AS BIGINT) AS orders,
       CAST(sum(l.quantity) AS BIGINT) AS units, sum(l.line_amount) AS revenue
FROM ({ORDER_EVENT_ITEMS_SQL}) l JOIN products p ON l.product_id = p.product_id
WHERE l.event_type = 'order.created' AND l.quantity > 0 AND l.unit_price IS NOT NULL
GROUP BY 1, 2
"""

POPULAR_PRODUCTS_SQL = f"""
WITH c AS (SELECT l.product_id, CAST(count(DISTINCT l.order_id) AS BIGINT) AS orders
           FROM ({ORDER_EVENT_ITEMS_SQL}) l JOIN products p ON l.product_id = p.product_id
           WHERE l.event_type = 'order.created' AND l.quantity > 0 GROUP BY 1),
t AS (SELECT * FROM c ORDER BY orders DESC, product_id LIMIT 100)
SELECT CAST(row_number() OVER (ORDER BY orders DESC, product_id) AS INTEGER) AS rank, product_id, orders,
       round(orders / max(orders) OVER (), 3) AS score
FROM t
"""

AMOUNT_DRIFT_SQL = f"""
WITH o AS (SELECT CAST(created_at AS DATE) AS d, total_amount AS x
           FROM ({SILVER_ORDERS_SQL}) s WHERE total_amount IS NOT NULL),
daily AS (SELECT d, CAST(count(*) AS BIGINT) AS n, avg(x) AS m, stddev_pop(x) AS sd FROM o GROUP BY d),
b AS (SELECT daily.d, (SELECT avg(x) FROM o WHERE o.d >= daily.d - 28 AND o.d < daily.d) AS bm,
             (SELECT stddev_pop(x) FROM o WHERE o.d >= daily.d - 28 AND o.d < daily.d) AS bs
      FROM daily)
SELECT daily.d AS order_date, n AS order_count, m AS mean_amount, sd AS std_amount,
       bm AS baseline_mean, bs AS baseline_std,
       coalesce(m < bm - 3 * bs OR m > bm + 3 * bs, false) AS drifted
FROM daily JOIN b ON daily.d = b.d
"""

ROLLING_AMOUNT_ZSCORE_SQL = f"""
WITH o AS (SELECT order_id, user_id, created_at, total_amount FROM ({SILVER_ORDERS_SQL}) s
           WHERE user_id IS NOT NULL AND total_amount IS NOT NULL),
w AS (SELECT *, count(*) OVER win AS n, avg(total_amount) OVER win AS rolling_mean,
             stddev_pop(total_amount) OVER win AS rolling_std
      FROM o WINDOW win AS (PARTITION BY user_id ORDER BY created_at, order_id
                            ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT order_id, user_id, created_at, total_amount, CAST(n AS INTEGER) AS window_rows, rolling_mean,
       rolling_std, CASE WHEN rolling_std <> 0 THEN (total_amount - rolling_mean) / rolling_std END AS z_score,
       coalesce(abs(CASE WHEN rolling_std <> 0 THEN (total_amount - rolling_mean) / rolling_std END) > 3.0,
                false) AS is_alert
FROM w
"""

USER_RFM_SQL = f"""
SELECT user_id, max(created_at) AS last_order_at,
       CAST(date_diff('day', CAST(max(created_at) AS DATE), DATE '2025-04-01') AS INTEGER) AS recency_days,
       CAST(count(*) AS BIGINT) AS frequency, sum(total_amount) AS monetary
FROM ({SILVER_ORDERS_SQL}) s WHERE user_id IS NOT NULL GROUP BY 1
"""

FEATURE_LOOKUP_SQL = f"""
SELECT r.request_id, trim(r.user_id, ' ') AS user_id, f.total_purchases, f.lifetime_value
FROM rec_requests r LEFT JOIN ({USER_FEATURES_SQL}) f ON trim(r.user_id, ' ') = f.user_id
"""

REFUND_REASON_SUMMARY_SQL = f"""
SELECT CAST(date_trunc('week', make_timestamp(created_at * 1000)) AS DATE) AS week,
       coalesce(reason, 'unspecified') AS reason, CAST(count(*) AS BIGINT) AS refund_count,
       coalesce(sum(amount), 0.0) AS refunded, avg(amount) AS mean_refund
FROM ({REFUNDS_SQL}) r GROUP BY 1, 2
"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH o AS (SELECT user_id, order_id, created_at FROM ({SILVER_ORDERS_SQL}) s
           WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
f AS (SELECT user_id, order_id AS first_id, created_at AS first_at
      FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at, order_id NULLS FIRST) AS rn FROM o)
      WHERE rn = 1),
u AS (SELECT f.user_id, f.first_at,
             max(CASE WHEN o.order_id <> f.first_id AND o.created_at <= f.first_at + INTERVAL 30 DAY
                      THEN 1 ELSE 0 END) AS rep
      FROM f JOIN o ON o.user_id = f.user_id GROUP BY 1, 2)
SELECT CAST(date_trunc('week', first_at) AS DATE) AS cohort_week, CAST(count(*) AS BIGINT) AS users,
       CAST(sum(rep) AS BIGINT) AS repeat_users, sum(rep) / count(*) AS repeat_rate
FROM u GROUP BY 1
"""

PAYMENT_METHOD_MIX_SQL = f"""
WITH m AS (SELECT CAST(date_trunc('week', created_at) AS DATE) AS week, payment_method,
                  CAST(count(*) AS BIGINT) AS orders, coalesce(sum(total_amount), 0.0) AS revenue
           FROM ({SILVER_ORDERS_SQL}) s WHERE created_at IS NOT NULL GROUP BY 1, 2)
SELECT week, payment_method, orders, revenue, orders / sum(orders) OVER (PARTITION BY week) AS order_share,
       CASE WHEN sum(revenue) OVER (PARTITION BY week) <> 0
            THEN revenue / sum(revenue) OVER (PARTITION BY week) END AS revenue_share
FROM m
"""
