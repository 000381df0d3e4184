"""Record schemas of the landed tables and of the published records."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.TimestampType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


# Order records as landed in the raw zone: amount still text, times in epoch ms.
RAW_ORDER = _struct(
    ("order_id", S, True), ("user_id", S, True), ("total_amount", S, True), ("status", S, True),
    ("payment_method", S, True), ("shipping_address", S, True), ("created_at", L, True),
    ("updated_at", L, True), ("source_file", S, True), ("landed_at", TS, True),
)

# The order record as published on the order topic: eight required fields.
ORDER_RECORD = _struct(
    ("order_id", S, False), ("user_id", S, False), ("total_amount", D, False), ("status", S, False),
    ("payment_method", S, False), ("shipping_address", S, False), ("created_at", L, False),
    ("updated_at", L, False),
)

# Click-stream record: user, product and category may be null.
WEB_EVENT_RECORD = _struct(
    ("event_id", S, False), ("session_id", S, False), ("user_id", S, True), ("event_type", S, False),
    ("product_id", S, True), ("category", S, True), ("timestamp", L, False), ("ip_address", S, False),
    ("device_type", S, False),
)

WEB_EVENT = _struct(*[(f.name, f.dataType, True) for f in WEB_EVENT_RECORD.fields],
                    ("received_at", TS, True))

ORDER_MESSAGE = _struct(
    ("msg_offset", L, True), ("topic_partition", I, True), ("msg_key", S, True), ("msg_value", S, True),
    ("published_at", TS, True),
)

ORDER_AFTER = _struct(
    ("user_id", S, True), ("total_amount", D, True), ("status", S, True), ("payment_method", S, True),
    ("shipping_address", S, True), ("created_at", L, True), ("updated_at", L, True),
)

ORDER_CHANGE = _struct(
    ("lsn", L, True), ("op", S, True), ("ts_ms", L, True), ("order_id", S, True),
    ("after", ORDER_AFTER, True),
)

PAYMENT = _struct(
    ("payment_id", S, True), ("order_id", S, True), ("amount", D, True), ("currency", S, True),
    ("status", S, True), ("created_at", L, True),
)

REFUND = _struct(
    ("refund_id", S, True), ("payment_id", S, True), ("amount", D, True), ("currency", S, True),
    ("reason", S, True), ("status", S, True), ("created_at", L, True),
)

# Event types and devices the click stream may carry.
WEB_EVENT_TYPES = ["view_item", "add_to_cart", "remove_from_cart", "checkout", "search"]
DEVICE_TYPES = ["mobile", "desktop", "tablet"]
