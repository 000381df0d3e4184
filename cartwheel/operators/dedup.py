"""Keep one row per key: the greatest by an ordering, ties broken by the other columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: greatest on ``order``, then on the remaining columns in table order.

    Struct comparison puts nulls lowest and compares strings by code point.
    This is an aggregation, not a window: it combines map-side, so a key that
    holds a large share of all rows is reduced in every task before the
    shuffle instead of landing whole in one task.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in order]
    ranked = F.struct(*[F.col(c) for c in order + rest])
    picked = df.groupBy(*[F.col(k).alias(f"__key_{i}") for i, k in enumerate(keys)]).agg(
        F.max(ranked).alias("__row"))
    return picked.select(*[F.col(f"__row.{c}").alias(c) for c in df.columns])
