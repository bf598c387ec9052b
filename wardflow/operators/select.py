"""Per-key selection: one survivor per key under a total order.

These use aggregates (min_by, min) rather than a ranked window so partial
aggregation runs before the shuffle: a hot key is reduced map-side to one
row per task instead of being sorted whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column], drop: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row that is smallest under ``order``, without the columns ``drop``.

    ``order`` is a list of ascending sort expressions; null sorts first,
    as in struct comparison.  Keys group nulls together.
    """
    values = [c for c in df.columns if c not in keys and c not in drop]
    if not values:
        return df.select(*keys).distinct()
    order_struct = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    picked = F.min_by(F.struct(*[F.col(c) for c in values]), order_struct).alias("_pick")
    return (df.groupBy(*keys).agg(picked)
            .select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in values])
            .select(*[c for c in df.columns if c not in drop]))


def latest_per_key(df: DataFrame, keys: Sequence[str], time_col: str,
                   tie_cols: Sequence[str]) -> DataFrame:
    """Top-1 per key by time descending, ties broken by ``tie_cols`` ascending, nulls first.

    Each value is shuffled once: the row is read back from the struct that orders it.
    """
    rest = [c for c in df.columns if c not in (*keys, time_col, *tie_cols)]
    first = F.min(F.struct((-F.unix_micros(time_col)).alias("_before"), *tie_cols, *rest)).alias("_pick")
    return (df.groupBy(*keys).agg(first)
            .select(*keys, F.timestamp_micros(-F.col("_pick._before")).alias(time_col),
                    *[F.col(f"_pick.{c}").alias(c) for c in (*tie_cols, *rest)])
            .select(*df.columns))
