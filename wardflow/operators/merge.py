"""Row-level table changes as pure functions (target, source) -> new target.

Parquet has no MERGE, so each change shape is an anti join, an outer
lookup or a union.  A format with row-level operations can run the same
shapes through DataFrame.mergeInto.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def match_condition(left: DataFrame, right: DataFrame, keys: Sequence[str],
                    null_safe: Sequence[str] = ()) -> Column:
    """Equality on each key; keys in null_safe compare nulls as equal."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k]) if k in null_safe else left[k] == right[k]
        cond = c if cond is None else cond & c
    return cond


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str],
                   null_safe: Sequence[str] = ()) -> DataFrame:
    """Target plus the source rows whose key no target row has."""
    src = source.select(*target.columns)
    new = src.join(target.select(*keys), match_condition(src, target.select(*keys), keys, null_safe),
                   "left_anti")
    return target.unionByName(new)


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows replace target rows with the same key; others are kept."""
    src = source.select(*target.columns)
    kept = target.join(src.select(*keys), list(keys), "left_anti")
    return kept.unionByName(src)


def delete_matched(target: DataFrame, matches: DataFrame, keys: Sequence[str],
                   null_safe: Sequence[str] = ()) -> DataFrame:
    """Target rows whose key equals no row of matches."""
    m = matches.select(*keys)
    return target.join(m, match_condition(target, m, keys, null_safe), "left_anti")


def update_matched(target: DataFrame, updates: DataFrame, keys: Sequence[str],
                   set_columns: dict[str, Column]) -> DataFrame:
    """Rows with a matching update get the given column values.

    ``updates`` must hold at most one row per key; ``set_columns`` may refer
    to update columns by name (they are joined under a ``_u_`` prefix) and
    to target columns.
    """
    u = updates.select(*keys, *[F.col(c).alias(f"_u_{c}") for c in updates.columns if c not in keys])
    joined = target.join(u.withColumn("_matched", F.lit(True)), list(keys), "left")
    matched = F.col("_matched").isNotNull()
    out = [F.when(matched, set_columns[c]).otherwise(F.col(c)).alias(c) if c in set_columns
           else F.col(c) for c in target.columns]
    return joined.select(*out)
