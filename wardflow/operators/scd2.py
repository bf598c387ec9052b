"""Type-2 slowly changing dimension merge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.keys import change_hash, hash_key


def current_rows(dim: DataFrame) -> DataFrame:
    """Current version rows of a dimension."""
    return dim.filter(F.col("is_current"))


def scd2_merge(dim: DataFrame, incoming: DataFrame, key: str, tracked: Sequence[str],
               now: Column) -> DataFrame:
    """Expire changed members and add their new versions, stamped with ``now``.

    ``incoming`` holds one row per member with the tracked attributes.  A
    member is changed when no current row of it carries the same hash.  All
    target rows are kept, repeats included; the current rows of changed
    members get is_current false and effective_to ``now``.  New versions get
    surrogate_key = hash(key, now).
    """
    # Only current rows can expire: older versions pass through, so the
    # shuffle covers current members, not all history.
    can_expire = F.coalesce(F.col("is_current"), F.lit(False)) & F.col(key).isNotNull()
    # A member's current rows and its incoming one meet in a single shuffle.
    both = (dim.filter(can_expire).withColumn("_new", F.lit(False))
            .unionByName(incoming.select(key, *tracked, F.lit(True).alias("_new")), allowMissingColumns=True))
    member, new = Window.partitionBy(key), F.col("_new")
    both = both.withColumn("_attrs", F.max(F.when(new, F.struct(*tracked))).over(member))
    both = both.withColumn("_attrs_hash", change_hash(*[f"_attrs.{c}" for c in tracked]))
    same = F.max(~new & F.col("_hash").eqNullSafe(F.col("_attrs_hash"))).over(member)
    both = both.withColumn("_changed", F.col("_attrs").isNotNull() & ~same)
    changed = F.col("_changed")
    merged = both.filter(~new | changed).withColumns({
        "effective_from": F.when(new, now).otherwise(F.col("effective_from")),
        "effective_to": F.when(changed & ~new, now).otherwise(F.col("effective_to")),
        "is_current": new | ~changed,
        "_hash": F.when(new, F.col("_attrs_hash")).otherwise(F.col("_hash")),
        "surrogate_key": F.when(new, hash_key(F.col(key), now)).otherwise(F.col("surrogate_key"))})
    return dim.filter(~can_expire).unionByName(merged.select(*dim.columns))
