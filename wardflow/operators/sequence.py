"""Sequence operators that stay distributed: consecutive row numbers under a
total order, and look-back to the previous matching row of a group.

Neither uses a window without partitioning (which would pull every row into
one task) nor a window over a whole group (which would put a hot group in
one task).
"""

from __future__ import annotations

from collections.abc import Sequence

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

# The numbering function runs in Python workers; ship this module's code
# with it so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows per bucket of the two-level look-back.
LOOKBACK_BUCKET = 1 << 16


def number_rows(df: DataFrame, order: Sequence[Column], id_col: str = "id",
                partitions: int | None = None) -> DataFrame:
    """Add ``id`` = 0, 1, 2, ... following ``order`` (ascending, nulls first).

    Rows are range-partitioned and sorted within partitions, then
    checkpointed to the cluster's checkpoint folder so that the two passes
    below see the same partitions in the same order.  The first pass counts
    rows per partition (one row per partition, a table bounded by the
    partition count); the second numbers each partition's rows in order,
    starting after the rows of all earlier partitions, without another
    shuffle.
    """
    spark = df.sparkSession
    from wardflow.session import checkpoint_root
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(f"_k{i}").asc_nulls_first() for i in range(len(order))]
    keyed = df.select("*", *[o.alias(f"_k{i}") for i, o in enumerate(order)])
    ranged = (keyed.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_part", F.spark_partition_id())
              .drop(*[f"_k{i}" for i in range(len(order))])
              .checkpoint(eager=True))
    sizes = {r[0]: r[1] for r in ranged.groupBy("_part").count().collect()}
    offsets, total = {}, 0
    for part in sorted(sizes):
        offsets[part] = total
        total += sizes[part]
    out_schema = StructType(ranged.schema.fields + [StructField(id_col, LongType(), False)])

    def number(batches):
        seen = 0
        for pdf in batches:
            if len(pdf):
                start = offsets[int(pdf["_part"].iloc[0])] + seen
                pdf[id_col] = np.arange(start, start + len(pdf), dtype="int64")
                seen += len(pdf)
            else:
                pdf[id_col] = np.array([], dtype="int64")
            yield pdf

    return ranged.mapInPandas(number, out_schema).drop("_part")


def previous_matching(df: DataFrame, group: Sequence[str], order_col: str, eligible: Column,
                      value: Column, out: str, bucket_rows: int = LOOKBACK_BUCKET) -> DataFrame:
    """Add ``out`` = ``value`` of the nearest earlier eligible row of the same group.

    ``order_col`` is a dense integer order (such as a row number).  The order
    is cut into buckets of ``bucket_rows`` values: the look-back runs within
    each (group, bucket), and a small table holding each bucket's last
    eligible value carries it across bucket boundaries, so no task holds more
    than one bucket of a group.  Groups compare nulls as equal.
    """
    tagged = (df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_rows)).cast("long"))
              .withColumn("_elig", F.when(eligible, value)))
    within = (Window.partitionBy(*group, "_bucket").orderBy(order_col)
              .rowsBetween(Window.unboundedPreceding, -1))
    tagged = tagged.withColumn("_local_prev", F.last("_elig", ignorenulls=True).over(within))

    # One row per (group, bucket): bounded by groups x rows / bucket_rows.
    bucket_last = (tagged.groupBy(*group, "_bucket")
                   .agg(F.max_by("_elig", F.when(F.col("_elig").isNotNull(), F.col(order_col)))
                        .alias("_bucket_last")))
    earlier = (Window.partitionBy(*group).orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = bucket_last.select(*group, "_bucket",
                               F.last("_bucket_last", ignorenulls=True).over(earlier).alias("_carry_in"))
    cond = F.col("t._bucket") == F.col("c._bucket")
    for g in group:
        cond = cond & F.col(f"t.{g}").eqNullSafe(F.col(f"c.{g}"))
    joined = tagged.alias("t").join(carry.alias("c"), cond, "left")
    return (joined.select("t.*", F.coalesce(F.col("t._local_prev"), F.col("c._carry_in")).alias(out))
            .drop("_bucket", "_elig", "_local_prev"))
