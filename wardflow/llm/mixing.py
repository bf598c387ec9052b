"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a row of slots of equally many words. Slot i belongs to the source in whose part of the unit
interval the golden-ratio point frac(i / phi) falls, the parts being as wide as the sources' shares, so that every stretch of
the mix holds the sources in nearly their target proportions. Each source's documents are shuffled by a
hash and laid end to end; its r-th slot takes the r-th block of that stream, which starts over when it ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.tables import read, written

BLOCK_WORDS = 1024
MAX_PASSES = 3
CHUNK_SLOTS = 4096
SHUFFLE_PARTS = 1024
PHI_STEP = 0.6180339887498949
CYCLE = (5.0, 2.0, 1.0)


def sized(docs: DataFrame) -> DataFrame:
    """Each document's source and number of words; a null text has none."""
    return docs.select("doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+")).cast("bigint").alias("size"))


def cyclic_weights(sizes: DataFrame) -> DataFrame:
    """Weights 5, 2, 1, 5, ... for the sources in code-point order, null last. One row per source passes through one task."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.groupBy("source").agg(F.lit(1)).select("source", F.get(F.array(*map(F.lit, CYCLE)), rank % len(CYCLE)).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Share all words among the sources by weight; none gets over max_passes times its size, the excess going to the others by weight.

    With the sources in order of (limit / weight), the level that the unlimited ones share is the highest that any leading run of limited sources leaves.
    Columns: source_no, source, source_size, target. One row per source passes through one task.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    w = weights.select(F.col("source").alias("weighted"), "weight")
    known = totals.join(w, F.col("source").eqNullSafe(F.col("weighted")), "left").select("source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    limit = F.col("source_size") * max_passes
    order = Window.orderBy(F.try_divide(limit, F.col("weight")).asc_nulls_last(), F.col("source").asc_nulls_last())
    before, every = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    share = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = known.select("*", (F.row_number().over(order) - 1).alias("source_no"), F.try_divide(left, share).alias("level"))
    return levels.select("source_no", "source", "source_size", F.least(F.col("source_size") * float(max_passes), F.col("weight") * F.coalesce(F.max("level").over(
        Window.partitionBy(F.lit(0))), F.lit(0.0))).alias("target"))


def _running(df: DataFrame, keys: list[str], part: Column, order: list[Column], value: Column, name: str) -> DataFrame:
    """Add the sum of `value` over earlier rows of the same keys, in order of `part` and then `order`.

    Only the parts' totals meet per key, so no task has to hold all rows of a large key. Keys must not be null.
    """
    rows = df.withColumn("part", part).withColumn("_value", value)
    totals = rows.groupBy(*keys, "part").agg(F.sum("_value").alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*keys, "part", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*keys, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(starts, [*keys, "part"]).withColumn(name, F.col("_start") + F.coalesce(F.sum("_value").over(within), F.lit(0))).drop("part", "_value", "_total", "_start")


def schedule(spark: SparkSession, targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Columns: slot, source_no, block: the r-th slot of a source takes block r of its stream, until the source's target is met.

    The few slots by which a source falls short of its target at the end of the schedule follow behind it.
    """
    shares = targets.where("target >= 0.5").select("source_no", F.ceil(F.round("target") / block_words).alias("slots"))
    before = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    shares = written(shares.withColumn("low", F.coalesce(F.sum("slots").over(before), F.lit(0))), "mix-shares")
    n = shares.agg(F.sum("slots")).first()[0] or 0
    point = F.floor((F.col("slot") * PHI_STEP) % 1.0 * n).cast("bigint")
    # cut the parts at multiples of a cell so that a point meets its part by equality
    cell = max(1, n // 65536)
    parts = shares.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") / cell), F.floor((F.col("low") + F.col("slots") - 1) / cell))))
    points = spark.range(n).select(F.col("id").alias("slot")).withColumn("point", point).withColumn("cell", F.floor(F.col("point") / cell))
    drawn = points.join(parts, "cell").where("point >= low AND point < low + slots").select("slot", "source_no", "slots")
    ranked = _running(drawn, ["source_no"], F.floor(F.col("slot") / CHUNK_SLOTS), [F.col("slot")], F.lit(1), "block")
    ranked = written(ranked, "mix-slots")
    got = ranked.groupBy("source_no").agg(F.count("*").alias("got"))
    short = shares.join(got, "source_no", "left").withColumn("got", F.coalesce("got", F.lit(0))).where("got < slots")
    rest = short.select("source_no", F.explode(F.sequence("got", F.col("slots") - 1)).alias("block"))
    rest = rest.select((F.row_number().over(Window.orderBy("block", "source_no")) - 1 + n).cast("bigint").alias("slot"), "source_no", "block")
    return ranked.where("block < slots").select("slot", "source_no", "block").unionByName(rest)


def stream_pieces(sizes: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Cut every document where the blocks of its source's stream begin, once per pass that the target reaches.

    Columns: row (the document's doc_id, source, size and place), source_no, source_size, target, block, from_word, words. A document that the mix leaves out has one piece of 0 words and no block.
    """
    t = targets.withColumnRenamed("source", "_source")
    mixed = F.xxhash64("doc_id", F.lit("mix"))
    rows = sizes.join(t, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumn("shuffled", mixed)
    laid = _running(rows, ["source_no"], F.shiftrightunsigned("shuffled", 54), [F.col("shuffled"), F.col("doc_id"), F.col("size")], F.col("size"), "start")
    end = F.round("target").cast("bigint")
    last_pass = F.floor(F.try_divide(end - F.col("start") - 1, F.col("source_size")))
    taken = (F.col("size") > 0) & (F.col("start") < end)
    passes = laid.withColumn("pass", F.explode_outer(F.when(taken, F.sequence(F.lit(0).cast("bigint"), last_pass))))
    low = F.col("start") + F.col("pass") * F.col("source_size")
    spans = passes.withColumn("low", low).withColumn("high", F.least(low + F.col("size"), end))
    blocks = spans.withColumn("block", F.explode_outer(F.when(F.col("pass").isNotNull(), F.sequence(F.floor(F.col("low") / block_words), F.floor((F.col("high") - 1) / block_words)))))
    begin = F.greatest("low", F.col("block") * block_words)
    return blocks.select("doc_id", "source", "size", "start", "source_no", "source_size", "target", "block", (begin - F.col("low")).alias("from_word"),
                         F.coalesce(F.least("high", (F.col("block") + 1) * block_words) - begin, F.lit(0)).alias("words"))


def mix(docs: DataFrame, weights: DataFrame | None = None, block_words: int = BLOCK_WORDS, max_passes: int = MAX_PASSES) -> DataFrame:
    """The mix as pieces of documents: the columns of stream_pieces and the slot that takes the piece.

    `weights` has a weight per source (default: 5, 2, 1, repeating). Sorted by slot, start and from_word, the pieces with a slot are the mix.
    Nulls: a null source is a source; a null text has no words. Repeated rows are documents of their own.
    """
    sizes = written(sized(docs), "mix-sizes")
    targets = written(source_targets(sizes, weights if weights is not None else cyclic_weights(sizes), max_passes), "mix-targets")
    slots = schedule(docs.sparkSession, targets, block_words)
    return stream_pieces(sizes, targets, block_words).join(slots, ["source_no", "block"], "left")


def words_taken(mixed: DataFrame) -> DataFrame:
    """How many words the mix takes of every document, repeats counted. Rows that are equal in every column, texts without words above all, are told apart by count."""
    keys = ["doc_id", "source", "size", "start", "source_size", "target"]
    words = F.when(F.col("slot").isNotNull(), F.col("words")).otherwise(F.lit(0))
    summed = mixed.groupBy(*keys).agg(F.sum(words).alias("taken"), F.count_if(F.col("block").isNull()).alias("copies"))
    return summed.withColumn("_", F.explode(F.sequence(F.lit(1).cast("bigint"), F.greatest("copies", F.lit(1))))).select("doc_id", "size", "source_size", "target", "taken", "source")


def repeat_documents(docs: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """The documents in the mix, whole and with all their columns, each as many times as the mix takes its words, rounded.

    A document without words isn't in the mix. Rows equal in doc_id are taken alike.
    """
    taken = words_taken(mix(docs, weights)).where("taken > 0").groupBy(F.col("doc_id").alias("id")).agg(F.round(F.avg(F.col("taken") / F.col("size"))).cast("int").alias("times")).where("times > 0")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return rows.join(taken, F.col("row.doc_id").eqNullSafe(F.col("id"))).withColumn("_", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents by the cyclic weights and report what is taken of each."""
    return words_taken(mix(read(spark, folder, "documents")))
