"""Near-duplicate documents: a Jaccard join of word shingles through a MinHash LSH forest.

Texts with the same words are one node. A node's MinHash signature is cut into TREES paths; sorted, the paths
of a tree form a prefix trie. First every node is compared with its neighbour in each trie, with which it shares the
longest prefix, and with the head of its bucket. Then matched prefixes are shortened to the depth at which the target
recall holds. There, texts whose shingles are too much their own to be similar to any other are set aside, the rest are compared
with the most central text of their bucket, and at last all pairs that are not yet in one group. Every comparison is exact, over
the full shingle sets. Large groups of near copies are so found with a few comparisons per text. At last the links of each text
are counted: similar texts are always in one group, so all pairs of a group are compared, block by block, and only sums leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm import shingles
from wardflow.llm.components import components
from wardflow.llm.tables import read, written

MIN_SIMILARITY = 0.8
TARGET_RECALL = 0.999
TREES = 16
STEPS = 8
STEP_BYTES = 2
BLOCK_TEXTS = 256
SHINGLES_AT_ONCE = 1 << 13
_PLACES = np.random.default_rng(21).integers(1, 1 << 63, TREES * STEPS, dtype=np.uint64) | np.uint64(1)
SKETCHES = "doc_id bigint, text_hash bigint, node bigint, paths binary"


def prefix_depth(similarity: float = MIN_SIMILARITY, recall: float = TARGET_RECALL, trees: int = TREES, steps: int = STEPS) -> int:
    """The longest prefix at which texts of the given similarity share a bucket of some tree with the given probability."""
    return max((k for k in range(1, steps + 1) if 1 - (1 - similarity**k) ** trees >= recall), default=1)


def _word_key(words: shingles.Words) -> np.ndarray:
    """A hash of each text's word sequence; 0 for a text without words."""
    place = np.arange(len(words.hashes)) - np.repeat(words.offsets[:-1], np.diff(words.offsets))
    total = np.zeros(len(words.hashes) + 1, np.uint64)
    np.cumsum(shingles.mix(words.hashes + place.astype(np.uint64) * _PLACES[0]), out=total[1:])
    return shingles.mix(total[words.offsets[1:]] - total[words.offsets[:-1]])


def _signatures(runs: shingles.Words) -> list[bytes | None]:
    """Each text's paths, one after another; None without shingles."""
    full = np.flatnonzero(np.diff(runs.offsets))
    least = np.zeros((len(full), len(_PLACES)), ">u2")
    for k, place in enumerate(_PLACES if len(full) else ()):
        least[:, k] = shingles.mix(np.minimum.reduceat(runs.hashes * place, runs.offsets[full])) & np.uint64(0xFFFF)
    out: list[bytes | None] = [None] * (len(runs.offsets) - 1)
    for row, paths in zip(full, least, strict=True):
        out[row] = paths.tobytes()
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in shingles.text_pieces(batch["text"]):
            words = shingles.hash_words(data, offsets)
            part = batch.slice(first, last - first)
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["text_hash"], pa.array(_word_key(words).view(np.int64)), pa.array(_signatures(shingles.shingle(words)), pa.binary())],
                                             names=["doc_id", "text_hash", "node", "paths"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in shingles.text_pieces(batch["text"]):
            words = shingles.hash_words(data, offsets)
            own = shingles.distinct(shingles.shingle(words))
            yield pa.RecordBatch.from_arrays([pa.array(_word_key(words).view(np.int64)), pa.ListArray.from_arrays(pa.array(own.offsets, pa.int32()), pa.array(own.hashes.view(np.int64)))],
                                             names=["node", "shingles"])


def _pairs(a: Column | str, b: Column | str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _sets_of(docs: DataFrame, nodes: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingle sets of the wanted nodes: node, shingles."""
    sources = written(nodes.join(wanted, "node").select(F.col("doc_id").alias("source_id")), "near-sources")
    texts = docs.join(sources, docs["doc_id"] == F.col("source_id"), "left_semi").select("text")
    return written(texts.mapInArrow(_shingle_sets, "node bigint, shingles array<bigint>").join(wanted, "node", "left_semi"), "near-sets")


def _similar(sets: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """The pairs of nodes whose shingle sets have at least the given Jaccard similarity."""
    left, right = (sets.select(F.col("node").alias(n), F.col("shingles").alias(f"of_{n}")) for n in "ab")
    common = F.size(F.array_intersect("of_a", "of_b"))
    both = pairs.join(right, "b").join(left, "a")
    return both.select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("total")).where(F.col("common") >= least * (F.col("total") - F.col("common"))).select("a", "b").distinct()


def _mixed(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """The buckets that hold several groups: bucket, node, component and the other columns of `shared`."""
    bucket = Window.partitionBy("bucket")
    placed = shared.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    return written(placed.withColumn("mixed", F.min("component").over(bucket) != F.max("component").over(bucket)).where("mixed").drop("mixed"), "near-mixed")


def _linkable(mixed: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Drop nodes that can't be similar to any other in their bucket, and add size and found: how many shingles a node has, and how many of them some other node has.

    Two sets of x and y shingles need least / (1 + least) * (x + y) in common, and no fewer than least * x. Texts with many edits of their own don't have as many that occur elsewhere.
    """
    runs = sets.join(mixed.select("node").distinct(), "node", "left_semi").select("node", F.explode("shingles").alias("shingle"))
    known = runs.groupBy("shingle").agg(F.count("*").alias("n"), F.min("node").alias("only"))
    alone = known.where("n = 1").groupBy(F.col("only").alias("node")).agg(F.count("*").alias("own"))
    sizes = sets.select("node", F.size("shingles").alias("size")).join(alone, "node", "left").select("node", "size", (F.col("size") - F.coalesce("own", F.lit(0))).alias("found"))
    placed = mixed.join(sizes.dropDuplicates(["node"]), "node").withColumn("smallest", F.min("size").over(Window.partitionBy("bucket")))
    needed = F.greatest(least * F.col("size"), least / (1 + least) * (F.col("size") + F.col("smallest")))
    return written(placed.where(F.col("found") >= needed - 1e-6).select("bucket", "node", "size", "found"), "near-linkable")


def _across(mixed: DataFrame, least: float) -> DataFrame:
    """The pairs of nodes in one bucket but different groups that have enough shingles in common with any others."""
    mixed = mixed.withColumn("places", F.collect_set("bucket").over(Window.partitionBy("node")))
    present = mixed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    # the smaller group is expanded first
    apart = present.alias("l").join(present.alias("r"), "bucket").where("struct(l.n, l.component) < struct(r.n, r.component)").select("bucket", F.col("l.component").alias("component"), F.col("r.component").alias("c2"))
    left = mixed.select("bucket", "component", F.col("node").alias("x"), F.col("size").alias("size_x"), F.col("found").alias("found_x"), F.col("places").alias("places_x"))
    right = mixed.select(F.col("bucket").alias("in"), F.col("component").alias("of"), F.col("node").alias("y"), F.col("size").alias("size_y"), F.col("found").alias("found_y"), F.col("places").alias("places_y"))
    enough = F.least("found_x", "found_y") >= least / (1 + least) * (F.col("size_x") + F.col("size_y")) - 1e-6
    once = F.array_min(F.array_intersect("places_x", "places_y")) == F.col("bucket")
    across = apart.join(left, ["bucket", "component"]).join(right, (F.col("bucket") == F.col("in")) & (F.col("c2") == F.col("of")) & enough & once)
    return across.select(*_pairs("x", "y")).distinct()


def _marks(shingles: np.ndarray, owner: np.ndarray, n: int, known: np.ndarray) -> np.ndarray:
    """A row per text and a column per known shingle: 1 where the text has it."""
    place = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
    hit = known[place] == shingles
    marks = np.zeros((n, len(known)), np.float32)
    marks[owner[hit], place[hit]] = 1
    return marks


def _count_similar(blocks: pa.Table, least: float) -> pa.Table:
    """For each text of one or two blocks, how many texts of the other block (or of its own, if there is one) are similar."""
    nodes, flat, owners, sizes = [], [], [], []
    for texts in blocks["texts"]:
        node, sets = texts.values.flatten()
        size = sets.value_lengths().to_numpy()
        for known, values in ((nodes, node.to_numpy()), (flat, sets.flatten().to_numpy()), (owners, np.repeat(np.arange(len(size)), size)), (sizes, size)):
            known.append(values)
    common = np.zeros((len(sizes[0]), len(sizes[-1])))
    both = np.intersect1d(flat[0], flat[-1])
    for at in range(0, len(both), SHINGLES_AT_ONCE):
        marks = [_marks(f, o, len(n), both[at : at + SHINGLES_AT_ONCE]) for f, o, n in zip(flat, owners, sizes, strict=True)]
        common += marks[0] @ marks[-1].T
    similar = common >= least * (sizes[0][:, None] + sizes[-1][None, :] - common)
    counts = [similar.sum(axis=1), similar.sum(axis=0)] if len(nodes) > 1 else [similar.sum(axis=1) - 1]
    return pa.table({"component": blocks["component"], "block": blocks["block"], "nodes": pa.array(nodes, pa.list_(pa.int64())), "counts": pa.array(counts, pa.list_(pa.int64()))})


def _link_counts(groups: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """How many texts each node of a group of three or more is similar to: node, n_links. `groups` has node, component and n, the group's size."""
    def add(parts: pa.Table) -> pa.Table:
        return pa.table({"node": parts["nodes"][0].values, "n_links": np.sum([c.values.to_numpy() for c in parts["counts"]], axis=0)})

    placed = groups.where("n > 2").withColumn("blocks", F.ceil(F.col("n") / BLOCK_TEXTS).cast("int")).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    texts = placed.join(sets, "node").dropDuplicates(["node"])
    blocks = written(texts.groupBy("component", "block", "blocks").agg(F.collect_list(F.struct("node", "shingles")).alias("texts")), "near-blocks")
    pairs = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other"))
    counted = pairs.select("component", "block", "first", "second", "texts").groupBy("component", "first", "second").applyInArrow(
        lambda table: _count_similar(table, least), "component bigint, block int, nodes array<bigint>, counts array<bigint>")
    return counted.groupBy("component", "block").applyInArrow(add, "node bigint, n_links bigint")


def near_duplicate_groups(docs: DataFrame, least: float = MIN_SIMILARITY, recall: float = TARGET_RECALL, count_links: bool = True) -> DataFrame:
    """One row per document: doc_id, text_hash, group_id (least doc_id of its near-duplicate group), copy_id (least doc_id with the same words) and n_links.

    A group holds all documents that chains of links connect; n_links counts the different texts that are similar to the document's own. Texts under five words only match texts with the same words, and a null text or one without words matches nothing.
    Rows without doc_id are left out. Repeated rows are copies. Without count_links, n_links only tells whether there are any.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    sketches = written(texts.withColumn("text_hash", F.xxhash64("text")).mapInArrow(_sketch, SKETCHES), "near-sketches")
    worded = sketches.where("node != 0")
    nodes = written(worded.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min_by("paths", "doc_id").alias("paths")), "near-nodes")

    width = STEPS * STEP_BYTES
    paths = nodes.where("paths IS NOT NULL").select("node", "paths", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    paths = paths.select("node", "tree", F.substring("paths", F.col("tree") * width + 1, F.lit(width)).alias("path"))
    paths = paths.withColumn("bucket", F.xxhash64("tree", F.substring("path", 1, prefix_depth(least, recall) * STEP_BYTES)))
    bucket = Window.partitionBy("bucket")
    ranked = paths.select("node", "bucket", F.lag("node").over(bucket.orderBy("path", "node")).alias("before"), F.min("node").over(bucket).alias("head"))
    shared = written(ranked.withColumn("several", F.max(F.col("before").isNotNull()).over(bucket)).where("several"), "near-buckets")
    sets = _sets_of(texts, nodes, shared.select("node").distinct())
    near = written(shared.select("node", F.explode(F.array("before", "head")).alias("other")).where("node != other").select(*_pairs("node", "other")).distinct(), "near-pairs")
    links = written(_similar(sets, near, least), "near-links")
    groups = components(links)

    linkable = shared.select("bucket", "node")
    central = F.max_by("node", F.struct(F.col("found") / F.col("size"), "node")).over(bucket)
    compared = near
    for across in (lambda mixed: mixed.withColumn("central", central).where("node != central").select(*_pairs("node", "central")).distinct(), lambda mixed: _across(mixed, least)):
        # what only unlinkable texts share doesn't count any more in the second step
        linkable = _linkable(_mixed(linkable.select("bucket", "node"), groups), sets, least)
        pairs = written(across(_mixed(linkable, groups)).join(compared, ["a", "b"], "left_anti"), "near-pairs")
        links = written(links.unionByName(_similar(sets, pairs, least)), "near-links")
        groups, compared = components(links), compared.unionByName(pairs)

    heads = nodes.join(groups, "node").groupBy("component").agg(F.min("doc_id").alias("head_id"), F.count("*").alias("n"))
    groups = written(groups.join(heads, "component"), "near-groups")
    links_of = groups.join(_link_counts(groups, sets, least), "node", "left") if count_links else groups.withColumn("n_links", F.lit(1).cast("bigint"))
    linked = links_of.select("node", "head_id", F.coalesce("n_links", F.col("n") - 1).alias("n_links"))
    members = sketches.join(nodes.select("node", F.col("doc_id").alias("copy_id")), "node", "left").join(linked, "node", "left")
    return members.select("doc_id", "text_hash", F.coalesce("head_id", "copy_id", "doc_id").alias("group_id"), F.coalesce("copy_id", "doc_id").alias("copy_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with all their columns, but of each near-duplicate group only the one with the least doc_id. Rows without doc_id stay."""
    groups = near_duplicate_groups(docs, count_links=False).groupBy("doc_id", "text_hash").agg(F.min("group_id").alias("group_id"), F.count("*").alias("times"))
    groups = written(groups.where("doc_id != group_id OR times > 1"), "near-dropped")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["doc_id"].cast("bigint").alias("doc_id"), F.xxhash64(docs["text"]).alias("text_hash"))
    # one of equal rows stays; texts are moved once, for both the join and this
    copy = F.row_number().over(Window.partitionBy("doc_id", "text_hash").orderBy("group_id"))
    return rows.join(groups, ["doc_id", "text_hash"], "left").withColumn("copy", copy).where("group_id IS NULL OR (doc_id = group_id AND copy = 1)").select("row.*")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group the near duplicates among all documents."""
    return near_duplicate_groups(read(spark, folder, "documents")).drop("text_hash")
