"""Reply trees formatted as training conversations.

Messages that answer one another form trees. Iterated self-joins double how far each message sees towards its root,
so a path of n messages takes about log2(n) joins. The best-scored root-to-leaf paths of each tree become
conversations: one text with marked turns, and the spans a model is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.tables import written

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"
# A backslash put between "<" and "|" keeps texts free of control strings; one more is put where some already stand.
_HOLDS_CONTROL, _ESCAPED_CONTROL = r"<(\\*)\|", r"<\\(\\*)\|"


def escape(text: Column) -> Column:
    """Null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _HOLDS_CONTROL, r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED_CONTROL, "<$1|")


def _role_line(role: Column) -> Column:
    return escape(F.replace(F.replace(F.coalesce(role, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _role_of(line: Column) -> Column:
    unquoted = F.transform(F.split(unescape(line), r"\\\\"), lambda part: F.replace(part, F.lit("\\n"), F.lit("\n")))
    return F.array_join(unquoted, "\\")


def reply_chains(turns: DataFrame) -> DataFrame:
    """Conversations without branches as reply trees: every row answers the row before it.

    Rows are ordered by turn (null last), then role and text; repeated rows are turns of their own.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    at = F.row_number().over(order).cast("bigint")
    return turns.select(F.col("conv_id").alias("tree_id"), at.alias("message_id"), F.when(at > 1, at - 1).alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def best_paths(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The messages on each tree's best root-to-leaf paths. Columns: tree_id, leaf_id, rank, message_id, depth.

    Paths rank by mean score, then length, then leaf id. A message whose parent is missing is a root; one that answers itself through others is on no path.
    """
    ids = messages.select("tree_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    known = ids.select(F.col("tree_id").alias("t"), F.col("message_id").alias("m"))
    rooted = ids.join(known, F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("parent_id") == F.col("m")), "left")
    ups = [written(rooted.select("tree_id", "message_id", F.col("m").alias("up"), F.lit(1).alias("depth"), F.col("score").alias("total")), "reply-ups")]
    longest = ups[0].groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    while 1 << (len(ups) - 1) < longest and not ups[-1].where("up IS NOT NULL").isEmpty():
        far = ups[-1].select(F.col("tree_id").alias("t"), F.col("message_id").alias("m"), F.col("up").alias("up2"), F.col("depth").alias("d"), F.col("total").alias("s"))
        seen = ups[-1].join(far, F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("up") == F.col("m")), "left")
        ups.append(written(seen.select("tree_id", "message_id", F.col("up2").alias("up"), (F.col("depth") + F.coalesce("d", F.lit(0))).alias("depth"),
                                       (F.col("total") + F.coalesce("s", F.lit(0.0))).alias("total")), "reply-ups"))
    answered = ups[0].where("up IS NOT NULL").select(F.col("tree_id").alias("t"), F.col("up").alias("m")).distinct()
    leaves = ups[-1].where("up IS NULL").join(answered, F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("message_id") == F.col("m")), "left_anti")
    order = Window.partitionBy("tree_id").orderBy((F.col("total") / F.col("depth")).desc(), F.col("depth").desc(), "message_id")
    chosen = leaves.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_tree)
    paths = chosen.select("tree_id", F.col("message_id").alias("leaf_id"), "rank", "message_id")
    for up in ups[:-1] if len(ups) > 1 else ups:
        step = up.where("up IS NOT NULL").select(F.col("tree_id").alias("t"), F.col("message_id").alias("m"), "up")
        higher = paths.join(step, F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("message_id") == F.col("m"))).select("tree_id", "leaf_id", "rank", F.col("up").alias("message_id"))
        paths = written(paths.unionByName(higher), "reply-paths")
    depths = ups[-1].select(F.col("tree_id").alias("t"), F.col("message_id").alias("m"), "depth")
    return paths.join(depths, F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("message_id") == F.col("m"))).select("tree_id", "leaf_id", "rank", "message_id", "depth")


def format_conversations(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """One row per chosen path: tree_id, leaf_id, rank, n_turns, formatted, turn_starts and loss_spans.

    `messages` has tree_id, message_id (unique in its tree, not null), parent_id, role, text and score. Spans (turn, start, length) cover the learned role's texts; starts count code points
    of `formatted`. A path is one row, so its texts must fit a task together.
    """
    bodies = messages.select(F.col("tree_id").alias("t"), F.col("message_id").alias("m"), F.concat(F.lit(START), _role_line(F.col("role")), F.lit("\n")).alias("head"),
                             escape(F.col("text")).alias("body"), F.coalesce(F.col("role") == LEARNED_ROLE, F.lit(False)).alias("learned"))
    turns = best_paths(messages, per_tree).join(bodies, F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("message_id") == F.col("m")))
    size = F.length("head") + F.length("body") + len(END)
    earlier = Window.partitionBy("tree_id", "leaf_id", "rank").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    placed = turns.withColumn("start", F.coalesce(F.sum(size).over(earlier), F.lit(0)))
    turn = F.struct("depth", "start", F.concat("head", "body", F.lit(END)).alias("turn"), F.length("head").alias("skip"), F.length("body").alias("length"), "learned")
    paths = placed.groupBy("tree_id", "leaf_id", "rank").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    spans = F.transform(F.filter("turns", lambda x: x["learned"]), lambda x: F.struct((x["depth"] - 1).alias("turn"), (x["start"] + x["skip"]).alias("start"), x["length"].alias("length")))
    return paths.select("tree_id", "leaf_id", "rank", F.size("turns").cast("bigint").alias("n_turns"), F.array_join("turns.turn", "").alias("formatted"),
                        F.col("turns.start").alias("turn_starts"), spans.alias("loss_spans"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations: tree_id, leaf_id, turns (role, text) and loss_text, the texts under the loss spans in order."""
    raw = F.slice(F.split("formatted", r"<\|im_end\|>\n"), 1, F.size("turn_starts"))
    cut = formatted.withColumn("raw", raw)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        return F.struct(_role_of(F.substr(role, F.lit(len(START) + 1))).alias("role"), unescape(F.substr(piece, F.length(role) + 2)).alias("text"))

    def learned(span: Column) -> Column:
        return unescape(F.substr(F.get("raw", span["turn"]), (span["start"] - F.get("turn_starts", span["turn"]) + 1).cast("int"), span["length"]))

    return cut.select("tree_id", "leaf_id", F.transform("raw", turn).alias("turns"), F.array_join(F.transform("loss_spans", learned), "").alias("loss_text"), F.length("formatted").cast("bigint").alias("formatted_chars"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text), read them back, and digest what was read: conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars."""
    back = read_conversations(written(format_conversations(reply_chains(turns)), "conversations"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(F.col("tree_id").alias("conv_id"), F.size("turns").cast("bigint").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("loss_text").cast("bigint").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"), "formatted_chars")
