"""Quality rules whose limits follow each group's own documents.

Every document gets a few cheap measures. Per language and source, quantile sketches describe how a measure is
spread, and a document far outside its group's usual range is rejected. A sketch holds the number of documents in
each of a bounded number of logarithmic buckets, so it has no random part, and sketches merge by adding: a group with
few documents takes the limits of its language, and a small language those of the whole corpus.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.tables import WHITE_SPACE, read, without, words_of, written

SYMBOLS = "#*$%&|<>"
RUN_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


class Rule(NamedTuple):
    """A measure, the least spread assumed for it, and whether low values are suspect as well."""

    measure: str
    least_spread: float
    both_sides: bool = False


RULES = (
    Rule("symbol_share", 0.02),
    Rule("upper_share", 0.05),
    Rule("dup_line_share", 0.1),
    Rule("repeat_share", 0.05),
    Rule("mean_word_chars", 1.0, both_sides=True),
)
# Neighbouring buckets differ by this factor; quantiles are right within half of it.
BUCKET_RATIO = 1.02
LEAST_VALUE = 1e-6
SPREADS = 4.0
MIN_GROUP = 200


def _repeated_words(words: Column, runs: Column) -> Column:
    """Words covered by runs that occur more than once, given each run's hash in text order.

    Sorting (hash, position) puts equal runs side by side; the gaps between the repeated positions, at most a run long, then add up to the words covered.
    """
    ranked = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(pairs: Column) -> Column:
        before = F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), pairs)
        near = F.arrays_zip(pairs.alias("at"), before.alias("before"), F.slice(pairs, 2, F.size(pairs)).alias("after"))
        hit = F.filter(near, lambda x: x["at"].isNotNull() & (F.coalesce(x["at"]["h"] == x["before"]["h"], F.lit(False)) | F.coalesce(x["at"]["h"] == x["after"]["h"], F.lit(False))))
        return F.sort_array(F.transform(hit, lambda x: x["at"]["i"]))

    def covered(at: Column) -> Column:
        gaps = F.zip_with(at, F.slice(at, 2, F.size(at)), lambda a, b: F.least(F.lit(RUN_WORDS), b - a))
        return F.aggregate(gaps, F.lit(0).cast("bigint"), lambda total, gap: total + gap)

    # one-element arrays bind each intermediate array once
    total = F.transform(F.transform(F.array(ranked), repeated), covered)[0]
    return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0).cast("bigint")).otherwise(total)


def measure(docs: DataFrame, keep: list[Column]) -> DataFrame:
    """The columns `keep`, the counts of every whole text, and the shares that the rules look at. A null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    run = lambda i: F.xxhash64(*[F.get(F.col("m.words"), i + k) for k in range(RUN_WORDS)])
    names = [f"k{i}" for i in range(len(keep))]
    split = docs.select(F.struct(*[c.alias(n) for c, n in zip(keep, names, strict=True)]).alias("keep"), F.struct(
        words_of(F.col("text")).alias("words"), lines.alias("lines"),
        F.length(without(text, WHITE_SPACE)).cast("bigint").alias("word_chars"),
        (F.length(text) - F.length(without(text, SYMBOLS))).cast("bigint").alias("n_symbols"),
        (F.length(text) - F.length(without(text, ascii_uppercase))).alias("n_upper"),
    ).alias("m"))
    n_words = F.size("m.words")
    hashed = split.withColumn("runs", F.when(n_words >= RUN_WORDS, F.transform(F.sequence(F.lit(0), n_words - RUN_WORDS), run)).otherwise(F.array().cast("array<bigint>")))
    counted = hashed.select(
        "keep", n_words.cast("bigint").alias("n_words"), "m.word_chars", "m.n_symbols", "m.n_upper", F.size("m.lines").alias("n_lines"),
        (F.size("m.lines") - F.size(F.array_distinct("m.lines"))).cast("bigint").alias("n_dup_lines"),
        _repeated_words(F.col("m.words"), F.col("runs")).alias("n_repeat_words"))
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return counted.select(
        *[F.col("keep")[n].alias(f"keep_{n}") for n in names], "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share("n_symbols", "word_chars").alias("symbol_share"), share("n_upper", "word_chars").alias("upper_share"),
        share("n_dup_lines", "n_lines").alias("dup_line_share"), share("n_repeat_words", "n_words").alias("repeat_share"),
        share("word_chars", "n_words").alias("mean_word_chars"))


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _bucket(value: Column) -> Column:
    """The number of a value's bucket, 0 for values next to nothing."""
    return F.when(value < LEAST_VALUE, F.lit(0)).otherwise(1 + F.floor(F.log(value / LEAST_VALUE) / F.log(F.lit(BUCKET_RATIO)))).cast("int")


def _bucket_value(bucket: Column) -> Column:
    return F.when(bucket == 0, F.lit(0.0)).otherwise(LEAST_VALUE * F.pow(F.lit(BUCKET_RATIO), bucket - 0.5))


def group_limits(measured: DataFrame, lang: str, source: str, min_group: int = MIN_GROUP) -> DataFrame:
    """Per language and source: the lowest and highest accepted value of each measure.

    A limit lies SPREADS interquartile ranges from the median. Documents that fail the base rules don't shape the limits; a group of only such has none. Columns: lang, source, limits (struct).
    """
    values = F.array(*[F.struct(F.lit(r.measure).alias("measure"), _bucket(F.col(r.measure)).alias("bucket")) for r in RULES])
    usable = measured.where(~base_failed()).select(F.col(lang).alias("lang"), F.col(source).alias("source"), F.explode(values).alias("v"))
    sketches = written(usable.groupBy("lang", "source", "v.measure", "v.bucket").agg(F.count("*").alias("n")), "quality-sketches")

    def fences(level: str, keys: list[str]) -> DataFrame:
        group = Window.partitionBy(*keys, "measure")  # as many rows as buckets
        ranked = sketches.groupBy(*keys, "measure", "bucket").agg(F.sum("n").alias("n")).withColumns(
            {"upto": F.sum("n").over(group.orderBy("bucket")), "total": F.sum("n").over(group)})
        quartiles = ranked.groupBy(*keys, "measure", "total").agg(*[_bucket_value(F.min(F.when(F.col("upto") >= p * F.col("total"), F.col("bucket")))).alias(q) for q, p in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75))])
        limit = []
        for r in RULES:
            own = lambda value: F.max(F.when(F.col("measure") == r.measure, value))
            room = SPREADS * F.greatest(F.col("q3") - F.col("q1"), F.lit(r.least_spread))
            limit += [own(F.col("q2") - room if r.both_sides else F.lit(float("-inf"))).alias(f"{r.measure}_low"), own(F.col("q2") + room).alias(f"{r.measure}_high")]
        merged = quartiles.groupBy(*keys).agg(F.max("total").alias("n"), F.struct(*limit).alias("limits"))
        return merged.select(*keys, F.when(F.col("n") >= (min_group if keys else 1), F.col("limits")).alias(level))

    by_lang = fences("of_lang", ["lang"]).withColumnRenamed("lang", "l")
    limits = fences("own", ["lang", "source"]).join(by_lang, F.col("lang").eqNullSafe(F.col("l"))).join(F.broadcast(fences("of_all", [])))  # of_all is one row
    return written(limits.select("lang", "source", F.coalesce("own", "of_lang", "of_all").alias("limits")), "quality-limits")


def judge(measured: DataFrame, limits: DataFrame, lang: str, source: str) -> DataFrame:
    """Add base_failed and kept: false for a document that fails the base rules or leaves its group's limits."""
    joined = measured.join(limits.select(F.col("lang").alias("limit_lang"), F.col("source").alias("limit_source"), "limits"),
                           F.col(lang).eqNullSafe(F.col("limit_lang")) & F.col(source).eqNullSafe(F.col("limit_source")), "left")
    inside = reduce(Column.__and__, [F.col(r.measure).between(F.col(f"limits.{r.measure}_low"), F.col(f"limits.{r.measure}_high")) for r in RULES])
    return joined.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True)))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, base_failed and kept, then the shares that decided.

    Nulls: a null text has no words and fails; a null language or source is a group of its own. Repeated rows are judged alike, each by itself.
    """
    measured = written(measure(docs, [F.col("doc_id"), F.col("lang"), F.col("source")]), "quality-measures")
    judged = judge(measured, group_limits(measured, "keep_k1", "keep_k2"), "keep_k1", "keep_k2")
    return judged.select(F.col("keep_k0").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", *[r.measure for r in RULES])


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with all their columns."""
    row = F.struct(*[docs[c] for c in docs.columns])
    # written with their measures, which so are taken once
    measured = written(measure(docs, [row, F.col("lang"), F.col("source")]), "quality-measured")
    return judge(measured, group_limits(measured, "keep_k1", "keep_k2"), "keep_k1", "keep_k2").where("kept").select("keep_k0.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document of the corpus."""
    return quality_verdicts(read(spark, folder, "documents"))
