"""The corpus pipeline over a small folder, on rows made up for this test."""

import random

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int"


def test_each_stage_acts_on_what_the_one_before_kept(spark, workdir):
    r = random.Random(11)
    words = ["".join(r.choice("abdeiklmnorstu") for _ in range(r.randint(3, 8))) for _ in range(3000)]
    prose = lambda n: " ".join(r.choice(words) for _ in range(n))
    item = prose(30)
    texts = [prose(120) for _ in range(60)]
    texts += [texts[0], texts[1].replace(" ", "  ", 1), f"{prose(50)} {item} {prose(50)}", "again and again " * 60, None, ""]
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame([*rows, rows[5]], SCHEMA).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{workdir}/benchmark.parquet")
    docs = spark.read.parquet(f"{workdir}/documents.parquet")
    kept = [{r.doc_id for r in docs.collect()}]
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, workdir)
        path = f"{workdir}/stage-{len(kept)}"
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
        kept.append({r.doc_id for r in docs.collect()})
    good, single, clean, mixed, written = kept[1:]
    assert good <= kept[0] and not good & {63, 64, 65} and {0, 1, 60, 61, 62} <= good
    assert good - single == {60, 61} and single - clean == {62} and mixed <= clean and written == mixed
    assert docs.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    ends = sorted((r.start, r.start + r.n_tokens) for r in docs.collect())
    assert ends[0][0] == 0 and all(a[1] == b[0] for a, b in zip(ends, ends[1:]))
