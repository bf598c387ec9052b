"""Token counts and token alignment against the tokenizer libraries themselves, on texts made up for these tests."""

import os
import tempfile
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wardflow.llm.token_alignment import align_tokens
from wardflow.llm.token_counts import count_tokens
from wardflow.llm.units import units

SCHEMA = "doc_id bigint, text string, digest string, content int, n_tokens string, block int"
TEXTS = [None, "", " ", "   ", "a", " a", "a ", "a  b", "a \n b", "tab\tand\r\nline   wide", "<|endoftext|> in <s> text<|startoftext|>", "low ▁ bar", "ΟΔΟΣ Οδός", "x" * 3000,
         "été été\x85 done", "漢字 かな 😀😀", "It's we'll 'S 12345 67", "many  words here\n" * 200, "same text", "same text", "same  text", "\x1c sep\x1f arated", "nul\x00 byte"]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 1, "y", 2) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[7], (None, "no id here", "x", 1, "y", 2)], SCHEMA)


def test_units_join_to_the_text():
    for text in filter(None, TEXTS):
        assert "".join(units(text)) == text
    assert units("one two  three\n four ") == ["one", " two", "  three\n four "]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_librarys(spark, docs, name):
    if name.endswith(".json"):
        tokenizer = Tokenizer.from_file(path(name))
        plain = lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)
    else:
        pieces = SentencePieceProcessor(model_file=path(name))
        plain = lambda text: len(pieces.encode(text or ""))
    got = Counter(map(tuple, count_tokens(docs, path(name), f"{tempfile.mkdtemp()}/cache", limit=5).collect()))
    assert got == Counter((r.doc_id, len((r.text or "").encode()), plain(r.text), plain(r.text) > 5) for r in docs.collect())


def test_only_new_contents_are_encoded(spark, docs):
    cache = f"{tempfile.mkdtemp()}/cache"
    first = sorted(count_tokens(docs, path("word_bpe_49k.json"), cache).where("doc_id IS NOT NULL").collect())
    stored = spark.read.parquet(cache)
    n = stored.count()
    assert n == stored.select("digest").distinct().count() < len(TEXTS)
    assert sorted(count_tokens(docs, path("word_bpe_49k.json"), cache).where("doc_id IS NOT NULL").collect()) == first
    assert spark.read.parquet(cache).count() == n
    more = docs.unionByName(spark.createDataFrame([(99, "one more text", "", 0, "", 0)], SCHEMA))
    assert count_tokens(more, path("word_bpe_49k.json"), cache).count() == docs.count() + 1
    assert spark.read.parquet(cache).count() == n + 1
    count_tokens(docs, path("byte_bpe_50k.json"), cache)
    assert spark.read.parquet(cache).select("tokenizer").distinct().count() == 2


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    """Whole texts through both libraries, one by one."""
    a_side, b_side = Tokenizer.from_file(path("byte_bpe_50k.json")), SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    a_side.encode_special_tokens = True
    aligned, links = [], Counter()
    for text in texts:
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        pieces = [bytes([int(p[3:5], 16)]) if p.startswith("<0x") else p.replace("▁", " ").encode() for p in map(b_side.id_to_piece, b)]
        if text and b"".join(pieces) != (" " + text).encode():
            a, b, pieces = [], [], []
        ends, at = ({}, {}), 0
        for i in a:
            at += len(a_side.id_to_token(i))
            ends[0][at] = i
        at = 0
        for i, piece in zip(b, pieces, strict=True):
            at += len(piece)
            ends[1][at] = i
        shared, groups, low = sorted(ends[0].keys() & ends[1].keys()), [], 0
        for high in shared:
            groups.append("|".join(",".join(str(i) for end, i in side.items() if low < end <= high) for side in ends))
            low = high
        own = [(ends[0][e], ends[1][e]) for e in shared]
        links.update(own)
        aligned.append((len(a), len(b), own, ";".join(groups)))
    highest = defaultdict(int)
    for (_, b), n in links.items():
        highest[b] = max(highest[b], n)
    return [(n_a, n_b, len(own), sum(links[x] == highest[x[1]] for x in own), sum(links[x] for x in own), groups) for n_a, n_b, own, groups in aligned]


def test_alignment_equals_a_plain_one(spark, docs):
    rows = docs.collect()
    aligned, links = align_tokens(docs.repartition(3), path("byte_bpe_50k.json"), path("piece_bpe_32k.model"))
    got = Counter((r.doc_id, r.n_a, r.n_b, r.n_links, r.n_best, r.count_sum, r.groups) for r in aligned.join(links, ["block", "at"]).collect())
    assert got == Counter((r.doc_id, *x) for r, x in zip(rows, plain_alignment([r.text for r in rows]), strict=True))


def test_empty_tables(docs):
    nothing = docs.limit(0)
    assert count_tokens(nothing, path("word_bpe_49k.json"), f"{tempfile.mkdtemp()}/cache").count() == 0
    assert align_tokens(nothing, path("byte_bpe_50k.json"), path("piece_bpe_32k.model"))[1].count() == 0
