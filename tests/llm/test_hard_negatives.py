"""Hard negatives against a comparison of all pairs, on vectors made up for these tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardflow.llm.hard_negatives import mine_negatives, pair_blocks, threshold_scores, usable_rows

SCHEMA = "vec_id bigint, label int, embedding array<float>, score int, rank string, window int"


def made_up_rows() -> list[tuple]:
    r = random.Random(3)
    centres = [[r.gauss(0, 1) for _ in range(12)] for _ in range(4)]
    near = lambda c, spread: [float(np.float32(x + r.gauss(0, spread))) for x in centres[c]]
    rows = [(i, r.randrange(4), near(r.randrange(4), 0.4), 0, "", 0) for i in range(400)]
    rows += [(400 + i, i % 3, near(0, 0.0), 0, "", 0) for i in range(40)]
    odd = [(500, None, near(1, 0.1)), (501, 1, None), (502, 1, [1.0, math.nan]), (503, 1, [math.inf]), (504, 1, [1.0, None]), (505, 1, []), (506, 2, [0.5]), (None, 1, near(1, 0.1)), (508, 77, near(2, 0.1))]
    return [*rows, *((*x, 0, "", 0) for x in odd), rows[5]]


def compare_all(rows: list[tuple], is_anchor) -> set[tuple]:
    usable = {i: (label, [math.floor(x * 256) for x in v]) for i, label, v, *_ in rows if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a in filter(is_anchor, usable):
        label, vector = usable[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, own) for i, (own, v) in usable.items() if i != a)
        for ps, p, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 50 * -ps <= 100 * -s[0] <= 95 * -ps][:3]
            out |= {(a, p, k, i, -ps, -s) for k, (s, i, _) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("every", [1, 7])
def test_equals_comparing_all(spark, every):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = mine_negatives(usable_rows(df), F.col("vec_id") % every == 0).collect()
    want = compare_all(rows, lambda i: i % every == 0)
    assert len(got) == len(want) > 100 and set(map(tuple, got)) == want


def test_threshold_scores_lose_no_pair():
    r = np.random.default_rng(5)
    anchors, rows = r.integers(-99, 99, (7, 30)).astype(float), r.integers(-99, 99, (500, 30)).astype(float)
    exact = anchors @ rows.T
    for level in (-1e9, 0.0, 20_000.0, 1e9):
        least = level + r.integers(0, 9, 7)
        assert (threshold_scores(anchors, rows, least) == np.where(exact >= least[:, None], exact, -np.inf)).all()


def test_nothing_to_mine(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert mine_negatives(usable_rows(nothing), F.lit(True)).count() == 0
    alone = spark.createDataFrame([(1, 1, [1.0], 0, "", 0)], SCHEMA)
    assert mine_negatives(usable_rows(alone), F.lit(True)).count() == 0


def test_blocks_of_vectors_are_not_broadcast(spark):
    blocks = spark.createDataFrame([([1.0],), ([2.0],)], "rows array<double>")
    queries = spark.createDataFrame([([3.0],), ([4.0],)], "anchors array<double>")
    pairs = pair_blocks(blocks, queries)
    assert sorted(map(tuple, pairs.collect())) == [([r], [a]) for r in (1.0, 2.0) for a in (3.0, 4.0)]
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
