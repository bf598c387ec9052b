"""Approximate KPIs stay within their stated error of the exact ones."""

import os

import pytest

from tests.support import data_root
from wardflow import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_volume_trend_within_five_percent(spark, folder):
    path = os.path.join(data_root(), folder)
    exact = {(r[0], r[1]): r[2] for r in jobs.patient_volume_trend(spark, path).collect()}
    approx = {(r[0], r[1]): r[2] for r in jobs.patient_volume_trend_approx(spark, path).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_turnover_within_ten_percent(spark, folder):
    path = os.path.join(data_root(), folder)
    exact = {r[0]: r[1] for r in jobs.bed_turnover_rate(spark, path).collect()}
    approx = {r[0]: r[1] for r in jobs.bed_turnover_rate_approx(spark, path).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        assert (v is None) == (approx[k] is None)
        if v is not None:
            assert abs(approx[k] - v) <= 0.10 * v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stay_percentiles_rank_error(spark, folder):
    from collections import defaultdict
    from bisect import bisect_left, bisect_right
    from wardflow.plans.kpis import PERCENTILE_ACCURACY
    path = os.path.join(data_root(), folder)
    f, _, d = jobs._star(spark, path)
    names = {r.surrogate_key: r.department for r in d.collect()}
    values = defaultdict(list)
    for r in f.filter("length_of_stay_hours is not null").collect():
        values[names.get(r.department_sk)].append(r.length_of_stay_hours)
    got = {r.department: r for r in jobs.length_of_stay_percentiles(spark, path).collect()}
    assert set(got) == set(values)
    for dep, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[dep].closed_stays == n
        for p, v in ((0.5, got[dep].median_hours), (0.9, got[dep].p90_hours)):
            lo, hi = bisect_left(xs, v) / n, bisect_right(xs, v) / n
            slack = 1 / PERCENTILE_ACCURACY + 1 / n
            assert lo - slack <= p <= hi + slack, (dep, p, v, lo, hi)
