"""Exact nearest-rank statistics against a plain reading, and the approximate bounds."""

import math
import random
import statistics

from hypothesis import given, settings
from hypothesis import strategies as st

from tierscope.functions.quantiles import approx_quantile_stats, nearest_rank_stats, sorted_rank_stats


def _rank(values, p):
    xs = sorted(v for v in values if v is not None)
    return xs[max(math.ceil(p * len(xs)), 1) - 1] if xs else None


FRACTIONS = {"q1": 0.25, "med": 0.5, "q3": 0.75}


@settings(max_examples=15, deadline=None)
@given(st.dictionaries(st.sampled_from(["a", "b", "c", None]), st.lists(st.one_of(st.none(), st.integers(-5, 5).map(float)), min_size=1, max_size=12), min_size=1))
def test_exact_matches_plain_reading(spark, groups):
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, v double")
    moments = {"count": "n", "min": "lo", "max": "hi", "mean": "mean", "stddev": "sd"}
    got = {r.g: r for r in nearest_rank_stats(df, ["g"], "v", FRACTIONS, moments=moments).collect()}
    assert set(got) == set(groups)
    for g, vs in groups.items():
        xs = [v for v in vs if v is not None]
        r = got[g]
        for name, p in FRACTIONS.items():
            assert r[name] == _rank(vs, p)
        assert r.n == len(xs)
        assert r.lo == (min(xs) if xs else None) and r.hi == (max(xs) if xs else None)
        if xs:
            assert math.isclose(r.mean, statistics.fmean(xs), abs_tol=1e-9)
        if len(xs) > 1:
            assert math.isclose(r.sd, statistics.stdev(xs), abs_tol=1e-9)
        else:
            assert r.sd is None


def test_order_of_statistics_and_repartitioning(spark):
    rnd = random.Random(3)
    rows = [(rnd.randrange(30), rnd.choice([1.0, 2.0, 2.5, 7.0, rnd.random()])) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g int, v double")
    a = nearest_rank_stats(df, ["g"], "v", FRACTIONS, moments={"min": "lo", "max": "hi"})
    b = nearest_rank_stats(df.repartition(17), ["g"], "v", FRACTIONS, moments={"min": "lo", "max": "hi"})
    ra, rb = sorted(a.collect()), sorted(b.collect())
    assert ra == rb
    assert all(r.lo <= r.q1 <= r.med <= r.q3 <= r.hi for r in ra)


def test_sorting_gives_the_same_statistics_as_counting(spark):
    rnd = random.Random(4)
    rows = [(rnd.choice([None, *range(40)]), rnd.choice([None, 1.0, 2.5, rnd.random()])) for _ in range(600)] + [(99, None), (100, 3.0)]
    df = spark.createDataFrame(rows, "g int, v double")
    moments = {"count": "n", "min": "lo", "max": "hi", "mean": "mean", "stddev": "sd"}
    plain = lambda f: sorted((tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in f(df, ["g"], "v", FRACTIONS, moments=moments).collect()), key=repr)
    assert plain(sorted_rank_stats) == plain(nearest_rank_stats)


def test_approx_rank_within_bound(spark):
    rnd = random.Random(5)
    values = [float(rnd.randrange(100000)) for _ in range(20000)]
    df = spark.createDataFrame([("g", v) for v in values], "g string, v double")
    r = approx_quantile_stats(df, ["g"], "v", {"med": 0.5}, accuracy=1000).first()
    xs = sorted(values)
    n = len(xs)
    lo_rank = xs.index(r.med) + 1
    hi_rank = n - xs[::-1].index(r.med)
    target = math.ceil(0.5 * n)
    slack = math.ceil(0.01 * n)
    assert lo_rank - slack <= target <= hi_rank + slack
