"""Ladder lookups: price at a quantity, ladder median and maximum, first price rise."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from builders import plan_text, runs_python
from tierscope.functions.ladder import first_price_rise, ladder_max, ladder_median, price_at
from tierscope.schema import LADDER

# Breaks 100@0.7, 10@0.9, 10@0.8, 5@1.0 in that order; equal breaks resolve to the later tier.
GOLDEN = [(100, 0.7), (10, 0.9), (10, 0.8), (5, 1.0)]
GOLDEN_EXPECTED = {4: None, 5: 1.0, 9: 1.0, 10: 0.8, 99: 0.8, 100: 0.7, 5000: 0.7, None: None}


def _lookup(tiers, q):
    """Plain Python reading of the ladder rule."""
    if q is None:
        return None
    best = None
    for brk, price in tiers:
        brk = 0 if brk is None else brk
        if brk <= q and (best is None or brk >= best[0]):
            best = (brk, 0.0 if price is None else price)
    return None if best is None else best[1]


def _frame(spark, cases):
    rows = [([{"quantity": b, "price": p} for b, p in tiers] if tiers is not None else None, q) for tiers, q in cases]
    return spark.createDataFrame(rows, f"ladder {LADDER.simpleString()}, q bigint")


def test_golden_lookup(spark):
    df = _frame(spark, [(GOLDEN, q) for q in GOLDEN_EXPECTED])
    got = {r.q: r.p for r in df.select("q", price_at("ladder", "q").alias("p")).collect()}
    assert got == GOLDEN_EXPECTED


def test_empty_and_null_tiers(spark):
    df = _frame(spark, [([], 5), ([(None, 2.0)], 3), ([(4, None)], 4), ([(None, None), (2, 3.0)], 1)])
    got = [r.p for r in df.select(price_at("ladder", "q").alias("p")).collect()]
    assert got == [None, 2.0, 0.0, 0.0]


tier = st.tuples(st.one_of(st.none(), st.integers(-3, 60)), st.one_of(st.none(), st.floats(-5, 50, allow_nan=False)))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.lists(tier, max_size=8), st.one_of(st.none(), st.integers(-2, 70))), min_size=1, max_size=20))
def test_lookup_matches_plain_reading(spark, cases):
    df = _frame(spark, cases)
    got = [r.p for r in df.select(price_at("ladder", "q").alias("p")).collect()]
    assert got == [_lookup(t, q) for t, q in cases]


def test_median_and_max(spark):
    df = _frame(spark, [([(1, 1.0), (2, 4.0), (3, 2.0), (4, 3.0)], 0), ([(1, None)], 0), ([(5, 7.0)], 0)])
    got = [(r.m, r.x) for r in df.select(ladder_median("ladder").alias("m"), ladder_max("ladder").alias("x")).collect()]
    assert got == [(2.0, 4.0), (None, None), (7.0, 7.0)]


def test_first_rise(spark):
    cases = [
        ([(1, 3.0), (10, 2.0), (100, 1.0)], 0),
        ([(100, 1.0), (1, 3.0), (10, 3.5)], 0),
        ([(1, 3.0), (1, 3.5)], 0),
        ([(1, 3.0), (None, 9.0), (5, None)], 0),
    ]
    got = [r.f for r in _frame(spark, cases).select(first_price_rise("ladder").alias("f")).collect()]
    assert got == [None, 10, 1, None]


def test_no_python_udf_in_lookup(spark):
    df = _frame(spark, [(GOLDEN, 10)]).select(price_at("ladder", "q"), ladder_median(F.col("ladder")))
    assert not runs_python(plan_text(df))
