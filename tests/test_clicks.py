"""Click totals, the top list, seeded samples and the lossy click summary."""

import collections
import itertools
import random

from pyspark.sql import functions as F

from builders import click, clicks_df
from tierscope.operators import clicks


def test_month_and_site_are_exact(spark):
    rows = [click(), click(site="Main"), click(click_month="2024/06"), click(site="main ")]
    assert clicks.site_month_clicks(clicks_df(spark, rows)).count() == 1


def test_totals_and_top_order(spark):
    rows = [
        click(part="B", clicks=5),
        click(part="A", clicks=5),
        click(part="A", clicks=None),
        click(part="a", clicks=9),
        click(part=None, clicks=5),
        click(part="C", manufacturer=None, clicks=5),
        click(part="C", manufacturer="M0", clicks=5),
        click(part="N", clicks=None),
        click(part="Z", clicks=0),
    ]
    totals = clicks.click_totals(clicks_df(spark, rows))
    top = [(r.part, r.manufacturer, r.click_count) for r in clicks.top_clicked_parts(totals, 6).collect()]
    assert top == [("a", "M1", 9), ("A", "M1", 5), ("B", "M1", 5), ("C", "M0", 5), ("C", None, 5), (None, "M1", 5)]
    everything = [r.part for r in clicks.top_clicked_parts(totals, 100).collect()]
    assert everything[-2:] == ["Z", "N"]


def _sample_rows(n_groups=4, per_group=(3, 10, 25, 60)):
    rows = []
    for g, size in zip(range(n_groups), per_group):
        for i in range(size):
            rows.append(click(part_category=f"K{g}", part=f"P{g}-{i % 7}", clicks=i))
    rows.append(click(part_category="K1", part="P1-0", clicks=0))
    rows.append(click(part_category=None, part_class=None, part=None))
    return rows


def test_row_sample_sizes_and_membership(spark):
    rows = _sample_rows()
    df = clicks_df(spark, rows)
    out = clicks.category_row_samples(df, size=10, seed=1).collect()
    per_group = collections.Counter((r.part_class, r.part_category) for r in out)
    sizes = collections.Counter((r["part_class"], r["part_category"]) for r in rows)
    assert per_group == {k: min(10, v) for k, v in sizes.items()}
    members = collections.Counter((r["part_class"], r["part_category"], r["part"]) for r in rows)
    drawn = collections.Counter((r.part_class, r.part_category, r.part) for r in out)
    assert all(drawn[k] <= members[k] for k in drawn)


def test_samples_do_not_depend_on_partitioning(spark):
    df = clicks_df(spark, _sample_rows())
    for fn in (clicks.category_row_samples, clicks.category_part_samples):
        a = sorted(fn(df, size=3, seed=7).collect(), key=repr)
        b = sorted(fn(df.repartition(13, "part"), size=3, seed=7).collect(), key=repr)
        assert a == b
        assert a != sorted(fn(df, size=3, seed=8).collect(), key=repr)


def test_part_sample_is_distinct_and_sized(spark):
    rows = _sample_rows()
    out = clicks.category_part_samples(clicks_df(spark, rows), size=5, seed=3).collect()
    keys = [(r.part_class, r.part_category, r.part) for r in out]
    assert len(keys) == len(set(keys)) and all(r.part is not None for r in out)
    distinct = collections.defaultdict(set)
    for r in rows:
        if r["part"] is not None:
            distinct[(r["part_class"], r["part_category"])].add(r["part"])
    got = collections.Counter(k[:2] for k in keys)
    assert got == {g: min(5, len(p)) for g, p in distinct.items()}


def test_row_sample_is_uniform_over_copies(spark):
    # Each category is one trial: three distinct rows, one delivered eight times, ten rows in all.
    trials = 600
    rows = []
    for t in range(trials):
        rows += [click(part_category=f"T{t}", part="HOT")] * 8
        rows += [click(part_category=f"T{t}", part="X"), click(part_category=f"T{t}", part="Y")]
    out = clicks.category_row_samples(clicks_df(spark, rows), size=1, seed=5).collect()
    draws = collections.Counter(r.part for r in out)
    assert sum(draws.values()) == trials
    assert 0.74 * trials < draws["HOT"] < 0.86 * trials


def test_row_sample_subset_distribution(spark):
    # Each category is one trial of four single rows; a sample of two gives each pair about equally often.
    trials = 600
    rows = [click(part_category=f"T{t}", part=p) for t in range(trials) for p in "ABCD"]
    out = clicks.category_row_samples(clicks_df(spark, rows), size=2, seed=9).collect()
    by_trial = collections.defaultdict(list)
    for r in out:
        by_trial[r.part_category].append(r.part)
    pairs = collections.Counter(tuple(sorted(v)) for v in by_trial.values())
    assert set(pairs) == {tuple(sorted(c)) for c in itertools.combinations("ABCD", 2)}
    assert all(60 < n < 140 for n in pairs.values())


def test_part_sample_ignores_row_counts(spark):
    # A part with many rows is no likelier than a part with one.
    trials = 600
    rows = []
    for t in range(trials):
        rows += [click(part_category=f"T{t}", part="HOT")] * 8 + [click(part_category=f"T{t}", part="X")]
    out = clicks.category_part_samples(clicks_df(spark, rows), size=1, seed=5).collect()
    hot = sum(r.part == "HOT" for r in out)
    assert 0.42 * trials < hot < 0.58 * trials


def test_lossy_summary_bounds(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(4000):
        part = f"P{min(int(rnd.paretovariate(1.2)), 400)}"
        rows.append(click(part=part, manufacturer=rnd.choice(["M1", "M2", None]), clicks=rnd.choice([None, 0, 1, 2, 5, 40])))
    df = clicks_df(spark, rows).repartition(6)
    exact = {(r.part, r.manufacturer): r.click_count for r in clicks.click_totals(df).collect()}
    total = sum(v for v in exact.values() if v is not None)
    eps = 0.01
    approx = {(r.part, r.manufacturer): r.click_count for r in clicks.approx_click_totals(df, eps).collect()}
    for key, est in approx.items():
        assert exact[key] is not None and exact[key] - eps * total <= est <= exact[key]
    for key, value in exact.items():
        if value is not None and value > eps * total:
            assert key in approx
    top = clicks.approx_top_clicked_parts(df, top_k=10, epsilon=eps).collect()
    ranked = sorted((v for v in exact.values() if v is not None), reverse=True)
    kth = ranked[9]
    reported = {(r.part, r.manufacturer) for r in top}
    must = {k for k, v in exact.items() if v is not None and v > kth + 2 * eps * total}
    assert must <= reported and len(top) <= 10


def test_approx_totals_skip_all_null_pairs(spark):
    rows = [click(part="A", clicks=None), click(part="B", clicks=3)]
    got = clicks.approx_click_totals(clicks_df(spark, rows)).select("part").collect()
    assert [r.part for r in got] == ["B"]


def test_top_list_is_bounded_by_limit(spark):
    df = clicks_df(spark, [click(part=f"P{i}", clicks=i) for i in range(50)])
    plan = clicks.top_clicked_parts(clicks.click_totals(df), 5)
    assert plan.count() == 5 and plan.agg(F.min("click_count")).first()[0] == 45
