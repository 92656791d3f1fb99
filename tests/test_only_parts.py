"""Price tables narrowed to some parts, and outlier thresholds that callers set."""

import os

from builders import ladder, offer, offers_df
from tierscope.plans import jobs
from tierscope.plans.price_tables import PriceTables


def test_only_parts_keeps_rows_and_latest_round(spark):
    rows = [
        offer(part="A", distributor=f"D{i}", ladder=ladder((1, price), (10, price / 2)), observed_on=day)
        for i, price in enumerate((1.0, 2.0, 900.0))
        for day in ("2024-05-02", "2024-06-14")
    ]
    rows += [offer(part="B"), offer(part="C", observed_on="2024-06-20")]
    every = PriceTables(offers_df(spark, rows))
    some = every.only_parts(spark.createDataFrame([("A",), ("A",), ("C",), (None,)], "part string"))
    assert some.latest == 12
    for name in ("audit", "kept", "current_prices", "price_ranges"):
        want = [r for r in getattr(every, name).collect() if r.part != "B"]
        assert want and sorted(map(str, getattr(some, name).collect())) == sorted(map(str, want))


def test_price_job_takes_thresholds_and_column_names(spark, scratch):
    rows = [offer(distributor=f"D{i}", ladder=ladder((1, price))) for i, price in enumerate((1.0, 1.0, 6.0))]
    feed = os.path.join(scratch, "feed")
    offers_df(spark, rows).withColumnRenamed("distributor", "seller").write.parquet(feed)
    for limits, audited in (({}, []), ({"ratio_limit": 5.0}, ["D2"])):
        paths = jobs.build_price_tables(spark, feed, os.path.join(scratch, f"out{len(limits)}"), rename={"seller": "distributor"}, limits=limits)
        assert [r.distributor for r in spark.read.parquet(paths[jobs.AUDIT]).collect()] == audited
        # Each kept offer has two points: its tier and its whole stock.
        assert spark.read.parquet(paths[jobs.CURRENT]).count() == 2 * (3 - len(audited))
