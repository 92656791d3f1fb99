"""Streams fed file by file, stopped and restarted, end equal to the batch results."""

import os

import pytest
from pyspark.sql import functions as F

from builders import click, clicks_df, ladder, offer, offers_df
from tierscope.operators import clicks
from tierscope.plans.price_tables import PriceTables
from tierscope.schema import OFFER_COLUMNS
from tierscope.streaming import clicks as click_streams
from tierscope.streaming import offers as offer_streams
from tierscope.streaming.tables import BucketTable, read_batches

# Three deliveries in arrival order, made up for the test; the last one carries
# late offers for round 9 that change that market's median, and a repeated row.
# The second holds a malformed date and a blank part number.
DELIVERIES = [
    [
        offer(observed_on="2024-05-02", distributor="D1", ladder=ladder((1, 1.0))),
        offer(observed_on="2024-05-03", distributor="D2", ladder=ladder((1, 1.1))),
        offer(observed_on="2024-05-03", distributor="D3", ladder=ladder((1, 30.0))),
    ],
    [
        offer(observed_on="2024-06-20", distributor="D1", stock=40, ladder=ladder((1, 2.0), (10, 1.5))),
        offer(observed_on="2024-06-21", distributor="D2", ladder=ladder((1, 2.2))),
        offer(observed_on="bad date", distributor="D4"),
        offer(observed_on="2024-06-21", part=" ", ladder=[]),
    ],
    [
        offer(observed_on="2024-05-04", distributor="D5", ladder=ladder((1, 40.0))),
        offer(observed_on="2024-05-04", distributor="D6", ladder=ladder((1, 35.0))),
        offer(observed_on="2024-06-21", distributor="D2", ladder=ladder((1, 2.2))),
    ],
]


def _deliver(spark, folder, upto):
    for i in range(upto):
        target = os.path.join(folder, f"{i:03d}")
        if not os.path.exists(target):
            offers_df(spark, DELIVERIES[i]).coalesce(1).write.parquet(target)


def _all_offers(spark):
    return offers_df(spark, [r for d in DELIVERIES for r in d])


def _rows(df):
    return sorted(df.collect(), key=repr)


def test_clean_stream_restarts_without_loss_or_repeats(spark, scratch):
    feed, table, ckpt = (os.path.join(scratch, n) for n in ("feed", "table", "ckpt"))
    for upto in (1, 2, 3, 3):
        _deliver(spark, feed, upto)
        offer_streams.stream_clean_offers(spark, feed + "/*", table, ckpt, files_per_trigger=1).awaitTermination()
    expected = PriceTables(_all_offers(spark)).clean
    assert _rows(spark.read.parquet(table)) == _rows(expected)


def test_validate_stream_routes_every_row_once(spark, scratch):
    feed = os.path.join(scratch, "feed")
    valid, quarantine, ckpt = (os.path.join(scratch, n) for n in ("valid", "quarantine", "ckpt"))
    for upto in (2, 3):
        _deliver(spark, feed, upto)
        offer_streams.stream_validate_offers(spark, feed + "/*", valid, quarantine, ckpt, files_per_trigger=1).awaitTermination()
    bad = read_batches(spark, quarantine, [*OFFER_COLUMNS, "reasons"])
    good = read_batches(spark, valid, OFFER_COLUMNS)
    assert sorted(tuple(r.reasons) for r in bad.collect()) == [("bad_date",), ("no_part", "no_ladder")]
    assert good.count() + bad.count() == sum(len(d) for d in DELIVERIES)


def test_quarantine_of_valid_offers_is_empty(spark, scratch):
    feed, valid, quarantine, ckpt = (os.path.join(scratch, n) for n in ("feed", "valid", "quarantine", "ckpt"))
    offers_df(spark, [offer(), offer(distributor="D2")]).write.parquet(os.path.join(feed, "1"))
    offer_streams.stream_validate_offers(spark, feed + "/*", valid, quarantine, ckpt).awaitTermination()
    rows = offer_streams.quarantined_offers(spark, quarantine)
    assert rows.columns == [*OFFER_COLUMNS, "reasons"] and rows.count() == 0


def test_maintained_price_tables_follow_late_rows(spark, scratch):
    feed, root = os.path.join(scratch, "feed"), os.path.join(scratch, "state")
    for upto in (1, 2, 3):
        _deliver(spark, feed, upto)
        offer_streams.maintain_price_tables(spark, feed + "/*", root, files_per_trigger=1).awaitTermination()
    batch = PriceTables(_all_offers(spark))
    state = offer_streams.RoundState(root)
    assert _rows(offer_streams.audit_table(spark, root)) == _rows(batch.audit)
    assert _rows(spark.read.parquet(state.current)) == _rows(batch.current_prices)
    assert _rows(spark.read.parquet(state.ranges)) == _rows(batch.price_ranges)
    audited = {r.distributor for r in batch.audit.collect()}
    assert "D3" not in audited


def test_click_streams_match_batch(spark, scratch):
    rows = [click(part=p, clicks=c) for p, c in [("A", 3), ("B", 5), ("A", 4), ("C", None), ("a", 1)]]
    rows.append(click(site="Main", part="A", clicks=100))
    feed = os.path.join(scratch, "feed")
    for i, chunk in enumerate([rows[:2], rows[2:4], rows[4:]]):
        clicks_df(spark, chunk).coalesce(1).write.parquet(os.path.join(feed, f"{i:03d}"))
    totals, top = os.path.join(scratch, "totals"), os.path.join(scratch, "top")
    for _ in range(2):
        click_streams.stream_click_totals(spark, feed + "/*", totals, os.path.join(scratch, "c1"), files_per_trigger=1).awaitTermination()
        click_streams.stream_top_clicked_parts(
            spark, feed + "/*", top, os.path.join(scratch, "c2"), top_k=2, files_per_trigger=1
        ).awaitTermination()
    expected = clicks.click_totals(clicks.site_month_clicks(clicks_df(spark, rows)))
    assert _rows(click_streams.click_totals_table(spark, totals)) == _rows(expected)
    assert [(r.part, r.click_count) for r in spark.read.parquet(top).orderBy("click_count", ascending=False).collect()] == [
        ("A", 7),
        ("B", 5),
    ]


def _buckets_of(folder, version):
    return {name for name in os.listdir(os.path.join(folder, "data", str(version))) if name.startswith("bucket=")}


def test_late_offer_rewrites_only_its_bucket_of_markets(spark, scratch):
    feed, root = os.path.join(scratch, "feed"), os.path.join(scratch, "state")
    first = [offer(part=f"PN-{i}", distributor=d, ladder=ladder((1, p))) for i in range(40) for d, p in [("D1", 1.0), ("D2", 30.0)]]
    late = [offer(part="PN-7", distributor=f"D{k}", ladder=ladder((1, 30.0 + k))) for k in range(3, 6)]
    for i, rows in enumerate([first, late]):
        offers_df(spark, rows).write.parquet(os.path.join(feed, str(i)))
        offer_streams.maintain_price_tables(spark, feed + "/*", root, current=False, ranges=False).awaitTermination()
    scores = offer_streams.RoundState(root).scores
    assert len(_buckets_of(scores, 0)) > 5 and len(_buckets_of(scores, 1)) == 1
    audited = {r.part for r in offer_streams.audit_table(spark, root).collect()}
    assert audited == {f"PN-{i}" for i in range(40)} - {"PN-7"}


def test_price_tables_are_empty_without_sellable_offers(spark, scratch):
    feed, root = os.path.join(scratch, "feed"), os.path.join(scratch, "state")
    offers_df(spark, [offer(stock=0)]).write.parquet(os.path.join(feed, "0"))
    offer_streams.maintain_price_tables(spark, feed + "/*", root).awaitTermination()
    batch = PriceTables(_all_offers(spark))
    for table, like in [
        (offer_streams.audit_table, batch.audit),
        (offer_streams.current_prices_table, batch.current_prices),
        (offer_streams.price_ranges_table, batch.price_ranges),
    ]:
        rows = table(spark, root)
        assert rows.columns == like.columns and rows.count() == 0


def test_bucket_table_survives_a_stop_before_its_log_entry(spark, scratch, monkeypatch):
    table = BucketTable(scratch, "k bigint, n bigint", F.col("k") % 4)

    def add(stored, new):
        return stored.unionByName(new).groupBy("k").agg(F.sum("n").alias("n"))

    def batch(*rows):
        return spark.createDataFrame(rows, "k bigint, n bigint")

    def stop(*_):
        raise KeyboardInterrupt

    assert table.read(spark).count() == 0
    table.update(batch((1, 1), (2, 1), (5, 1)), add, 0)
    with monkeypatch.context() as stopped:
        stopped.setattr(table, "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            table.update(batch((1, 10)), add, 1)
    assert _rows(table.read(spark)) == [(1, 1), (2, 1), (5, 1)]
    for _ in range(2):
        table.update(batch((1, 10)), add, 1)
        assert _rows(table.read(spark)) == [(1, 11), (2, 1), (5, 1)]
    assert _buckets_of(scratch, 1) == {"bucket=1"}
