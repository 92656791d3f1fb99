"""Archives of several years and currencies: conversion, rounds across New Year, and the price index."""

import datetime as dt
import math
import os
import random
import re

import pytest

from builders import ladder, offer
from tierscope.operators import currency
from tierscope.operators.currency import convert_archive_offers
from tierscope.operators.price_index import price_index
from tierscope.plans.jobs import build_archive_price_tables
from tierscope.plans.price_tables import PriceTables
from tierscope.schema import EXCHANGE_RATES, LISTING, OFFER_ARCHIVE
from tierscope.sources.tables import read_exchange_rates, read_offer_archive


def archive_df(spark, rows):
    names = [f.name for f in OFFER_ARCHIVE.fields]
    return spark.createDataFrame([tuple({"currency": "USD", **r}[n] for n in names) for r in rows], OFFER_ARCHIVE)


def rates_df(spark, rows):
    return spark.createDataFrame([(i, dt.date.fromisoformat(day), code, rate) for i, day, code, rate in rows], EXCHANGE_RATES)


def looked_up(row, rates):
    """The ladder in dollars and the currency, by searching all rates."""
    code = row.currency.upper() if row.currency is not None else None
    if code == "USD":
        return row.ladder, "USD"
    try:
        text = row.observed_on or ""
        day = dt.date.fromisoformat(text[:10]) if re.match(r"\d{4}-\d\d-\d\d($|[T ])", text) else None
    except ValueError:
        day = None
    known = [r for r in rates if day and r.currency == code and r.rate_date <= day and r.usd_rate and 0 < r.usd_rate < math.inf]
    if not known:
        return None, row.currency
    rate = max(known, key=lambda r: (r.rate_date, r.rate_id)).usd_rate
    tier = lambda t: t and (t.quantity, None if t.price is None else t.price * rate)
    return row.ladder and [tier(t) for t in row.ladder], "USD"


@pytest.mark.parametrize("most_sent", [currency.BROADCAST_RATES, 0])
def test_conversion_matches_plain_lookup(spark, data_root, monkeypatch, most_sent):
    monkeypatch.setattr(currency, "BROADCAST_RATES", most_sent)
    folder = os.path.join(data_root, "sf0.01")
    archive = read_offer_archive(spark, f"{folder}/offer_archive.parquet")
    rates = read_exchange_rates(spark, f"{folder}/exchange_rates.parquet")
    known = rates.collect()
    plain = lambda x: None if x is None else [t and tuple(t) for t in x]
    expected = sorted(repr((*r[:16], plain(x), code)) for r in archive.collect() for x, code in [looked_up(r, known)])
    found = sorted(repr((*r[:16], plain(r.ladder), r.currency)) for r in convert_archive_offers(archive, rates).collect())
    assert found == expected


def test_conversion_takes_the_last_correction_before_the_day(spark):
    rates = rates_df(
        spark,
        [(1, "2024-03-01", "EUR", 1.0), (3, "2024-03-01", "EUR", 2.0), (2, "2024-03-01", "EUR", 9.0), (4, "2024-03-04", "EUR", None),
         (5, "2024-03-05", "EUR", 4.0), (6, "2024-03-05", "GBP", 5.0), (7, "2024-03-09", "GBP", float("nan")), (8, "2024-03-08", "GBP", 6.0)],
    )
    days = ["2024-02-29", "2024-03-01", "2024-03-04", "2024-03-05T08", "2025-01-01", None, "2024-13-01"]
    rows = [offer(currency="eur", observed_on=day, item_no=str(i), ladder=ladder((1, 1.0), (10, None))) for i, day in enumerate(days)]
    found = {r.item_no: (r.currency, r.ladder and r.ladder[0].price) for r in convert_archive_offers(archive_df(spark, rows), rates).collect()}
    none = ("eur", None)
    assert found == {"0": none, "1": ("USD", 2.0), "2": ("USD", 2.0), "3": ("USD", 4.0), "4": ("USD", 4.0), "5": none, "6": none}


def test_conversion_without_rates_keeps_dollars(spark):
    rows = [offer(currency="usd"), offer(currency="EUR"), offer(currency=None)]
    found = convert_archive_offers(archive_df(spark, rows), rates_df(spark, [])).collect()
    assert sorted((str(r.currency), r.ladder is None) for r in found) == [("EUR", True), ("None", True), ("USD", False)]


def test_window_reaches_back_across_new_year(spark):
    """Early January 2024 is round 25 from 2023 on; its window begins with round 19, early October."""
    days = ["2023-09-30", "2023-10-01", "2023-12-31", "2024-01-14"]
    rows = [offer(observed_on=day, ladder=ladder((1, float(i + 1)))) for i, day in enumerate(days)]
    tables = PriceTables(archive_df(spark, rows), base_year=2023)
    assert sorted(r.round_no for r in tables.clean.collect()) == [18, 19, 24, 25]
    assert [(r.round_no, r.price) for r in tables.current_prices.where("quantity = 1").collect()] == [(25, 4.0)]
    ranges = tables.price_ranges.where("quantity = 1").collect()
    assert [(r.min_price, r.max_price) for r in ranges] == [(2.0, 4.0)]


def test_another_base_year_only_shifts_rounds(spark, data_root, scratch):
    paths = [os.path.join(data_root, "sf0.01", f"{x}.parquet") for x in ("offer_archive", "exchange_rates")]
    found = []
    for year in (2023, 2020):
        out = build_archive_price_tables(spark, *paths, os.path.join(scratch, str(year)), base_year=year)
        shift = 24 * (2023 - year)
        rows = [[{**r.asDict(), **({"round_no": r.round_no - shift} if "round_no" in r else {})} for r in spark.read.parquet(p).collect()] for p in out.values()]
        found.append([sorted(map(repr, x)) for x in rows])
    assert found[0] == found[1] and all(found[0])


def kept_df(spark, rows):
    schema = ", ".join(f"{c} string" for c in LISTING) + ", round_no int, ladder array<struct<quantity:bigint,price:double>>"
    return spark.createDataFrame([tuple({"manufacturer": m, "item_no": i}.get(c, "x") for c in LISTING) + (r, x) for m, i, r, x in rows], schema)


def looped_index(rows):
    prices = {}
    for maker, item, round_no, tiers in rows:
        for quantity, price in tiers:
            if quantity is not None and price is not None and price > 0:
                now = prices.setdefault(maker, {}).setdefault(round_no, {})
                now[item, quantity] = min(price, now.get((item, quantity), math.inf))
    out = {}
    for maker, rounds in prices.items():
        index, before = 100.0, {}
        for round_no in sorted(rounds):
            now = rounds[round_no]
            changes = [now[x] / before[x] for x in now if x in before and now[x] <= 20 * before[x] and before[x] <= 20 * now[x]]
            change = math.exp(sum(map(math.log, changes)) / len(changes)) if changes else None
            index *= change or 1
            out[maker, round_no] = (len(changes), change, index)
            before = now
    return out


def test_price_index_matches_a_plain_loop(spark):
    r = random.Random(2)
    tier = lambda: (r.choice([1, 10, 100, None]), r.choice([None, 0.0, -1.0, 500.0, *(round(r.uniform(1, 4), 2) for _ in range(9))]))
    rows = [(f"M{r.randint(0, 3)}", f"i{r.randint(0, 4)}", r.choice([1, 2, 5, 24, 25, 40]), [tier() for _ in range(r.randint(0, 4))]) for _ in range(250)]
    rows += rows[:40]
    expected = looped_index(rows)
    for factor in (1.0, 1000.0):
        scaled = [(m, i, n, [(q, p and p * factor) for q, p in x]) for m, i, n, x in rows]
        found = {(x.manufacturer, x.round_no): x[2:] for x in price_index(kept_df(spark, scaled)).collect()}
        assert found.keys() == expected.keys()
        for key, (n, change, index) in expected.items():
            assert found[key][0] == n and found[key][1] == (change and pytest.approx(change)) and found[key][2] == pytest.approx(index)
