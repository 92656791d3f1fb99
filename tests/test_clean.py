"""Cleaning: part numbers, regions, rounds, listing keys, label filling, filters, validation."""

from builders import ladder, offer, offers_df
from tierscope.operators.clean import clean_offers, dedupe_offers, listing_key_collisions, validate_offers


def _one(spark, **over):
    rows = clean_offers(offers_df(spark, [offer(**over)])).collect()
    return rows[0] if rows else None


def test_listing_key_segments(spark):
    base = dict(distributor="D1", package_type="Reel", date_code=None, custom_date_code=None, min_qty=1, order_multiple=1)
    keys = {
        "A1": "distributorD1|din=A1|package=Reel|minQty=1|multiple=1",
        None: "distributorD1|package=Reel|minQty=1|multiple=1",
        "": "distributorD1|din=|package=Reel|minQty=1|multiple=1",
        "null": "distributorD1|din=null|package=Reel|minQty=1|multiple=1",
    }
    for raw, expected in keys.items():
        row = _one(spark, item_no=raw, **base)
        assert row.listing_key == expected
        assert row.item_no == ("A1" if raw == "A1" else "Unspecified")


def test_listing_key_order_of_all_segments(spark):
    row = _one(spark, item_no="X", package_type="Tray", custom_date_code="24+", date_code="2401", min_qty=10, order_multiple=5)
    assert row.listing_key == "distributorD1|din=X|package=Tray|custom_dateCode=24+|dateCode=2401|minQty=10|multiple=5"


def test_half_month_rounds(spark):
    cases = {
        "2024-01-14": (1, 1, 1),
        "2024-01-15": (2, 1, 2),
        "2024-12-31": (2, 12, 24),
        "2024-03-01T10:00:00Z": (1, 3, 5),
        "2024-03-20 08:00": (2, 3, 6),
    }
    for day, expected in cases.items():
        row = _one(spark, observed_on=day)
        assert (row.half, row.month_no, row.round_no) == expected


def test_malformed_dates_give_null_rounds(spark):
    # Malformed dates made up for the test.
    for day in ["2024/03/12", "12-03-2024", "2024-13-01", "2024-02-30", "", None, "2024-03-1", "2024-03-01x", "2024-03-01\n"]:
        row = _one(spark, observed_on=day)
        assert row is not None and (row.half, row.month_no, row.round_no) == (None, None, None), day


def test_regions_and_filters(spark):
    notes = {
        "Americas": "Americas",
        "Europe, Americas": "Americas",
        "ships from EUROPE": None,
        "Asia / Americas": "Americas",
        "ASIA": None,
        "In stock": "Unspecified",
        None: "Unspecified",
    }
    for note, region in notes.items():
        row = _one(spark, stock_note=note)
        assert (row.region if row else None) == region, note


def test_unsellable_rows_are_dropped(spark):
    rows = [
        offer(buy_url=None),
        offer(stock=0),
        offer(stock=-5),
        offer(stock=None),
        offer(ladder=None),
        offer(ladder=[]),
        offer(),
    ]
    assert clean_offers(offers_df(spark, rows)).count() == 1


def test_part_numbers_upper_cased_untrimmed(spark):
    row = _one(spark, part="pn-1 ", listed_part="ab‐c")
    assert (row.part, row.listed_part) == ("PN-1 ", "AB‐C")
    assert row.manufacturer == "M1"


def test_repeats_kept(spark):
    assert clean_offers(offers_df(spark, [offer(), offer()])).count() == 2


def test_validate_reasons_in_order(spark):
    # Broken rows made up for the test: bad dates, blank parts, empty and invalid ladders.
    rows = [
        offer(observed_on="bad", part=" ", ladder=[]),
        offer(ladder=ladder((None, 1.0))),
        offer(ladder=ladder((0, 1.0))),
        offer(ladder=ladder((1, -1.0))),
        offer(ladder=ladder((1, float("nan")))),
        offer(ladder=ladder((1, float("inf")))),
        offer(ladder=ladder((1, 0.0)), stock=0, buy_url=None),
        offer(part=None, ladder=None),
    ]
    got = sorted(tuple(r.reasons) for r in validate_offers(offers_df(spark, rows)).collect())
    assert got == sorted(
        [
            ("bad_date", "no_part", "no_ladder"),
            ("bad_tier",),
            ("bad_tier",),
            ("bad_tier",),
            ("bad_tier",),
            ("bad_tier",),
            ("no_part", "no_ladder"),
        ]
    )


def test_dedupe_exact_rows(spark):
    rows = [offer(), offer(), offer(part="pn-1"), offer(ladder=ladder((1, 1.0), (10, None))), offer(ladder=ladder((1, 1.0), (10, None)))]
    assert dedupe_offers(offers_df(spark, rows)).count() == 3


def test_listing_key_collisions(spark):
    rows = [offer(item_no=None), offer(item_no=""), offer(item_no="null"), offer(item_no="A1")]
    out = listing_key_collisions(clean_offers(offers_df(spark, rows))).collect()
    assert [(r.item_no, r.listing_keys, r.offers) for r in out] == [("Unspecified", 3, 3)]
