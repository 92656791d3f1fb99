"""Small hand-built offers, clicks and watchlist rows for tests."""

from __future__ import annotations

import datetime as dt

from tierscope.schema import OFFERS, PART_WATCHLIST, SITE_CLICKS

FETCHED = dt.datetime(2024, 6, 30, 12, 0, tzinfo=dt.timezone.utc)


def ladder(*tiers: tuple) -> list[dict]:
    return [{"quantity": q, "price": p} for q, p in tiers]


def offer(**over) -> dict:
    row = {
        "request_id": 1,
        "fetched_at": FETCHED,
        "observed_on": "2024-06-14",
        "part": "PN-1",
        "listed_part": "PN-1-T",
        "manufacturer": "M1",
        "distributor": "D1",
        "stock_note": "Americas",
        "item_no": "A1",
        "package_type": "Reel",
        "date_code": None,
        "custom_date_code": None,
        "min_qty": 1,
        "order_multiple": 1,
        "stock": 100,
        "buy_url": "u1",
        "ladder": ladder((1, 1.0)),
    }
    row.update(over)
    return row


def offers_df(spark, rows):
    names = [f.name for f in OFFERS.fields]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], OFFERS)


def click(**over) -> dict:
    row = {
        "click_month": "2024/05",
        "site": "main",
        "part": "PN-1",
        "manufacturer": "M1",
        "clicks": 1,
        "part_class": "C",
        "part_category": "K",
    }
    row.update(over)
    return row


def clicks_df(spark, rows):
    names = [f.name for f in SITE_CLICKS.fields]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], SITE_CLICKS)


def watchlist_df(spark, rows):
    names = [f.name for f in PART_WATCHLIST.fields]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], PART_WATCHLIST)


def plan_text(df) -> str:
    """The formatted physical plan of ``df``."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def runs_python(plan: str) -> bool:
    """True when a plan evaluates Python code per row or per batch."""
    return any(node in plan for node in PYTHON_NODES)
