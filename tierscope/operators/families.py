"""Families of part numbers that distributors return for one another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.plans.workspace import shared_root


def _named(part: str) -> Column:
    """The part number in upper case; null where it is missing or only white space."""
    return F.when(F.col(part).rlike(r"\P{IsWhite_Space}"), F.upper(part))


def _with_least(links: DataFrame) -> DataFrame:
    """Links (u, v) beside the smallest of u and all that it is linked to."""
    least = links.groupBy("u").agg(F.min("v").alias("least"))
    return links.join(least, "u").select("u", "v", F.least("u", "least").alias("least"))


def family_heads(links: DataFrame) -> DataFrame:
    """(part, family) for every linked part but the family's smallest, from links (u, v) in both directions.

    Links are redrawn to the smallest part in sight until nothing changes. The
    turns grow with the logarithm of a family's size, and each is checkpointed.
    """
    shared_root(links.sparkSession)
    now, seen = links.where("u > v"), None
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        up = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        down = _with_least(up).select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v"))
        now = down.where("u <> v").distinct().checkpoint()
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if mark == seen:
            return now.select(F.col("u").alias("part"), F.col("v").alias("family"))
        seen = mark


def part_families(offers: DataFrame) -> DataFrame:
    """Every part number with its family, the family's size, and how many others it is linked to.

    Two part numbers are linked when a search for one returned the other. A
    family holds all that links connect, and is named for its smallest part
    number. Case does not matter; missing and blank part numbers are ignored.
    """
    shared_root(offers.sparkSession)
    pairs = offers.select(_named("part").alias("u"), _named("listed_part").alias("v")).distinct().checkpoint()
    parts = pairs.select(F.explode(F.array("u", "v")).alias("part")).where("part IS NOT NULL").distinct()
    links = pairs.where("u <> v")
    links = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
    linked = links.groupBy(F.col("u").alias("part")).agg(F.count("*").alias("linked_parts"))
    placed = parts.join(family_heads(links), "part", "left").withColumn("family", F.coalesce("family", "part"))
    sizes = placed.groupBy("family").agg(F.count("*").alias("family_size"))
    return placed.join(sizes, "family").join(linked, "part", "left").select(
        "part", "family", "family_size", F.coalesce("linked_parts", F.lit(0).cast("long")).alias("linked_parts")
    )
