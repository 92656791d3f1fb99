"""What quality filters remove alone, after others, and on average over all orders.

The filters applied so far are a set, so every order of the filters is a path
through the lattice of sets, from none of them to all. What a filter removes
depends only on the set before it: documents are counted once for each edge of
the lattice, and each order, and each filter's share over all orders, is read
from those counts.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierscope.llm.tables import WORD_GAP, read_table

EDGES = "before int, filter int, orders bigint, steps array<struct<filter_order:string,step:int>>"


def path_counts(n: int) -> tuple[list[int], list[int]]:
    """For each set of ``n`` filters, the orders that reach it and those that lead on from it to all filters."""
    reaching, leaving = [1] + [0] * (2**n - 1), [0] * (2**n - 1) + [1]
    for state in range(2**n):
        for after in (state | 1 << f for f in range(n) if not state >> f & 1):
            reaching[after] += reaching[state]
    for state in reversed(range(2**n)):
        leaving[state] += sum(leaving[state | 1 << f] for f in range(n) if not state >> f & 1)
    return reaching, leaving


def lattice_edges(names: list[str]) -> list[tuple]:
    """Each edge as (set before, filter, orders that use it, their steps there)."""
    reaching, leaving = path_counts(len(names))
    steps: dict[tuple[int, int], list[tuple[str, int]]] = {}
    for order in permutations(range(len(names))):
        before = 0
        for step, f in enumerate(order, 1):
            steps.setdefault((before, f), []).append(("".join(names[x] for x in order), step))
            before |= 1 << f
    return [(before, f, reaching[before] * leaving[before | 1 << f], at) for (before, f), at in steps.items()]


def default_rules() -> dict[str, Column]:
    """Conditions under which a text fails, on ``body``, its ``n_words`` and its ``n_distinct`` words."""
    capitals = F.regexp_count("body", F.lit("[A-Z]"))
    return {
        "A": F.col("n_words") < 100,
        "B": 100 * F.col("n_distinct") < 80 * F.col("n_words"),
        "C": 100 * capitals > 10 * F.length("body"),
        "D": F.col("body").rlike(r"[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Documents, good ones and toxic ones by ``part`` (the language) and by the set of filters that they fail.

    Bit i of ``fails`` is the i-th rule; the bit after the last rule is set
    where a document with a smaller id has the same text. Equal texts shrink to
    one row a task before they meet, however many there are.
    """
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("body"))
    rows = rows.withColumn("words", F.array_remove(F.split("body", WORD_GAP), ""))
    rows = rows.withColumns({"n_words": F.size("words"), "n_distinct": F.size(F.array_distinct("words"))})
    fails = sum((F.when(rule, 1 << i).otherwise(0) for i, rule in enumerate(rules.values())), F.lit(0))
    rows = rows.select("doc_id", "part", fails.alias("fails"), F.unhex(F.sha2("body", 256)).alias("digest"))
    flags = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    rows = rows.join(flags, F.col("doc_id") == F.col("labelled"), "left")
    n = F.count("*")
    same_id = rows.groupBy("doc_id", "digest", "part", "fails").agg(
        n.alias("docs"), *((n * F.coalesce(F.max(x), F.lit(0))).alias(x) for x in ("good", "toxic"))
    )
    sums = ("docs", "good", "toxic")
    texts = same_id.groupBy("digest", "part", "fails").agg(
        F.min(F.struct("doc_id", *sums)).alias("first"), *(F.sum(x).alias(x) for x in sums)
    )
    earliest = F.min(F.struct("first.doc_id")).over(Window.partitionBy("digest"))
    is_first = F.struct("first.doc_id") == earliest
    own = [F.when(is_first, F.col(f"first.{x}")).otherwise(0) for x in sums]
    groups = F.array(
        F.struct("fails", *(x.alias(name) for x, name in zip(own, sums))),
        F.struct((F.col("fails") + (1 << len(rules))).alias("fails"), *((F.col(name) - x).alias(name) for x, name in zip(own, sums))),
    )
    split = texts.withColumn("groups", groups).select("part", F.explode("groups").alias("group")).select("part", "group.*")
    return split.groupBy("part", "fails").agg(*(F.sum(x).alias(x) for x in sums))


def audit_orders(counts: DataFrame, names: list[str]) -> DataFrame:
    """One row for each part, order of the filters and step, from counts by the set of filters failed."""
    failed = counts.withColumn("before", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(names) - 1))))
    failed = failed.withColumn("filter", F.explode(F.sequence(F.lit(0), F.lit(len(names) - 1))))
    bit = F.call_function("shiftleft", F.lit(1), F.col("filter"))
    passed, hit = F.col("fails").bitwiseAND(F.col("before")) == 0, F.col("fails").bitwiseAND(bit) != 0

    def total(value: str, where: Column) -> Column:
        return F.sum(F.when(where, F.col(value)).otherwise(0))

    removals = failed.where(F.col("before").bitwiseAND(bit) == 0).groupBy("part", "before", "filter").agg(
        total("docs", passed & ~hit).alias("kept"),
        total("docs", passed & hit).alias("removed"),
        total("docs", ~passed & hit).alias("redundant"),
        total("docs", F.col("fails") == bit).alias("unique_fails"),
        total("good", passed & hit).alias("good_lost"),
        total("toxic", passed & hit).alias("toxic_lost"),
    )
    edges = counts.sparkSession.createDataFrame(lattice_edges(names), EDGES)  # n * 2^(n-1) rows for n filters
    weighed = removals.join(F.broadcast(edges), ["before", "filter"])
    shapley = F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "filter"))
    steps = weighed.withColumn("shapley", shapley).withColumn("at", F.explode("steps"))
    figures = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return steps.select("part", "at.filter_order", "at.step", *figures)


def audit_filters(docs: DataFrame, labels: DataFrame, rules: dict[str, Column] | None = None, repeats: str = "E") -> DataFrame:
    """What each filter removes at each step of every order, for each language.

    Filters are the ``rules`` and, named ``repeats``, one for texts that a
    document with a smaller id has too. ``kept`` and ``removed`` count
    documents after and at the step, ``redundant`` those that fail its filter
    but went earlier, ``unique_fails`` those that fail no other filter, and
    ``shapley`` is what the filter removes, summed over all orders.

    A null text is an empty one and a null language the part ''. A null id is
    smaller than all others; rows that share an id and a text repeat each
    other no more than one row does. Of several labels for an id, the highest
    count. An empty table gives no rows. Other columns are not read.
    """
    rules = default_rules() if rules is None else rules
    return audit_orders(failure_counts(docs, labels, rules), [*rules, repeats])


def filter_orders_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
