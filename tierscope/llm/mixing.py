"""Mix sources to target weights with whole copies of documents.

A source's target over its size is how often each of its documents should
appear, mostly a fraction. Pivotal rounding turns the fractions into whole
copies: of two documents with a fraction each, one passes words of its share
to the other until one of them is all in or all out. The direction is random
such that every document keeps its expected share, and no words are lost, so
a source's total stays at its target up to the one fraction that is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierscope.llm.tables import WORD_GAP, read_table, stored, with_total_before

WEIGHTS = (5, 2, 1)
TOTAL_PERCENT = 150
MAX_COPIES = 2
SEED = 17
#: Documents settled together in one node of the reduction tree.
FAN_IN = 64
#: A document is long when it has more than this many times the mean size of its source.
LONG = 3
#: Shares are whole numbers of this part of a word, so passing them on loses nothing.
PARTS = 1 << 20

ITEM = "struct<size:bigint,doc_id:bigint,source:string,source_size:bigint,target:double,whole:bigint,share:bigint>"


def word_count(text: Column) -> Column:
    return F.size(F.filter(F.split(F.coalesce(text, F.lit("")), WORD_GAP), lambda w: w != "")).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source, its size and the words to take from it.

    Sources share the total by weight. One that would pass ``MAX_COPIES`` times
    its size stops there and the others share its excess, until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    ranked = with_total_before(totals, F.col("source").asc_nulls_last(), F.lit(1), "rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in WEIGHTS]), (F.col("rank") % len(WEIGHTS) + 1).cast("int"))
    ranked = stored(ranked.withColumn("weight", weight), "source-weights")
    most = MAX_COPIES * F.col("source_size")
    total = (ranked.agg(F.sum("source_size")).first()[0] or 0) * TOTAL_PERCENT / 100
    level, full = 0.0, -1
    while True:
        at_most = most <= F.col("weight") * level
        n, held, weights = ranked.agg(
            F.count_if(at_most),
            F.coalesce(F.sum(F.when(at_most, most)), F.lit(0)),
            F.coalesce(F.sum(F.when(~at_most, F.col("weight"))), F.lit(0.0)),
        ).first()
        if n == full or not weights:
            break
        full, level = n, (total - held) / weights
    return ranked.select(
        F.col("source").alias("of_source"),
        "source_size",
        "n_docs",
        F.least(most.cast("double"), F.col("weight") * level).alias("target"),
    )


def _pass_words(node: Column) -> Column:
    """Settle a node's documents in turn; leaves at most one with a fraction."""

    def settle(state: Column, new: Column) -> Column:
        old = state["open"]
        to_old = F.least(old["size"] * PARTS - old["share"], new["share"])
        to_new = F.least(old["share"], new["size"] * PARTS - new["share"])
        draw = F.shiftrightunsigned(F.xxhash64(old["doc_id"], new["doc_id"], F.lit(SEED)), 11) / float(1 << 53)
        # The chance of each direction is in proportion to the other's step, which keeps expected shares.
        moved = F.when(draw * (to_old + to_new) < to_new, to_old).otherwise(-to_new)
        old_share, new_share = old["share"] + moved, new["share"] - moved
        old_open = (old_share > 0) & (old_share < old["size"] * PARTS)
        after_old, after_new = old.withField("share", old_share), new.withField("share", new_share)
        return F.when(old.isNull(), F.struct(new.alias("open"), state["settled"].alias("settled"))).otherwise(
            F.struct(
                F.when(old_open, after_old).otherwise(after_new).alias("open"),
                F.concat(state["settled"], F.array(F.when(old_open, after_new).otherwise(after_old))).alias("settled"),
            )
        )

    start = F.struct(F.lit(None).cast(ITEM).alias("open"), F.array().cast(f"array<{ITEM}>").alias("settled"))
    return F.aggregate(node, start, settle)


def _whole_copies(items: DataFrame, copies: Column) -> DataFrame:
    """Round ``copies`` of every document to whole ones, keeping each source's words but for one fraction.

    Rounding runs up a tree: documents meet in groups of about ``FAN_IN``, each
    group passes one fraction on, and those meet again, so a source of any size
    spreads over all tasks.
    """
    items = items.withColumns(
        {
            "whole": F.floor(copies),
            "share": F.floor((copies - F.floor(copies)) * F.col("size") * PARTS),
        }
    ).select("size", "doc_id", "source", "source_size", "target", "whole", "share")
    items = stored(items, "shares")
    is_open = (F.col("share") > 0) & (F.col("share") < F.col("size") * PARTS)
    rows = items.where(~is_open)
    counts = stored(
        items.where(is_open)
        .groupBy(F.col("source").alias("in_source"))
        .agg(F.ceil(F.count("*") / FAN_IN).alias("nodes")),
        "source-nodes",
    )
    leaf = F.pmod(F.xxhash64("doc_id", F.lit(SEED)), "nodes")
    waiting = (
        items.where(is_open)
        .join(counts, F.col("source").eqNullSafe(F.col("in_source")))
        .select(leaf.alias("node"), F.struct(*items.columns).alias("item"))
    )
    nodes = counts.agg(F.max("nodes")).first()[0]
    while nodes:
        met = waiting.groupBy(F.col("item.source").alias("source"), "node").agg(
            F.sort_array(F.collect_list("item"), asc=False).alias("items")
        )
        met = stored(met.select("node", _pass_words(F.col("items")).alias("state")), "rounded")
        rows = rows.unionByName(met.select(F.explode("state.settled").alias("item")).select("item.*"))
        waiting = met.select(F.floor(F.col("node") / FAN_IN).alias("node"), F.col("state.open").alias("item"))
        nodes = 0 if nodes == 1 else -(-nodes // FAN_IN)
    rows = rows.unionByName(waiting.select("item.*"))
    # The fraction left at the top goes to the nearer whole copy.
    extra = (2 * F.col("share") >= F.col("size") * PARTS).cast("long")
    return rows.withColumn("copies", F.col("whole") + F.when(F.col("size") > 0, extra).otherwise(0)).withColumn(
        "taken", F.col("size") * F.col("copies")
    )


def mix_sources(docs: DataFrame) -> DataFrame:
    """How many words the mix takes of every document, and its source's target.

    Documents far longer than their source's mean are settled first; the others
    then share what is left of the target, so the last fraction of a source is
    always one of a short document. All draws are hashes of ids, so reruns
    agree.

    Documents without words, among them null texts, take nothing. Documents
    without a source form one source, ranked last. Rows with equal ids are
    mixed as separate documents. Only ``doc_id``, ``text`` and ``source`` are
    read, so other columns cannot clash.
    """
    size = word_count(F.col("text")).alias("size")
    sizes = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", size), "sizes")
    targets = source_targets(sizes)
    items = sizes.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
    is_long = F.col("size") * F.col("n_docs") > LONG * F.col("source_size")
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    long_rows = stored(_whole_copies(items.where(is_long), copies), "long-copies")
    spent = long_rows.groupBy(F.col("source").alias("spent_in")).agg(
        F.sum("taken").alias("long_taken"), F.sum("size").alias("long_size")
    )
    left = F.col("target") - F.coalesce("long_taken", F.lit(0))
    size_left = F.col("source_size") - F.coalesce("long_size", F.lit(0))
    copies_left = F.when(size_left > 0, F.greatest(F.lit(0.0), F.least(F.lit(float(MAX_COPIES)), left / size_left)))
    others = items.where(~is_long).join(spent, F.col("source").eqNullSafe(F.col("spent_in")), "left")
    rows = long_rows.unionByName(_whole_copies(others, F.coalesce(copies_left, F.lit(0.0))))
    return rows.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def mix_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    return mix_sources(read_table(spark, folder, "documents"))
