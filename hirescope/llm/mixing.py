"""Mixing of sources to target weights by budgets in a tree.

The sources form a tree, here text form, language, source. A token budget goes down
the tree in proportion to the weights. A node that has fewer tokens than its part
gives the rest to its siblings, and only what none of them can take goes back to the
level above. Each leaf fills its budget from seeded epochs: whole passes over its
documents, then the first documents of one more pass in seeded order.

Everything is a DataFrame expression. The last pass ends at a hash value, found by
counting tokens in small hash ranges, so no source is ever sorted as a whole and no
text is moved for it. Null levels form a node of their own; null and empty texts hold
no tokens and only come with whole passes; repeated rows are separate documents that
are taken together. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.session import new_work_dir, table_path

#: Documents in one hash range of a leaf.
RANGE_DOCUMENTS = 1000
#: Leaves up to which their budgets are broadcast; more are joined by a shuffle.
BROADCAST_LEAVES = 10_000
LONG_FORM_CHARS = 5000


def document_levels() -> list[Column]:
    """Text form, language and source of a document, from the root of the tree down."""
    return [F.when(F.length("text") >= LONG_FORM_CHARS, "long form").otherwise("short form"), F.col("lang"), F.col("source")]


def count_words(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def split_budget(leaves: DataFrame, depth: int, total: Column, weights: Mapping[str, float]) -> DataFrame:
    """Add ``budget`` to leaves with ``l0`` ... and ``room``, the tokens they can give at most."""
    budgets = leaves.select(F.lit(1).alias("_one")).distinct().select(total.cast("double").alias("budget"))
    of_node = F.create_map(*(F.lit(x) for item in weights.items() for x in item)) if weights else None
    for level in range(depth):
        parent, node = [f"l{i}" for i in range(level)], f"l{level}"
        weight = F.coalesce(of_node[F.col(node)], F.lit(1.0)) if weights else F.lit(1.0)
        nodes = leaves.groupBy(*parent, node).agg(F.sum("room").cast("double").alias("room")).withColumn("weight", weight)
        same = [F.col(f"n.{c}").eqNullSafe(F.col(f"b.{c}")) for c in parent]
        nodes = nodes.alias("n").join(budgets.alias("b"), on=same or None, how="inner").select("n.*", "b.budget")
        siblings = Window.partitionBy(*parent).orderBy(F.col("room") / F.col("weight"), node)
        filled = F.sum("room").over(siblings.rowsBetween(Window.unboundedPreceding, -1))
        waiting = F.sum("weight").over(siblings.rowsBetween(0, Window.unboundedFollowing))
        # Tokens per weight if all siblings with less room are full; the highest is the one that holds.
        nodes = nodes.withColumn("rate", (F.col("budget") - F.coalesce(filled, F.lit(0.0))) / waiting)
        rate = F.max("rate").over(Window.partitionBy(*parent))
        budgets = nodes.select(*parent, node, F.least("room", F.col("weight") * rate).alias("budget"))
    return budgets


def mix(
    docs: DataFrame,
    levels: list[Column],
    weights: Mapping[str, float] | None = None,
    share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Take ``share`` of all tokens of ``docs`` by the weights of the tree's nodes (1 if not named).

    Returns the columns of ``docs`` and ``mix_epoch``, the pass that a row comes from;
    no document is taken more than ``max_epochs`` times.
    """
    spark, folder, depth = docs.sparkSession, new_work_dir(docs.sparkSession, "mixing"), len(levels)
    path = [f"l{i}" for i in range(depth)]
    place = F.struct(*(level.cast("string").alias(p) for level, p in zip(levels, path)))
    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    order = F.shiftrightunsigned(key, 1).cast("double") / 2.0**63
    # Whole rows in one column, whatever the names of theirs.
    rows = docs.select(F.struct("*").alias("row"), place.alias("_place"), order.alias("_order"), count_words("text").alias("tokens"))
    rows.select("_place.*", "_order", "tokens").write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    leaves = counts.groupBy(*path).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("documents"))
    leaves = leaves.withColumn("room", F.col("tokens") * max_epochs)
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    budgets = split_budget(leaves, depth, F.lit(float(total * share)), weights or {})
    same = lambda a, b: [F.col(f"{a}.{p}").eqNullSafe(F.col(f"{b}.{p}")) for p in path]
    whole = F.floor(F.col("budget") / F.greatest("tokens", F.lit(1)) + 1e-9)
    plan = leaves.alias("a").join(budgets.alias("b"), same("a", "b")).select("a.*", "b.budget")
    plan = plan.withColumn("whole", whole).withColumn("rest", F.col("budget") - F.col("whole") * F.col("tokens"))
    plan.write.parquet(f"{folder}/plan")
    plan = spark.read.parquet(f"{folder}/plan")
    small = plan.count() <= BROADCAST_LEAVES
    plan = F.broadcast(plan) if small else plan
    # The hash range in which the last pass ends, then the exact place in it.
    ranges = F.floor(F.col("_order") * F.ceil(F.col("documents") / RANGE_DOCUMENTS))
    ranged = counts.alias("c").join(plan.alias("p"), same("c", "p")).where("rest >= 1").select("c.*", "p.rest", ranges.alias("range"))
    in_range = ranged.groupBy(*path, "range", "rest").agg(F.sum("tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.partitionBy(*path).orderBy("range")) - F.col("tokens")
    last = in_range.withColumn("before", before).where("before < rest AND before + tokens >= rest").select(*path, "range", "before")
    there = ranged.alias("r").join(last.alias("l"), [*same("r", "l"), F.col("r.range") == F.col("l.range")]).select("r.*", "l.before")
    until = F.sum("tokens").over(Window.partitionBy(*path).orderBy("_order")) + F.col("before")
    ends = there.withColumn("until", until).where("until >= rest").groupBy(*path).agg(F.min("_order").alias("end"))
    ends = F.broadcast(ends) if small else ends
    chosen = rows.drop("tokens").alias("d").join(plan.alias("p"), [F.col(f"d._place.{p}").eqNullSafe(F.col(f"p.{p}")) for p in path])
    chosen = chosen.join(ends.alias("e"), [F.col(f"d._place.{p}").eqNullSafe(F.col(f"e.{p}")) for p in path], "left")
    passes = F.col("whole") + F.when(F.col("_order") <= F.col("end"), 1).otherwise(0)
    epochs = F.when(passes > 0, F.sequence(F.lit(0), (passes - 1).cast("int")))
    return chosen.select("d.row", F.explode(epochs).alias("mix_epoch")).select("row.*", "mix_epoch")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """As many tokens as the corpus has, with all branches of the tree weighing the same.

    Scarce branches are repeated up to four times; plentiful ones are cut.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return mix(docs, document_levels(), max_epochs=4).select("doc_id", "lang", "source", "n_chars", "mix_epoch")
