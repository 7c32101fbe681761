"""Connected components of a graph of links, by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.session import new_work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (columns ``a``, ``b``) can reach: ``node``, ``root``.

    Each pass ties every node's greater neighbours to the smallest one, then every
    node to its own smallest neighbour, until nothing moves. No node gathers a list,
    so a node with very many links is aggregated before the shuffle like any other.
    Passes are stored in the shared folder and number about the logarithm of the
    longest chain.
    """
    spark, folder = links.sparkSession, new_work_dir(links.sparkSession, "components")
    links.select("a", "b").write.parquet(f"{folder}/links")  # read twice, and often costly to find
    links = spark.read.parquet(f"{folder}/links")
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    step, before = 0, None
    while True:
        edges.write.parquet(f"{folder}/{step}")
        edges = spark.read.parquet(f"{folder}/{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before, step = now, step + 1
        # u > v in every row. Large star: the neighbours above u go to the smallest of u and its neighbours.
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Small star: u and its neighbours below go to the smallest of these.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        edges = small.where("u <> v").distinct()
    roots = edges.groupBy("u").agg(F.min("v").alias("root"))
    return nodes.join(roots, nodes["node"] == roots["u"], "left").select("node", F.coalesce("root", "node").alias("root"))
