"""URL filter: explicit rules first, then a tree of path templates per host.

A path's segments lead down the host's tree. A segment keeps a branch of its own
only if it has enough labelled pages and their labels differ clearly from the
parent's, however small its share of the pages; variable segments such as numbers, and branches that are
statistically alike, fall together into one wildcard. What is left are templates,
each with its labelled pages, and a template whose share of good pages, smoothed
towards that of all pages, is too low is blocked.

The tree goes as deep as the paths do. Everything is a DataFrame expression. Pages with a null url or one without ``://``
have an empty host and path and share one template; pages without a label only do
not count in shares. Repeated rows are judged alike; an empty table gives no rows.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.session import new_work_dir, table_path

WILDCARD = "*"
#: Labelled pages that a branch of its own or a blocked template needs.
BRANCH_LABELS = 5
#: Standard errors by which a branch's share of bad pages must differ from its parent's.
BRANCH_ERRORS = 1.96
#: Weight of the overall share in a template's, in labelled pages, and the least share of good pages.
SMOOTHING_PAGES = 20
LEAST_PURITY = 0.75


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a url; both empty if it has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    longest = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r))
    fits = [
        F.when(
            ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in longest
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule: string, verdict: string>")


def _settled(labelled: str, bad: str) -> Column:
    """Whether a node can never branch again: too few labelled pages, or all with the same label."""
    return (F.col(labelled) < BRANCH_LABELS) | (F.col(bad) == 0) | (F.col(bad) == F.col(labelled))


def add_templates(pages: DataFrame) -> DataFrame:
    """Add ``template`` to pages with ``host``, ``path`` and ``bad`` (1, 0 or null without a label).

    Each level is stored with the pages that reach it. Below a node that can never branch
    again all segments are wildcards, so its pages end there, however long their paths.
    """
    spark, folder = pages.sparkSession, new_work_dir(pages.sparkSession, "templates")
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    found, ended, level = pages.withColumns({"_segments": segments, "template": F.lit("")}), [], 0
    while True:
        found = found.withColumn("_segment", F.coalesce(F.get("_segments", F.lit(level)), F.lit("")))
        ended.append(found.where("_segment = ''").drop("_segments", "_segment"))
        if found.where("_segment <> ''").isEmpty():
            return reduce(DataFrame.unionByName, ended)
        counts = [F.count("bad").alias("labelled"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")]
        children = found.groupBy("host", "template", "_segment").agg(*counts)
        parents = children.groupBy("host", "template").agg(*(F.sum(c).alias(f"all_{c}") for c in ("labelled", "bad")))
        share = F.col("all_bad") / F.greatest("all_labelled", F.lit(1))
        error = F.sqrt(share * (1 - share) / F.greatest("labelled", F.lit(1)))
        apart = F.abs(F.col("bad") / F.greatest("labelled", F.lit(1)) - share) > BRANCH_ERRORS * error
        below = children.join(parents, ["host", "template"]).where("_segment <> ''").withColumn("_branches", (F.col("labelled") >= BRANCH_LABELS) & apart)
        own = below.where("_branches").select("host", "template", "_segment", F.col("_segment").alias("_own"), _settled("labelled", "bad").alias("_own_settled"))
        rest = below.where("NOT _branches").groupBy("host", "template").agg(*(F.sum(c).alias(c) for c in ("labelled", "bad")))
        open_rest = rest.where(~_settled("labelled", "bad")).select("host", "template", F.lit(False).alias("_rest_settled"))
        settled = F.coalesce("_own_settled", "_rest_settled", F.lit(True))
        branch = F.concat("template", F.lit("/"), F.coalesce("_own", F.lit(WILDCARD)))
        wildcards = F.repeat(F.lit(f"/{WILDCARD}"), F.size("_segments") - level - 1)
        deeper = found.where("_segment <> ''").join(own, ["host", "template", "_segment"], "left").join(open_rest, ["host", "template"], "left")
        deeper = deeper.withColumn("_settled", settled).withColumn("template", F.when(settled, F.concat(branch, wildcards)).otherwise(branch))
        deeper.drop("_own", "_own_settled", "_rest_settled", "_segment").write.parquet(f"{folder}/{level}")
        stored, level = spark.read.parquet(f"{folder}/{level}"), level + 1
        ended.append(stored.where("_settled").drop("_segments", "_settled"))
        found = stored.where("NOT _settled").drop("_settled")


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Judge ``page_id``, ``url`` and ``bad``: host, path, rule, verdict, template and its purity."""
    host, path = split_url(F.col("url"))
    split = add_templates(pages.select("page_id", host.alias("host"), path.alias("path"), "bad"))
    counts = split.groupBy("host", "template").agg(F.count("bad").alias("labelled"), F.coalesce(F.sum("bad"), F.lit(0)).alias("spoilt"))
    overall = pages.agg(F.avg("bad")).first()[0] or 0.0
    smoothed = (F.col("spoilt") + SMOOTHING_PAGES * overall) / (F.col("labelled") + SMOOTHING_PAGES)
    purity = counts.select("host", "template", "labelled", (1 - smoothed).alias("purity"))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    verdict = F.coalesce(F.col("_rule.verdict"), F.when((F.col("purity") < LEAST_PURITY) & (F.col("labelled") >= BRANCH_LABELS), "block").otherwise("allow"))
    return (
        split.join(purity, ["host", "template"], "left")
        .withColumn("_rule", rule)
        .select("page_id", "host", "path", F.col("_rule.rule").alias("rule"), verdict.alias("verdict"), "template", "purity")
    )


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's verdict; a page is labelled through the document whose number its path ends in."""
    pages = spark.read.parquet(table_path(sf_dir, "pages")).select("page_id", "url")
    labels = spark.read.parquet(table_path(sf_dir, "labels")).groupBy("doc_id").agg((1 - F.min("quality")).alias("bad"))
    number = F.expr("try_cast(regexp_extract(url, '/([0-9]+)(?:[.]html)?/?(?:[?#].*)?$', 1) AS bigint)")
    return judge_pages(pages.withColumn("doc_id", number).join(labels, "doc_id", "left"))
