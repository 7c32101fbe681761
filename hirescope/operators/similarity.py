"""Near-duplicate titles within a company, found by an exact similarity join.

Two titles of one company are near duplicates when the Jaccard index of
their word sets reaches a threshold ``t``. Comparing every pair of a
company's titles is quadratic in its title count, and one staffing agency
may hold a large share of all postings, so candidates come from prefix
filtering instead: order each title's words from rarest to most common
within its company and keep the first ``|x| - ceil(t*|x|) + 1`` of them.
Two sets with Jaccard at least ``t`` always share a word in those prefixes,
so an equi-join on (company, prefix word) finds every qualifying pair, and
the length filter ``t*|x| <= |y| <= |x|/t`` prunes more. Each candidate is
then verified with the exact index. Rare words make small join groups, so
the candidates stay close to the true pairs.

Two titles may meet at several words. The rarest word that they share is in both
prefixes, so a pair counts only there, and is found once without comparing pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.operators.cleaning import with_jobs

WORD_SPLIT = r"[^\p{L}\p{Nd}]+"
_EPS = 1e-9


def title_words(title: str | F.Column) -> F.Column:
    """Distinct lower-cased words of a title, split on every non-letter, non-digit character."""
    col = F.col(title) if isinstance(title, str) else title
    return F.array_distinct(F.filter(F.split(F.lower(col), WORD_SPLIT), lambda x: x != ""))


def jaccard(a: F.Column, b: F.Column) -> F.Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def near_duplicate_titles(jobs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``company, title_a, title_b, similarity`` for every qualifying pair, title_a < title_b."""
    titles = (
        jobs.filter(F.col("company").isNotNull() & F.col("title").isNotNull())
        .select("company", "title")
        .distinct()
        .select("company", "title", title_words("title").alias("words"))
        .filter(F.size("words") > 0)
    )
    tokens = titles.select("company", "title", F.explode("words").alias("w"))
    freq = tokens.groupBy("company", "w").agg(F.count(F.lit(1)).alias("df"))
    ordered = (
        tokens.join(freq, ["company", "w"])
        .groupBy("company", "title")
        .agg(F.array_sort(F.collect_list(F.struct("df", "w"))).alias("ranked"))
        .select("company", "title", F.transform("ranked", lambda x: x["w"]).alias("words"))
    )
    n = F.size("words")
    prefix_len = n - F.ceil(F.lit(threshold) * n - F.lit(_EPS)) + 1
    probes = ordered.select("company", "title", "words", F.explode(F.slice("words", 1, prefix_len)).alias("p"))
    a = probes.alias("a")
    b = probes.alias("b")
    size_a, size_b = F.size(F.col("a.words")), F.size(F.col("b.words"))
    cond = (
        (F.col("a.company") == F.col("b.company"))
        & (F.col("a.p") == F.col("b.p"))
        & (F.col("a.title") < F.col("b.title"))
        & (size_b >= F.lit(threshold) * size_a - F.lit(_EPS))
        & (size_a >= F.lit(threshold) * size_b - F.lit(_EPS))
        & (F.col("a.p") == F.get(F.array_intersect("a.words", "b.words"), 0))
    )
    pairs = a.join(b, cond).select(
        F.col("a.company").alias("company"),
        F.col("a.title").alias("title_a"),
        F.col("b.title").alias("title_b"),
        F.col("a.words").alias("wa"),
        F.col("b.words").alias("wb"),
    )
    scored = pairs.withColumn("similarity", jaccard(F.col("wa"), F.col("wb")))
    return scored.filter(F.col("similarity") >= F.lit(threshold) - F.lit(_EPS)).select(
        "company", "title_a", "title_b", "similarity"
    )


# Check SQL (DuckDB): the same pairs by comparing every two titles of a company.
NEAR_DUPLICATE_TITLES_SQL = with_jobs("""
WITH t AS (
  SELECT DISTINCT company, title,
         list_distinct(list_filter(regexp_split_to_array(lower(title), '[^\\p{L}\\p{Nd}]+'),
                                   lambda x: x <> '')) AS words
  FROM jobs WHERE company IS NOT NULL AND title IS NOT NULL),
s AS (SELECT * FROM t WHERE len(words) > 0)
SELECT a.company, a.title AS title_a, b.title AS title_b,
       len(list_intersect(a.words, b.words)) / len(list_distinct(list_concat(a.words, b.words))) AS similarity
FROM s a JOIN s b ON a.company = b.company AND a.title < b.title
WHERE len(list_intersect(a.words, b.words)) / len(list_distinct(list_concat(a.words, b.words))) >= 0.8 - 1e-9
""")
