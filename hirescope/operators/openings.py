"""Which postings advertise the same opening.

One opening is often posted again: under a new id, with a word of the title changed, or
with company and place spelled otherwise. Two postings are linked when company and real
place agree and their titles share at least four fifths of their words; an opening is
what links connect.

Most titles are short, and two alike ones then differ by one or two words: leave out up
to a fifth of each title's words in every way, and two titles are alike exactly if some
rest is equal and large enough beside what was left out. Titles with the same rest need
no comparison of each pair: if any two of them are alike, both are alike to the one
that lost the fewest words, so links to that one keep everything connected. A company
with a great many postings thus costs no more than many small ones. For titles of 15
words and more there would be too many rests; these are joined on their rarest words
and compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.operators.cleaning import first_arrival
from hirescope.operators.components import connected_components
from hirescope.operators.places import find_places
from hirescope.operators.similarity import jaccard, title_words
from hirescope.schema import conform_raw
from hirescope.sources.versions import replace_table

#: Titles are alike if at least this many fifths of their words are common to both.
FIFTHS = 4
#: Words from which titles are joined by their rarest words, and the fewest that a title alike to one of these has.
LONG_TITLE = 15
NEAR_LONG = LONG_TITLE * FIFTHS // 5


def long_words(title: str | Column) -> Column:
    """A title's distinct lower-cased words of two or more characters, in order."""
    return F.array_sort(F.filter(title_words(title), lambda w: F.length(w) > 1))


def _rests() -> Column:
    """A title's words without none, one or two of them (no more than a fifth): number left out and rest."""
    size, words = F.size("words"), F.col("words")
    some = lambda out, rest: F.struct(F.lit(out).alias("out"), rest.alias("rest"))
    places = F.sequence(F.lit(0), size - 1)
    one = F.transform(places, lambda i: some(1, F.filter(words, lambda w, k: k != i)))
    two = F.flatten(
        F.transform(places, lambda i: F.transform(F.filter(places, lambda j: j > i), lambda j: some(2, F.filter(words, lambda w, k: (k != i) & (k != j)))))
    )
    none = F.array(some(0, words))
    return F.when(size >= 10, F.concat(none, one, two)).when(size >= 5, F.concat(none, one)).otherwise(none)


def _short_links(titles: DataFrame) -> DataFrame:
    """Links among titles of fewer than ``LONG_TITLE`` words, by equal rests."""
    rests = titles.where(F.size("words") < LONG_TITLE).select("node", "company", "city", "country", F.explode(_rests()).alias("r"))
    rests = rests.select("node", F.col("r.out").alias("out"), F.struct("company", "city", "country", "r.rest").alias("rest"))
    fewest = rests.groupBy("rest").agg(F.min(F.struct("out", "node")).alias("first"), F.count("*").alias("titles")).where("titles > 1")
    alike = 5 * F.size("rest.rest") >= FIFTHS * (F.size("rest.rest") + F.col("out") + F.col("first.out"))
    return rests.join(fewest, "rest").where(alike).select(F.col("node").alias("a"), F.col("first.node").alias("b"))


def _long_links(titles: DataFrame) -> DataFrame:
    """Links of titles with ``LONG_TITLE`` or more words.

    Of two alike titles each has one of its ``size - least + 1`` rarest words in common
    with the other, where ``least`` is the fewest words that they may share.
    """
    near = titles.where(F.size("words") >= NEAR_LONG)
    words = near.select("node", F.explode("words").alias("word"))
    rarity = words.groupBy("word").agg(F.count("*").alias("times"))
    ranked = words.join(rarity, "word").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("times", "word"))).alias("ranked"))
    size = F.size("words")
    kept = size - F.ceil(FIFTHS * size / 5).cast("int") + 1
    rarest = near.join(ranked, "node").select("*", F.explode(F.slice("ranked", F.lit(1), kept)["word"]).alias("word"))
    key = F.struct("company", "city", "country", "word")
    a = rarest.where(size >= LONG_TITLE).select(F.col("node").alias("a"), F.col("words").alias("words_a"), key.alias("key"))
    b = rarest.select(F.col("node").alias("b"), F.col("words").alias("words_b"), key.alias("key"))
    alike = 5 * F.size(F.array_intersect("words_a", "words_b")) >= FIFTHS * F.size(F.array_union("words_a", "words_b"))
    return a.join(b, "key").where("a <> b").where(alike).select("a", "b")


def distinct_openings(raw: DataFrame, place_names: DataFrame, work_dir: str) -> DataFrame:
    """``job_id, opening_id, postings``: the opening that each posting advertises, and its size.

    An opening is named by the id of its first posting. Postings without company, title or
    a word of two characters are openings of their own. ``work_dir`` takes what is stored
    between the steps.
    """
    firsts = first_arrival(conform_raw(raw).where("job_id IS NOT NULL"), "job_id", ["ingest_seq"])
    places = find_places(firsts, place_names)
    postings = replace_table(
        firsts.join(places, "location", "left").select(
            "job_id", "ingest_seq", F.rtrim(F.lower("company")).alias("company"), "city", "country", long_words("job_title").alias("words")
        ),
        f"{work_dir}/postings",
    )
    named = postings.where(F.col("company").isNotNull() & (F.size("words") > 0))
    group = F.struct("company", "city", "country", "words").alias("title")
    titles = replace_table(named.groupBy(group).agg(F.min("ingest_seq").alias("node")), f"{work_dir}/titles")
    apart = titles.select("node", "title.*")
    roots = connected_components(_short_links(apart).union(_long_links(apart)).where("a <> b").distinct())
    opening = titles.join(roots, "node", "left").select("title", F.coalesce("root", "node").alias("first"))
    of_posting = postings.select("job_id", "ingest_seq", group).join(opening, "title", "left")
    members = of_posting.select("job_id", "ingest_seq", F.coalesce("first", "ingest_seq").alias("first"))
    openings = members.groupBy("first").agg(F.min_by("job_id", "ingest_seq").alias("opening_id"), F.count("*").alias("postings"))
    return members.join(openings, "first").select("job_id", "opening_id", "postings")
