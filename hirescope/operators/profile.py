"""How well the search profile finds what reviewers call relevant, and what it misses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.columns import has_all_words, phrase_match, phrase_words
from hirescope.operators.openings import long_words


def labeled_postings(jobs: DataFrame, reviews: DataFrame) -> DataFrame:
    """``job_id, title, relevant`` of postings with a verdict: relevant if more reviews say so than not.

    Exact repeats of a review count once.
    """
    votes = reviews.distinct().where("relevant IS NOT NULL").groupBy("job_id")
    verdicts = votes.agg((F.count_if("relevant") > F.count_if(~F.col("relevant"))).alias("relevant"))
    return jobs.select("job_id", "title").join(verdicts, "job_id")


def profile_quality(jobs: DataFrame, reviews: DataFrame, phrases: Sequence[tuple[int, str]]) -> DataFrame:
    """Precision and recall of each phrase and, with null id, of the whole profile.

    ``phrase_id, phrase, labeled_matches, relevant_matches, only_here, precision, recall``;
    ``only_here`` counts relevant postings that no other phrase finds.
    """
    spark = jobs.sparkSession
    wanted = spark.createDataFrame([(i, p, phrase_words(p)) for i, p in phrases], "phrase_id long, phrase string, words array<string>")
    labeled, title = labeled_postings(jobs, reviews), F.lower("title")
    found = labeled.join(F.broadcast(wanted.where(F.size("words") > 0)), has_all_words(title, F.col("words")))
    # The profile is a phrase of its own that matches what any phrase matches.
    matches = found.groupBy("job_id").agg(F.first("relevant").alias("relevant"), F.collect_list("phrase_id").alias("ids"))
    single = F.size("ids") == 1
    rows = matches.select(
        "relevant", F.explode(F.concat("ids", F.array(F.lit(None).cast("long")))).alias("phrase_id"), single.alias("single")
    )
    relevant = F.col("relevant")
    counts = rows.groupBy("phrase_id").agg(
        F.count("*").alias("labeled_matches"),
        F.count_if(relevant).alias("relevant_matches"),
        F.count_if(relevant & (F.col("single") | F.col("phrase_id").isNull())).alias("only_here"),
    )
    everything = spark.createDataFrame([(None, None)], "phrase_id long, phrase string")
    all_relevant = labeled.agg(F.count_if("relevant").alias("all_relevant"))
    listed = wanted.select("phrase_id", "phrase").union(everything).withColumnRenamed("phrase_id", "id")
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return (
        listed.join(counts, F.col("id").eqNullSafe(F.col("phrase_id")), "left")
        .crossJoin(F.broadcast(all_relevant))  # one row
        .select(F.col("id").alias("phrase_id"), "phrase", count("labeled_matches"), count("relevant_matches"), count("only_here"), "all_relevant")
        .withColumn("precision", F.try_divide("relevant_matches", "labeled_matches"))
        .withColumn("recall", F.try_divide("relevant_matches", "all_relevant"))
        .drop("all_relevant")
    )


def _pairs() -> Column:
    """Every two of the sorted ``words``, the smaller first."""
    after = lambda w, i: F.transform(F.slice("words", i + 2, F.size("words")), lambda v: F.struct(w.alias("word_a"), v.alias("word_b")))
    return F.explode(F.flatten(F.transform("words", after))).alias("pair")


def phrase_suggestions(jobs: DataFrame, reviews: DataFrame, phrases: Sequence[str]) -> DataFrame:
    """Word pairs that find relevant postings which no phrase matches.

    ``word_a, word_b, missed_found, labeled_found, relevant_found, precision, postings``.
    The pairs come from the titles of missed postings alone; all postings are then counted
    for these pairs, each distinct set of title words once.
    """
    missed = F.col("relevant") & ~phrase_match("title", phrases)
    labeled = labeled_postings(jobs, reviews).select(long_words("title").alias("words"), "relevant", missed.alias("missed"))
    judged = labeled.groupBy("words").agg(
        F.count("*").alias("labeled"), F.count_if("relevant").alias("relevant"), F.count_if("missed").alias("missed")
    )
    pairs = judged.select("*", _pairs()).groupBy("pair").agg(
        F.sum("missed").alias("missed_found"), F.sum("labeled").alias("labeled_found"), F.sum("relevant").alias("relevant_found")
    ).where("missed_found > 0")
    titles = jobs.select(long_words("title").alias("words")).groupBy("words").agg(F.count("*").alias("titles"))
    postings = titles.select("titles", _pairs()).join(pairs.select("pair"), "pair", "left_semi").groupBy("pair").agg(F.sum("titles").alias("postings"))
    return pairs.join(postings, "pair").select(
        "pair.*", "missed_found", "labeled_found", "relevant_found", (F.col("relevant_found") / F.col("labeled_found")).alias("precision"), "postings"
    )
