"""Search of posting titles by relevance, answered from a stored index.

The index has one row for each word of each title, in the order of the words, so a search
reads only the files that hold its words; a very common word spreads over several files.
Every row carries what its score and the result need, so one table is the whole index and a
reader never meets two versions of it. Relevance is the BM25 measure: rare words count more,
repeats count less each time, and long titles are marked down.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.operators.similarity import WORD_SPLIT, title_words

#: How soon repeats of a word stop counting, and how much a title's length matters.
REPEATS, LENGTH = 1.2, 0.75
#: Rows of the index in one file, about; a task sorts one file.
FILE_ROWS = 1_000_000


def title_index(jobs: DataFrame) -> DataFrame:
    """One row per word and title: the word's ``times`` in it and the title's ``length`` in words.

    ``titles`` and ``mean_length`` describe all titles, those without a word included.
    Postings without a title are left out.
    """
    words = F.filter(F.split(F.lower("title"), WORD_SPLIT), lambda w: w != "")
    titled = jobs.where("title IS NOT NULL").select("ingest_seq", "job_id", "title", "company", "posted_date", words.alias("words"))
    different = F.sum(F.size(F.array_distinct("words")))
    titles, mean_length, rows = titled.agg(F.count("*"), F.avg(F.size("words")), different).first()
    word = F.explode(F.array_distinct("words")).alias("word")
    entries = titled.select("*", F.size("words").alias("length"), word).withColumn(
        "times", F.size(F.filter("words", lambda w: w == F.col("word")))
    )
    return (
        entries.drop("words")
        .withColumns({"titles": F.lit(titles).cast("long"), "mean_length": F.lit(mean_length).cast("double")})
        .repartitionByRange((rows or 0) // FILE_ROWS + 1, "word", "ingest_seq")
        .sortWithinPartitions("word", "ingest_seq")
    )


def search_titles(index: DataFrame, texts: Sequence[tuple[int, str]], limit: int = 20) -> DataFrame:
    """The ``limit`` most relevant postings for each search text, given with its id.

    ``phrase_id, rank, job_id, title, company, posted_date, score``. Equal scores: newest
    first, then first arrival. Titles with none of a text's words are never listed, and
    letter case does not matter. The texts are what people type, so their words become
    literals of the plan and skip files of the index.
    """
    asked = index.sparkSession.createDataFrame(list(texts), "phrase_id long, phrase string")
    asked = asked.select("phrase_id", F.explode(title_words("phrase")).alias("word"))
    words = sorted({r["word"] for r in asked.collect()})
    entries = index.where(F.col("word").isin(words))
    holding = entries.groupBy("word").agg(F.count("*").alias("holding"))
    rarity = F.log(1 + (F.col("titles") - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    marked_down = REPEATS * (1 - LENGTH + LENGTH * F.col("length") / F.col("mean_length"))
    part = rarity * (REPEATS + 1) * F.col("times") / (F.col("times") + marked_down)
    found = (
        entries.select("word", "ingest_seq", "posted_date", "times", "length", "titles", "mean_length")
        .join(F.broadcast(asked.join(holding, "word")), "word")  # a row for each word asked for
        .select("phrase_id", "ingest_seq", "posted_date", part.alias("part"))
        # A file holds few words, so a title's parts hardly ever meet before they are dealt out.
        .repartition("phrase_id", "ingest_seq")
        .groupBy("phrase_id", "ingest_seq")
        .agg(F.round(F.sum("part"), 6).alias("score"), F.first("posted_date").alias("posted_date"))
    )
    best = Window.partitionBy("phrase_id").orderBy(F.desc("score"), F.desc_nulls_last("posted_date"), "ingest_seq")
    top = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit).drop("posted_date")
    seqs = F.broadcast(top.select("ingest_seq").distinct())  # at most ``limit`` for each text
    shown = entries.join(seqs, "ingest_seq", "left_semi").select("ingest_seq", "job_id", "title", "company", "posted_date")
    return top.join(shown.dropDuplicates(["ingest_seq"]), "ingest_seq").select(
        "phrase_id", "rank", "job_id", "title", "company", "posted_date", "score"
    )
