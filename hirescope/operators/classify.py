"""Classifiers learned from reviewers' labels: relevance, role family and seniority.

Labels come from ``posting_reviews``: exact repeated reviews count once, and
each posting's label is the value most reviewers gave it. Features come only
from the cleaned posting itself: the words and word pairs of its title
and every unordered pair of its words (hashed, so no vocabulary is collected
to the driver), the words of its
employment type, and the two flags. The model is a Spark ML logistic
regression, trained on the labeled postings outside a held-out quarter chosen
by a hash of the job id, and scored on every cleaned posting.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.session import checkpoint_root

WORD_PATTERN = r"[^\p{L}\p{Nd}]+"
HASH_FEATURES = 1 << 14
HOLDOUT_BUCKETS = 4
# Labeled rows per training partition: each L-BFGS step is one Spark job, so
# a small labeled set trains fastest in few tasks and a large one spreads out.
ROWS_PER_TRAINING_PARTITION = 100_000


@dataclass
class Trained:
    """A fitted pipeline, its held-out accuracy and the labeled rows it was judged on."""

    model: PipelineModel
    accuracy: float
    holdout_size: int


def majority_labels(reviews: DataFrame, jobs: DataFrame, label: str) -> DataFrame:
    """``job_id, label``: the most frequent non-null value of ``label`` per reviewed posting.

    Exact repeated reviews count once; reviews of unknown ids are ignored.
    Ties go to the larger value, so the choice is deterministic.
    """
    known = jobs.select("job_id").filter(F.col("job_id").isNotNull())
    votes = (
        reviews.distinct()
        .filter(F.col(label).isNotNull())
        .join(known, "job_id", "left_semi")
        .groupBy("job_id", label)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return votes.groupBy("job_id").agg(F.max_by(label, F.struct("n", label)).alias("label"))


def word_pairs(words: F.Column) -> F.Column:
    """Every unordered pair of distinct title words, as "a|b" with a < b.

    Pairs let a linear model weigh combinations such as an intern word with
    a sales word, which single words cannot express.
    """
    w = F.array_sort(F.array_distinct(words))
    return F.flatten(
        F.transform(w, lambda x, i: F.transform(F.slice(w, i + 2, F.size(w)), lambda y: F.concat(x, F.lit("|"), y)))
    )


def features(jobs: DataFrame, *keep: str) -> DataFrame:
    """The cleaned postings with the text inputs the feature pipeline reads, and the columns ``keep``."""
    words = F.filter(F.split(F.lower(F.coalesce("title", F.lit(""))), WORD_PATTERN), lambda x: x != "")
    return jobs.select(
        "job_id",
        *keep,
        words.alias("words"),
        word_pairs(words).alias("pairs"),
        F.coalesce("employment_type", F.lit("")).alias("type_text"),
        F.col("is_internship").cast("double").alias("f_internship"),
        F.col("is_remote").cast("double").alias("f_remote"),
    )


def _stages(label_indexer: StringIndexer | None) -> list:
    stages = [
        RegexTokenizer(inputCol="type_text", outputCol="type_words", pattern=WORD_PATTERN, toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf_words", numFeatures=HASH_FEATURES),
        HashingTF(inputCol="pairs", outputCol="tf_pairs", numFeatures=HASH_FEATURES),
        HashingTF(inputCol="type_words", outputCol="tf_type", numFeatures=1 << 10),
        VectorAssembler(inputCols=["tf_words", "tf_pairs", "tf_type", "f_internship", "f_remote"], outputCol="features"),
    ]
    if label_indexer is not None:
        stages.append(label_indexer)
    stages.append(LogisticRegression(featuresCol="features", labelCol="y", maxIter=30, regParam=0.01, tol=1e-5))
    return stages


def _holdout() -> F.Column:
    return F.pmod(F.xxhash64("job_id"), F.lit(HOLDOUT_BUCKETS)) == 0


def train(jobs: DataFrame, labels: DataFrame, categorical: bool) -> Trained:
    """Fit on labeled postings outside the held-out quarter and measure accuracy inside it."""
    checkpoint_root(jobs.sparkSession)
    data = features(jobs.join(labels, "job_id"), "label")
    if categorical:
        indexer = StringIndexer(inputCol="label", outputCol="y", stringOrderType="alphabetAsc")
    else:
        data = data.withColumn("y", F.col("label").cast("double"))
        indexer = None
    held = _holdout()
    training = data.filter(~held).checkpoint(eager=True)
    rows = training.count()
    training = training.coalesce(max(1, math.ceil(rows / ROWS_PER_TRAINING_PARTITION)))
    model = Pipeline(stages=_stages(indexer)).fit(training)
    if categorical:
        # A held-out label never seen in training gets its own index and counts as a miss. The
        # model was fitted without that index, so it never predicts it.
        model.stages[-2].setHandleInvalid("keep")
    judged = model.transform(data.filter(held))
    score = judged.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == F.col("y")).alias("hits")
    ).first()
    n = int(score["n"] or 0)
    return Trained(model, (score["hits"] / n) if n else float("nan"), n)


def relevance_scores(jobs: DataFrame, trained: Trained) -> DataFrame:
    """``job_id, relevance_score, is_relevant`` for every cleaned posting with an id."""
    scored = trained.model.transform(features(jobs.filter(F.col("job_id").isNotNull())))
    p = vector_to_array("probability")[1]
    return scored.select("job_id", p.alias("relevance_score"), (p >= 0.5).alias("is_relevant"))


def class_scores(jobs: DataFrame, trained: Trained, name: str) -> DataFrame:
    """``job_id, <name>, confidence``: the most probable class and its probability."""
    scored = trained.model.transform(features(jobs.filter(F.col("job_id").isNotNull())))
    labels = trained.model.stages[-2].labelsArray[0]
    decode = IndexToString(inputCol="prediction", outputCol=name, labels=labels)
    probs = vector_to_array("probability")
    return decode.transform(scored).select("job_id", name, F.array_max(probs).alias("confidence"))
