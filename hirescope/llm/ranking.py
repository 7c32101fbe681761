"""Text quality learned from preferences between documents.

Under the Bradley-Terry model a document wins a comparison with odds that depend on
the difference of two scores. Pairs of a good and a bad labelled document teach the
weights of a linear score by logistic loss on their feature differences; the share
of bad documents then sets the score's quantile from which texts pass.

Null and empty texts have features too (no words) and so a score. Without labels of
both kinds every score is 0.5. Labels that are null or belong to no document teach
nothing; repeated labels count once each. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.fertility import count_repeated_lines, count_repeated_words
from hirescope.llm.words import id_bucket, map_texts, split_words, sum_by_text, texts_of
from hirescope.operators.numbering import number_rows
from hirescope.session import new_work_dir, table_path

#: Pairs of labelled documents to learn from, at least, and pairs of each document of the more frequent kind, at least.
TRAINING_PAIRS = 60_000
PAIRS_EACH = 2
#: The score at the quantile that parts good from bad.
PASS_SCORE = 0.3

_KINDS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".,;:?", "shout": b"!", "symbol": b"#*$%&|<>{}[]\\/~^_=+@"}
FEATURES = [*_KINDS, "length", "word_length", "variety", "repeated_words", "repeated_lines", "doubled"]


def _features(part: pa.RecordBatch) -> dict[str, np.ndarray]:
    texts = texts_of(part.column("text"))
    words = split_words(texts, lower=False)
    count = np.maximum(words.per_text, 1)
    raw = np.frombuffer("".join(words.distinct.to_pylist()).encode(), np.uint8)
    sizes = np.diff(np.frombuffer(words.distinct.buffers()[1], np.int32)[: len(words.distinct) + 1]) if len(words.distinct) else np.empty(0, int)
    letters = np.maximum(sum_by_text(sizes[words.codes], words.per_text), 1)
    found = {}
    for kind, members in _KINDS.items():
        is_kind = np.isin(np.arange(256), list(members))[raw]
        found[kind] = np.sqrt(sum_by_text(sum_by_text(is_kind, sizes)[words.codes], words.per_text) / letters)
    text = np.repeat(np.arange(len(texts)), words.per_text)
    distinct = np.bincount(np.unique(text * max(1, len(words.distinct)) + words.codes) // max(1, len(words.distinct)), minlength=len(texts))
    again = np.append(False, (words.codes[1:] == words.codes[:-1]) & (text[1:] == text[:-1]))[: len(text)]
    return found | {
        "length": np.log1p(words.per_text),
        "word_length": np.log(letters / count),
        "variety": np.log1p(distinct) / np.log1p(count),
        "repeated_words": np.sqrt(count_repeated_words(words.codes, words.per_text) / count),
        "repeated_lines": np.log1p(count_repeated_lines(texts)),
        "doubled": np.sqrt(sum_by_text(again, words.per_text) / count),
    }


def measure_features(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` with the features of each whole text."""
    return map_texts(docs, _features, ", ".join(f"{f} double" for f in FEATURES), keep)


class Ranking(NamedTuple):
    """Weights of the standardised features and their squares; ``cut`` is the score that passes."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float
    scale: float

    def raw_scores(self, features: np.ndarray) -> np.ndarray:
        z = np.clip((features - self.mean) / self.spread, -8, 8)
        return np.concatenate([z, z * z], 1) @ self.weights


def _slopes(difference: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivatives of the pairs' summed loss."""
    lost = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
    return difference.T @ lost, (difference * (lost * (1 - lost))[:, None]).T @ difference


def _minimised(slopes: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], size: int, pairs: int) -> np.ndarray:
    """Weights of the least mean loss, by Newton's method with a small penalty on large weights."""
    weights = np.zeros(size)
    for _ in range(25):
        slope, curve = slopes(weights)
        step = np.linalg.solve(curve / pairs + 1e-3 * np.eye(size), slope / pairs - 1e-3 * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_preferences(features: np.ndarray, good: np.ndarray, pairs: int = TRAINING_PAIRS, seed: int = 0) -> Ranking | None:
    """Fit the model to labelled rows in memory; None if all have the same label."""
    if good.all() or not good.any():
        return None
    rng = np.random.default_rng(seed)
    mean, spread = features.mean(0), features.std(0) + 1e-6
    z = np.clip((features - mean) / spread, -8, 8)
    z = np.concatenate([z, z * z], 1)
    difference = z[rng.choice(np.flatnonzero(good), pairs)] - z[rng.choice(np.flatnonzero(~good), pairs)]
    weights = _minimised(lambda w: _slopes(difference, w), z.shape[1], pairs)
    scores = z @ weights
    return Ranking(mean, spread, weights, float(np.quantile(scores, 1 - good.mean())), float(scores.std() + 1e-6))


def _standardised(mean: np.ndarray, spread: np.ndarray) -> list[Column]:
    z = [F.greatest(F.lit(-8.0), F.least(F.lit(8.0), (F.col(f) - float(m)) / float(s))) for f, m, s in zip(FEATURES, mean, spread)]
    return [*z, *(x * x for x in z)]


def _raw_score(ranking: Ranking) -> Column:
    total = F.lit(0.0)
    for z, weight in zip(_standardised(ranking.mean, ranking.spread), ranking.weights):
        total = total + z * float(weight)
    return total


def _pairs(known: DataFrame, goods: int, bads: int) -> DataFrame:
    """Differences between good and bad documents of ``good, doc_id, z``; every document is in one at least."""
    kinds = [number_rows(known.where(kind), [F.xxhash64("doc_id"), "doc_id", "z"], "number", start=0) for kind in ("good", "NOT good")]
    sign, many, few = (1.0, *kinds) if goods >= bads else (-1.0, *kinds[::-1])
    rounds = max(PAIRS_EACH, -(-TRAINING_PAIRS // max(goods, bads)))
    turn = F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))).alias("turn")
    many = many.select(F.col("z").alias("one"), "number", turn)
    many = many.select("one", ((F.col("number") + F.col("turn") * 7919) % min(goods, bads)).alias("number"))
    return many.join(few, "number").select(F.zip_with("one", "z", lambda x, y: (x - y) * sign).alias("difference"))


def learn_ranking(measured: DataFrame, labels: DataFrame) -> Ranking | None:
    """Fit to all labelled documents; None if all have the same label.

    Spark adds up the derivatives of each step, so the driver gets a few sums from each
    task. The cut is a quantile of all scores, exact to a millionth of the documents.
    """
    folder, size = new_work_dir(measured.sparkSession, "ranking-labels"), 2 * len(FEATURES)
    known = labels.where("quality IS NOT NULL").select("doc_id", (F.col("quality") == 1).alias("good"))
    measured.join(known, "doc_id").select("doc_id", "good", *FEATURES).write.parquet(f"{folder}/known")
    known = measured.sparkSession.read.parquet(f"{folder}/known")
    rows, goods, *moments = known.agg(F.count("good"), F.count_if("good"), *map(F.avg, FEATURES), *map(F.stddev_pop, FEATURES)).first()
    if goods in (0, rows):
        return None
    mean, spread = np.array(moments[: len(FEATURES)]), np.array(moments[len(FEATURES) :]) + 1e-6
    _pairs(known.select("doc_id", "good", F.array(*_standardised(mean, spread)).alias("z")), goods, rows - goods).write.parquet(f"{folder}/pairs")
    pairs = measured.sparkSession.read.parquet(f"{folder}/pairs")

    def slopes(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size + size * size)
            for batch in batches:
                slope, curve = _slopes(batch.column(0).flatten().to_numpy().reshape(-1, size), weights)
                total += np.append(slope, curve)
            yield pa.record_batch([pa.array([total])], ["sums"])

        total = np.sum([r["sums"] for r in pairs.mapInArrow(add_up, "sums array<double>").collect()], axis=0)
        return total[:size], total[size:].reshape(size, size)

    ranking = Ranking(mean, spread, _minimised(slopes, size, pairs.count()), 0.0, 1.0)
    raw, bads = _raw_score(ranking), rows - goods
    around = F.percentile_approx(raw, [(bads - 0.5) / rows, (bads + 0.5) / rows], 1_000_000)
    (below, above), scale = known.agg(around, F.stddev_pop(raw)).first()
    return ranking._replace(cut=below + (above - below) * goods / rows, scale=scale + 1e-6)


def score_column(ranking: Ranking | None) -> Column:
    """The score between 0 and 1 of measured rows, PASS_SCORE at the ranking's cut."""
    if ranking is None:
        return F.lit(0.5)
    shift = float(np.log(PASS_SCORE / (1 - PASS_SCORE)))
    return 1 / (1 + F.exp(-((_raw_score(ranking) - ranking.cut) / ranking.scale * 4 + shift)))


def withheld(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from training, to measure accuracy on it."""
    return id_bucket(doc_id, 5) == 0


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    stored = new_work_dir(spark, "ranking")
    measure_features(spark.read.parquet(table_path(sf_dir, "documents")), ["doc_id"]).write.parquet(stored)
    measured = spark.read.parquet(stored)
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    score = score_column(learn_ranking(measured, labels.where(~withheld())))
    scored = measured.select("doc_id", withheld().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= PASS_SCORE).cast("int"))
