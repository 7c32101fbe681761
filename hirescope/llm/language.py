"""Language identification with a convolutional network over bytes.

The network reads windows of a fixed number of bytes: filters of several widths
slide over them, each filter keeps its highest response, and a softmax layer names
the language. It is trained with numpy on a bounded sample of labelled texts and
then applied to every window of every whole text; a text gets the language with
the highest mean probability.

Letters are lower-cased first. A null text or one without a letter is ``und`` with
score 0, and so is every text when no text has a label. Labels that are null teach
nothing. Repeated rows get the same answer; an empty table gives no rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.llm.words import id_bucket, map_texts, texts_of
from hirescope.session import table_path

UNDETERMINED = "und"
WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Labelled texts that the network learns from, one window of each, dealt evenly to the languages.
TRAINING_TEXTS = 8000
EPOCHS = 4
#: Parts of each language that training texts are picked from, so that no task ranks a whole language.
STRATA = 32
BATCH = 64


class ByteNetwork(NamedTuple):
    """Filters by width (offset, byte, filter), their biases, and the softmax layer."""

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each filter's highest response in each window, and all its responses."""
        best, every = [], []
        for taps in self.filters:
            span = windows.shape[1] - len(taps) + 1
            out = taps[0][windows[:, :span]]
            for i in range(1, len(taps)):
                out += taps[i][windows[:, i : i + span]]
            best.append(out.max(1))
            every.append(out)
        return np.concatenate(best, 1), every

    def pair_tables(self) -> list[list[np.ndarray]]:
        """The filters as tables of byte pairs, with a last single byte for odd widths."""
        pairs = [[(t[i][:, None] + t[i + 1][None]).reshape(-1, t.shape[2]) for i in range(0, len(t) - 1, 2)] for t in self.filters]
        return [p + [t[-1]] * (len(t) % 2) for p, t in zip(pairs, self.filters)]

    def probabilities(self, hidden: np.ndarray) -> np.ndarray:
        logits = np.maximum(hidden + self.bias, 0) @ self.dense + self.dense_bias
        odds = np.exp(logits - logits.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)


def highest_responses(tables: list[list[np.ndarray]], windows: np.ndarray) -> np.ndarray:
    """What ``ByteNetwork.responses`` gives first, with half the lookups."""
    pairs = windows[:, :-1].astype(np.int64) << 8 | windows[:, 1:]
    best = []
    for parts in tables:
        width = sum(2 if len(p) > 256 else 1 for p in parts)
        span = windows.shape[1] - width + 1
        out = None
        for i, part in enumerate(parts):
            symbols = pairs if len(part) > 256 else windows
            found = part.take(symbols[:, 2 * i : 2 * i + span], 0)
            out = found if out is None else np.add(out, found, out=out)
        best.append(out.max(1))
    return np.concatenate(best, 1)


def cut_windows(texts: pa.Array, size: int = WINDOW_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Windows that cover all bytes of all texts, zero-padded, and how many each text has."""
    texts = pc.utf8_lower(texts)
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts)]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    step = size - max(WIDTHS) + 1  # every run of bytes that a filter spans lies in some window
    counts = np.maximum(-(-(lengths - size) // step) + 1, 1)
    text = np.repeat(np.arange(len(counts)), counts)
    at = (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * step
    at = np.minimum(at, np.maximum(lengths[text] - size, 0))
    inside = at[:, None] + np.arange(size)
    there = inside < lengths[text][:, None]
    padded = np.append(raw, np.uint8(0))
    return padded[np.where(there, inside + starts[text][:, None], len(raw))], counts


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], seed: int = 0) -> ByteNetwork:
    """Fit the network to labelled windows by adaptive gradient descent."""
    rng = np.random.default_rng(seed)
    filters = [rng.normal(0, 0.3 / w, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    for taps in filters:
        taps[:, 0] = 0  # padding
    n = FILTERS * len(WIDTHS)
    net = ByteNetwork(languages, filters, np.zeros(n, np.float32), rng.normal(0, 0.2, (n, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    weights = [*filters, net.bias, net.dense, net.dense_bias]
    squares = [np.full_like(w, 1e-3) for w in weights]
    for _ in range(EPOCHS):
        order = rng.permutation(len(windows))
        for rows in np.split(order, range(BATCH, len(order), BATCH)):
            x = windows[rows]
            hidden, out = net.responses(x)
            active = np.maximum(hidden + net.bias, 0)
            error = net.probabilities(hidden)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error /= len(rows)
            back = (error @ net.dense.T) * (active > 0)
            slopes = []
            for i, taps in enumerate(filters):
                own, slope = back[:, i * FILTERS : (i + 1) * FILTERS], np.zeros_like(taps)
                place = out[i].argmax(1)  # only the highest response of a filter learns
                for tap in range(len(taps)):
                    np.add.at(slope[tap], (np.take_along_axis(x, place + tap, 1), np.arange(FILTERS)[None]), own)
                slope[:, 0] = 0
                slopes.append(slope)
            slopes += [back.sum(0), active.T @ error, error.sum(0)]
            for w, g, s in zip(weights, slopes, squares):
                s += g * g
                w -= 0.05 * g / np.sqrt(s)
    return net


def learn_languages(labelled: DataFrame, texts: int = TRAINING_TEXTS, seed: int = 0) -> ByteNetwork | None:
    """Train on at most ``texts`` rows of ``lang`` and ``text``; None without a labelled text.

    Every language gives as many rows, picked by a hash of the text, and of each
    row one window from a place that the hash picks too.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text")
    languages = sorted(r[0] for r in known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(texts // 10).collect())
    if not languages:
        return None
    pick = F.xxhash64("text", F.lit(seed))
    room = F.greatest(F.length("text") - WINDOW_BYTES, F.lit(0)) + 1
    per_language = texts // len(languages)
    strata = min(STRATA, per_language)
    part = Window.partitionBy("lang", F.pmod("pick", F.lit(strata))).orderBy("pick", "text")
    sample = (
        known.where(F.col("lang").isin(languages))
        .select("lang", pick.alias("pick"), F.substring("text", (F.pmod(pick, room) + 1).cast("int"), F.lit(WINDOW_BYTES)).alias("text"))
        .withColumn("rank", F.row_number().over(part))
        .where(F.col("rank") <= per_language // strata)
        .select("lang", "text")
        .toPandas()
    )
    cut, counts = cut_windows(pa.array(sample["text"], pa.large_string()))
    labels = np.searchsorted(languages, sample["lang"].to_numpy(str))
    return train(cut[np.cumsum(counts) - counts], labels, languages, seed)


def identify(docs: DataFrame, net: ByteNetwork | None, keep: list[str], only_texts: bool = False) -> DataFrame:
    """The columns ``keep`` with ``lang_pred`` and ``score`` of each whole text (``only_texts``: see :func:`map_texts`)."""
    tables: list = []  # made by each task, as they are much larger than the network

    def measure(part: pa.RecordBatch) -> dict[str, np.ndarray | pa.Array]:
        texts = texts_of(part.column("text"))
        lettered = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
        if net is None:
            return {"lang_pred": pa.array([UNDETERMINED] * len(texts)), "score": np.zeros(len(texts))}
        tables[:] = tables or net.pair_tables()
        windows, counts = cut_windows(texts)
        few = range(0, len(windows), 16)  # so that the responses stay in the processor's cache
        odds = np.concatenate([net.probabilities(highest_responses(tables, windows[i : i + 16])) for i in few])
        mean = np.add.reduceat(odds, np.cumsum(counts) - counts, axis=0) / counts[:, None]
        names = np.array([*net.languages, UNDETERMINED])
        return {
            "lang_pred": pa.array(names[np.where(lettered, mean.argmax(1), len(names) - 1)]),
            "score": np.where(lettered, np.minimum(mean.max(1), 1), 0.0),
        }

    return map_texts(docs, measure, "lang_pred string, score double", keep, only_texts)


def withheld(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from training, to measure accuracy on it."""
    return id_bucket(doc_id, 3) == 1


def identified_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labels."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    found = identify(docs, learn_languages(docs.where(~withheld())), ["doc_id"])
    return found.select("doc_id", withheld().alias("held_out"), "lang_pred", "score")
