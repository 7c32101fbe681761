"""Language-model scores from a probabilistic suffix tree over words.

The tree predicts each word of a text from the longest run of words before it that the
tree keeps. A run (a context) is kept only if the words that follow it diverge from what
the next shorter context predicts by more than chance explains, so the data decides how
far back the tree looks. Counts are smoothed towards the shorter context's prediction, and at the
root stand the counts of single words plus one, with one more word for all unknown ones.
That root alone is the base score.

The tree grows with the corpus, so no machine holds it. Blocks of documents send their
distinct pairs of context and next word to buckets, which add them up, test the contexts
and answer each block with the counts that it asked for. Each pass goes one word further
back, and only behind contexts that were kept; passes end when none is. A bucket has all words
that follow a context, except for very frequent contexts: these are spread over the
buckets and kept without a test. Texts are split into words once; all passes read the
hashes of these where they lie, and what a pass exchanges is removed from disk when it ends.
Once longer contexts can change less than half of the tokens, the others are settled: later
passes go on from the sums of these and from the state of the open ones.

A text is its words, A-Z lower-cased, and an end; no context reaches over the start of a text. A null
text is empty: it has the end only. Repeated rows all keep their row. Without training
texts every word has the same chance. An empty table gives no rows. Extra columns are left out.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.packed import bucket_of, ddl_of, squeeze, unsqueeze
from hirescope.llm.words import hash_words, id_bucket, split_words, sum_by_text, texts_of
from hirescope.session import dealt_checkpoint, new_work_dir, shuffles_removed, table_path

#: Times that a context must occur in training texts, and times from which it is kept and spread over buckets.
LEAST, CROWDED = 8, 1 << 20
#: A context that occurs n times is followed by about n to this power different words; so much weighs the shorter context's prediction.
SMOOTHING = 0.85
#: Bytes of text in a block, about, and buckets for each block.
BLOCK_BYTES, BUCKETS = 6 << 20, 1
#: Parts in which a pass over most of the tokens asks, so that less lies on disk at once.
PARTS = 2

_APART, _GRAM = np.uint64(1 << 63), np.uint64((1 << 40) - 1)
_SETTLED = -1  # stands as depth of what settle() tells
_ASKED = pa.schema({"bucket": pa.int64(), "block": pa.int64(), "contexts": pa.binary(), "sizes": pa.binary(), "grams": pa.binary(), "times": pa.binary(), "expected": pa.binary()})
_ANSWERS = pa.schema({"depth": pa.int64(), "bucket": pa.int64(), "block": pa.int64(), "counts": pa.binary(), "tokens": pa.int64(), "words": pa.int64(), "kept": pa.int64()})


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of two hashes, in order."""
    x = (a * np.uint64(0x9E3779B97F4A7C15)) ^ b
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values in order, a place of each, and which of them stands at each place."""
    order = np.argsort(values)
    found = values[order]
    first = np.append(True, found[1:] != found[:-1]) if len(found) else np.empty(0, bool)
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(first) - 1
    return found[first], order[first], which


def smoothed(times: np.ndarray, followed: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Chance of a word that came ``times`` of the times a context was followed by any."""
    weight = np.maximum(followed, 1) ** SMOOTHING
    return (times + weight * shorter) / (followed + weight)


class Tokens(NamedTuple):
    """The tokens of a block's texts, ends included, as hashes."""

    distinct: np.ndarray
    codes: np.ndarray  # the i-th token is distinct[codes[i]]
    per_text: np.ndarray
    train: np.ndarray  # whether each text is learned from


def tokens_of(texts: pa.Table) -> Tokens:
    """The tokens of texts, or of the row that :func:`stored` made of them."""
    if "text" not in texts.column_names:
        texts = opened(texts)
        (codes,), (distinct,), (per_text,) = (unsqueeze(texts.column(c), kind) for c, kind in (("codes", "<u4"), ("distinct", "<u8"), ("per_text", "<i8")))
        return Tokens(np.cumsum(distinct, dtype=np.uint64), codes, per_text, texts.column("train").combine_chunks().flatten().to_numpy(zero_copy_only=False))
    words = split_words(texts_of(texts.column("text")))
    hashes, end = (hash_words(w) for w in (words.distinct, pa.array([""])))
    stream = np.insert(hashes[words.codes] if len(words.codes) else np.empty(0, np.uint64), np.cumsum(words.per_text), end[0])
    return Tokens(*np.unique(stream, return_inverse=True), words.per_text + 1, texts.column("train").to_numpy())


def stored(doc_id: pa.Array, text: pa.Array, train: pa.Array) -> bytes:
    """A block's texts as one row of packed tokens."""
    tokens = tokens_of(pa.table({"text": text, "train": train}))
    packed = {"codes": tokens.codes.astype("<u4"), "distinct": np.diff(tokens.distinct, prepend=np.uint64(0)), "per_text": tokens.per_text.astype("<i8")}
    row = {c: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for c, x in (("doc_id", doc_id), ("train", train))}
    row = pa.table(row | {c: pa.array([squeeze(x)], pa.binary()) for c, x in packed.items()})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, row.schema) as stream:
        stream.write_table(row)
    return sink.getvalue().to_pybytes()


stored.__annotations__ = {"doc_id": pa.Array, "text": pa.Array, "train": pa.Array, "return": pa.Scalar}  # Spark reads these as types


def opened(texts: pa.Table) -> pa.Table:
    """The row that :func:`stored` packed."""
    return pa.ipc.open_stream(texts.column("tokens")[0].as_buffer()).read_all()


class Totals(NamedTuple):
    """Tokens and distinct words of the training texts."""

    tokens: int
    words: int


class Asked(NamedTuple):
    """Distinct grams of one depth in a block, in the order in which they are asked for and answered."""

    one: np.ndarray  # a place of each gram among all
    which: np.ndarray  # the gram at each place
    contexts: np.ndarray  # 0 for those spread over the buckets
    grams: np.ndarray  # what tells each gram from others of its context
    bucket: np.ndarray


def _keys(grams: np.ndarray, contexts: np.ndarray, followed: np.ndarray, depth: int) -> np.ndarray:
    """Keys that sort grams by bucket and context: a bit for grams that are not spread, 23 bits of the context, 40 of the gram."""
    spread = (followed >= CROWDED) | (depth == 0)
    return np.where(spread, grams >> np.uint64(1), _APART | (contexts >> np.uint64(1) & ~_GRAM) | grams >> np.uint64(24))


def in_order(grams: np.ndarray, contexts: np.ndarray, followed: np.ndarray, depth: int, buckets: int) -> Asked:
    """Distinct grams by bucket and context. The order depends on the block's texts only, so answers need not repeat the grams."""
    keys, one, which = _distinct(_keys(grams, contexts, followed, depth))
    apart = keys >= _APART
    sent = np.where(apart, keys & _GRAM, keys)
    return Asked(one, which, np.where(apart, contexts[one], np.uint64(0)), sent, bucket_of(keys & ~_GRAM, 2 * buckets))


class Scored(NamedTuple):
    """The tokens of a block's texts, as far as the tree is known."""

    per_text: np.ndarray
    train: np.ndarray
    sums: np.ndarray  # for each text: known words, log10 chance at the root, and that of tokens settled in an earlier pass
    chance: np.ndarray  # each token's chance after the longest context, 1 for those settled earlier
    open_: np.ndarray  # tokens whose next longer context may be in the tree
    contexts: np.ndarray  # these contexts
    grams: np.ndarray  # with the token
    followed: np.ndarray  # times that the context occurs


def follow(texts: pa.Table, answers: pa.Table, depth: int, totals: Totals, buckets: int) -> Scored:
    """Score the texts with contexts shorter than ``depth``, and find those of that length to ask for.

    This starts from what :func:`settle` left, if that is among the answers.
    """
    distinct, codes, per_text, train = tokens_of(texts)
    stream = distinct[codes]
    answers = answers.sort_by([("depth", "ascending"), ("bucket", "ascending")])

    def look_up(back: int, grams: np.ndarray, contexts: np.ndarray, followed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each gram was counted, and whether its context is in the tree."""
        told = unsqueeze(answers.filter(pc.field("depth") == back).column("counts"), "<i8")
        found = np.concatenate([np.empty(0, np.int64), *told])[in_order(grams, contexts, followed, back, buckets).which]
        return found >> 1, (found & 1).astype(bool)

    settled = unsqueeze(answers.filter(pc.field("depth") == _SETTLED).column("counts"), "<i8")
    if settled:
        (start,), sums, open_, followed, chances = settled
        sums, open_, chance = sums.view("<f8").reshape(3, -1), np.cumsum(open_), np.ones(len(stream))
        chance[open_] = chances.view("<f8")
        contexts = np.zeros(len(open_), np.uint64)
        for back in range(1, start + 1):
            contexts = _mixed(contexts, stream[open_ - back])
        grams = _mixed(contexts, stream[open_])
    else:
        start, none = 0, np.zeros(len(distinct), np.uint64)
        grams = _mixed(none, distinct)
        times = look_up(0, grams, none, none)[0] if depth else np.zeros(len(distinct), np.int64)
        root = (times + 1) / (totals.tokens + totals.words + 1)
        sums = np.stack([*(sum_by_text(x[codes], per_text) for x in (times > 0, np.log10(root))), np.zeros(len(per_text))])
        open_, times, chance, grams = np.arange(len(stream)), times[codes], root[codes], grams[codes]
        contexts, followed = np.zeros(len(stream), np.uint64), np.ones(len(stream), np.int64)
    place = np.arange(len(stream)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    for back in range(start, depth):
        if back:
            found, kept = look_up(back, grams, contexts, followed)
            times = np.zeros(len(stream), np.int64)
            times[open_] = found
            open_, contexts = open_[kept], contexts[kept]
            chance[open_] = smoothed(found[kept], followed[kept], chance[open_])
        # A context occurs as often as its last word after the words before that.
        often = (place[open_] > back) & (times[open_ - 1] >= LEAST)
        open_, contexts = open_[often], contexts[often]
        followed = times[open_ - 1]
        contexts = _mixed(contexts, stream[open_ - back - 1])
        grams = _mixed(contexts, stream[open_])
    return Scored(per_text, train, sums, chance, open_, contexts, grams, followed)


def score_sums(s: Scored, chance: np.ndarray) -> np.ndarray:
    """The sums of each text, with the tokens of these chances settled."""
    return s.sums + np.stack([np.zeros(len(s.per_text))] * 2 + [sum_by_text(np.log10(chance), s.per_text)])


def settle(texts: pa.Table, answers: pa.Table, depth: int, totals: Totals, buckets: int) -> pa.Table:
    """Sums of the tokens that no longer context can change, and the state of the others, for passes from ``depth`` on."""
    if not texts.num_rows:
        return _ANSWERS.empty_table()
    s = follow(texts, answers, depth, totals, buckets)
    chance = s.chance.copy()
    chance[s.open_] = 1
    columns = (np.array([depth]), score_sums(s, chance).ravel(), np.diff(s.open_, prepend=0), s.followed, s.chance[s.open_])
    found = {"depth": np.full(len(columns), _SETTLED), "bucket": np.arange(len(columns)), "block": np.full(len(columns), texts.column("block")[0].as_py())}
    found["counts"] = pa.array([squeeze(x) for x in columns], pa.binary())
    return pa.table(found | {c: np.zeros(len(columns), np.int64) for c in ("tokens", "words", "kept")}, schema=_ANSWERS)


def ask(texts: pa.Table, answers: pa.Table, depth: int, totals: Totals, buckets: int, part: int = 0, parts: int = 1) -> pa.Table:
    """A block's distinct grams of one depth, with their times in its training texts, by bucket.

    Only those for every ``parts``-th bucket, from ``part`` on.
    """
    if not texts.num_rows:
        return _ASKED.empty_table()
    s = follow(texts, answers, depth, totals, buckets)
    if parts > 1:
        mine = bucket_of(_keys(s.grams, s.contexts, s.followed, depth) & ~_GRAM, 2 * buckets) % np.uint64(parts) == part
        s = s._replace(open_=s.open_[mine], contexts=s.contexts[mine], grams=s.grams[mine], followed=s.followed[mine])
    train = np.repeat(s.train, s.per_text)[s.open_]
    asked = in_order(s.grams, s.contexts, s.followed, depth, buckets)
    grams = asked.grams  # in ascending order, the steps between them take few bytes
    times = np.bincount(asked.which, train, len(asked.one)).astype("<u4")
    expected = s.chance[s.open_[asked.one]].astype("<f4")
    block, rows = texts.column("block")[0].as_py(), []
    edges = np.flatnonzero(np.diff(asked.bucket, prepend=-1, append=-1)) if len(grams) else np.empty(0, np.int64)
    for a, b in zip(edges, edges[1:]):
        # Each context stands once, with the number of its grams.
        first = np.flatnonzero(np.append(True, np.diff(asked.contexts[a:b]) != 0))
        sizes = np.diff(first, append=b - a).astype("<u4")
        columns = (asked.contexts[a:b][first], sizes, np.diff(grams[a:b], prepend=np.uint64(0)), times[a:b], expected[a:b])
        rows.append([int(asked.bucket[a]), block, *map(squeeze, columns)])
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows), _ASKED)], schema=_ASKED) if rows else _ASKED.empty_table()


def answer(table: pa.Table, depth: int) -> pa.Table:
    """Add up a bucket's grams, test their contexts, and tell each block the counts of its grams, in its order.

    The lowest bit of a count says whether the gram's context is in the tree. Counts that
    no block can use are 0.
    """
    parts = [np.cumsum(x, dtype=np.uint64) for x in unsqueeze(table.column("grams"), "<u8")]
    times, expected, sizes, contexts = (np.concatenate(unsqueeze(table.column(c), kind)) for c, kind in (("times", "<u4"), ("expected", "<f4"), ("sizes", "<u4"), ("contexts", "<u8")))
    contexts, grams = np.repeat(contexts, sizes), np.concatenate(parts)
    _, one, which = _distinct(np.where(contexts == 0, grams, _mixed(contexts, grams)))
    counts = np.rint(np.bincount(which, times)).astype(np.int64)
    context, of = np.unique(contexts[one], return_inverse=True)
    seen = counts > 0
    total = np.bincount(of, counts, len(context))
    # Each occurrence is predicted from the others, so what came by chance counts against the context.
    n, all_, shorter = counts[seen], total[of[seen]], expected[one][seen]
    with np.errstate(divide="ignore"):  # words of no context have nothing to compare with
        gain = np.bincount(of[seen], n * np.log(smoothed(n - 1, all_ - 1, shorter) / shorter), len(context))
    kept = (gain > np.log(np.maximum(total, 2))) | (context == 0)
    told = np.where(kept[of] | (counts >= LEAST), counts << 1 | kept[of], 0)[which]
    ends = np.cumsum([len(x) for x in parts])
    found = {"depth": np.full(len(parts), depth), "bucket": table.column("bucket"), "block": table.column("block")}
    found["counts"] = pa.array([squeeze(told[end - len(x) : end]) for x, end in zip(parts, ends)], pa.binary())
    for name, value in (("tokens", counts.sum()), ("words", seen.sum()), ("kept", kept.sum())):
        found[name] = np.zeros(len(parts), np.int64)
        found[name][0] = value
    return pa.table(found, schema=_ANSWERS)


def score_documents(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score all of ``doc_id``, ``text`` and ``train``, learning from rows with ``train`` set.

    ``doc_id, n_tokens, n_known, train_tokens, base_score, score``; scores are log10 probabilities.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "suffix-tree")
    with shuffles_removed(spark):
        blocks = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    buckets = BUCKETS * blocks
    kind = docs.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    totals, depth, answers, wide = Totals(0, 0), 0, [], True

    def asking(depth: int, totals: Totals, part: int, parts: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        return lambda table, answers: ask(table, answers, depth, totals, buckets, part, parts)

    def answering(depth: int) -> Callable[[pa.Table], pa.Table]:
        return lambda table: answer(table, depth)

    def settling(depth: int, totals: Totals) -> Callable[[pa.Table, pa.Table], pa.Table]:
        return lambda table, answers: settle(table, answers, depth, totals, buckets)

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        s = follow(table, answers, depth, totals, buckets)
        known, base, scores = score_sums(s, s.chance)
        ids = opened(table).column("doc_id").combine_chunks().flatten()
        columns = [ids, s.per_text, known.astype(np.int64), np.full(len(s.per_text), totals.tokens), base, scores]
        return pa.table(columns, ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    def packed(dealt: DataFrame) -> DataFrame:
        """One row of tokens for each block, made where its texts were dealt to."""
        return dealt.groupBy("block").agg(F.arrow_udf(stored, "binary")("doc_id", "text", "train").alias("tokens"))

    def read(*folders: str) -> DataFrame:
        return spark.read.schema(ddl_of(_ANSWERS)).parquet(*folders) if folders else spark.createDataFrame([], ddl_of(_ANSWERS))

    with shuffles_removed(spark):
        block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block")
        rows = docs.select("doc_id", "text", F.col("train").cast("boolean"), block)
        # Every pass reads these rows where they lie, and only answers move to them.
        texts = dealt_checkpoint(rows, blocks, "block", packed).groupBy("block")
        while True:
            told, parts = read(*answers).groupBy("block"), PARTS if depth and wide else 1
            answers.append(f"{folder}/depth={depth}")
            for part in range(parts):
                asked = texts.cogroup(told).applyInArrow(asking(depth, totals, part, parts), ddl_of(_ASKED))
                asked.groupBy("bucket").applyInArrow(answering(depth), ddl_of(_ANSWERS)).write.mode("append").parquet(answers[-1])
            tokens, words, kept = read(answers[-1]).agg(F.sum("tokens"), F.sum("words"), F.sum("kept")).first()
            if depth == 0:
                totals = Totals(tokens or 0, words or 0)
            depth += 1
            if not kept:
                break
            if wide and depth > 1 and 2 * tokens < totals.tokens:
                # Few tokens are left, so later passes need not go through the others again.
                wide, settled = False, f"{folder}/settled"
                texts.cogroup(read(*answers).groupBy("block")).applyInArrow(settling(depth, totals), ddl_of(_ANSWERS)).write.parquet(settled)
                answers = [settled]
        texts.cogroup(read(*answers).groupBy("block")).applyInArrow(score, result).write.parquet(f"{folder}/scores")
    return spark.read.schema(result).parquet(f"{folder}/scores")


def withheld(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training, to score it as unseen text."""
    return id_bucket(doc_id, 7) == 2


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents by a tree grown on six sevenths of them."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    scored = score_documents(docs.select("doc_id", "text", (~withheld()).alias("train")))
    return scored.select("doc_id", withheld().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
