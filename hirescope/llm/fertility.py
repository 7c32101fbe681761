"""Quality rules from how a public vocabulary takes a text apart.

A vocabulary learned on clean text spends few tokens on clean text of a language
it knows. Text that it must spell out (many tokens per character, many byte
fallbacks) or that repeats itself (low entropy of tokens) falls outside the band
that the texts of the same language, or else of the same script, keep to.

Per text: ``chars_per_token``, ``fallback_share`` (tokens that stand for single
bytes), ``token_entropy`` (bits per token over the text's own tokens, divided by
the most that as many tokens can have). Texts with a null or empty text have no
words and fail the base rules. A null language is judged by script. Repeated rows
are judged alike; an empty table gives no bands and no rows.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.tokens import WordEncoder
from hirescope.llm.words import map_texts, split_words, sum_by_text, texts_of
from hirescope.session import new_work_dir, table_path

VOCABULARY = "piece_bpe_32k.model"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: Scripts that tell texts apart where no language is given.
SCRIPTS = ("Latin", "Cyrillic", "Greek", "Arabic", "Hebrew", "Devanagari", "Han", "Hangul", "Thai")
MEASURES = "chars_per_token double, fallback_share double, token_entropy double, n_tokens long, script string"
#: A band reaches this many robust standard deviations to either side of the median.
BAND_WIDTH = 4.0
#: Short texts vary more: a band widens by the square root of 1 + SHORT_TOKENS / tokens.
SHORT_TOKENS = 100
#: Texts that a language needs for a band of its own, and how many languages get one.
BAND_TEXTS, BAND_LANGUAGES = 100, 1000
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@lru_cache(maxsize=1)
def _pieces(path: str) -> tuple[WordEncoder, np.ndarray]:
    """The word encoder of this Python process and which ids stand for single bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    is_byte = np.array([model.is_byte(i) for i in range(model.get_piece_size())])
    return WordEncoder(lambda words: model.encode(words, num_threads=1)), is_byte


def _duplicates(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def count_repeated_words(codes: np.ndarray, per_text: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Per text, the words inside ``window``-word windows that the text has twice or more."""
    text = np.repeat(np.arange(len(per_text)), per_text)
    if len(codes) < window:
        return np.zeros(len(per_text), np.int64)
    last = len(codes) - window + 1
    key = text[:last].astype(np.uint64)
    for i in range(window):
        key = (key ^ (key >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + codes[i : last + i].astype(np.uint64) + np.uint64(1)
    inside = text[:last] == text[window - 1 :]  # windows that lie in one text
    repeated = np.zeros(last, bool)
    repeated[inside] = _duplicates(key[inside])
    step = np.zeros(len(codes) + 1, np.int64)
    step[:last] += repeated
    step[window : window + last] -= repeated
    return sum_by_text(np.cumsum(step[:-1]) > 0, per_text)


def count_repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    lists = pc.split_pattern(texts, "\n")
    lines = lists.flatten().dictionary_encode()
    worded = pc.match_substring_regex(lines.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    codes = lines.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    real = worded[codes]
    kept = (text * len(worded) + codes)[real]
    return np.bincount(text[real], minlength=len(texts)) - np.bincount(np.unique(kept) // max(1, len(worded)), minlength=len(texts))


def token_entropy(ids: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    """Entropy of each text's tokens as a share of the highest for their number; 1 for up to one token."""
    text = np.repeat(np.arange(len(per_text)), per_text)
    keys = np.sort((text << 20) | ids)
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    times = np.diff(np.append(edges, len(keys)))
    spent = np.bincount(keys[edges] >> 20, weights=times * np.log2(times), minlength=len(per_text))
    most = np.log2(np.maximum(per_text, 2))
    return np.where(per_text > 1, (most - spent / np.maximum(per_text, 1)) / most, 1.0)


def measure_texts(docs: DataFrame, keep: list[str], vocabulary: str | None = None, only_texts: bool = False) -> DataFrame:
    """The columns ``keep`` with the counts and vocabulary measures of each whole text (``only_texts``: see :func:`map_texts`)."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

    def measure(part: pa.RecordBatch) -> dict[str, np.ndarray | pa.Array]:
        texts = texts_of(part.column("text"))
        words = split_words(texts, lower=False)
        encode, is_byte = _pieces(path)
        ids, tokens = encode.encode_words(words)
        chars = sum_by_text(pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False)[words.codes], words.per_text)
        some = np.maximum(tokens, 1)
        script = np.zeros(len(words.distinct), np.int64)
        for i, name in enumerate(SCRIPTS, 1):
            script[pc.match_substring_regex(words.distinct, rf"\p{{{name}}}").to_numpy(zero_copy_only=False)] = i
        text = np.repeat(np.arange(len(texts)), words.per_text)
        written = np.bincount(text * 10 + script[words.codes], minlength=10 * len(texts)).reshape(-1, 10)
        written[:, 0] = 0  # words without a letter of a known script
        return {
            "n_words": words.per_text,
            "word_chars": chars,
            "n_symbols": pc.count_substring_regex(texts, SYMBOLS),
            "n_dup_lines": count_repeated_lines(texts),
            "n_repeat_words": count_repeated_words(words.codes, words.per_text),
            "chars_per_token": chars / some,
            "fallback_share": sum_by_text(is_byte[ids], tokens) / some,
            "token_entropy": token_entropy(ids.astype(np.int64), tokens),
            "n_tokens": tokens,
            "script": pa.array(np.array(["other", *SCRIPTS])[np.where(written.any(1), written.argmax(1), 0)]),
        }

    return map_texts(docs, measure, f"{COUNTS}, {MEASURES}", keep, only_texts)


def fit_bands(measured: DataFrame) -> DataFrame:
    """Median and robust deviation of each measure, per language and per script.

    One row per ``band``, for scripts and for the languages with most texts; so it
    has a fixed greatest size, whatever the language column holds.
    """
    measures = ["chars_per_token", "fallback_share", "token_entropy"]
    texts = measured.where("n_words >= 10")

    def bands(group: Column) -> DataFrame:
        quartiles = [F.percentile_approx(m, [0.25, 0.5, 0.75], 10_000).alias(m) for m in measures]
        found = texts.groupBy(group.alias("band")).agg(F.count("*").alias("texts"), *quartiles)
        return found.where(F.col("band").isNotNull() & (F.col("texts") >= BAND_TEXTS))

    languages = bands(F.col("lang")).orderBy(F.desc("texts"), "band").limit(BAND_LANGUAGES)
    scripts = bands(F.concat(F.lit("script "), "script"))
    middles = [F.col(m)[1].alias(f"{m}_middle") for m in measures]
    deviations = [((F.col(m)[2] - F.col(m)[0]) / 1.349).alias(f"{m}_deviation") for m in measures]
    return languages.union(scripts).select("band", *middles, *deviations)


def judge(measured: DataFrame, bands: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured texts.

    A text whose language has a band is held against it, others against their
    script's; without either only the base rules speak.
    """
    width = F.sqrt(1 + SHORT_TOKENS / F.greatest("n_tokens", F.lit(1))) * BAND_WIDTH

    def off(measure: str) -> Column:
        return (F.col(measure) - F.col(f"own.{measure}_middle")) / width

    outside = (
        (F.abs(off("chars_per_token")) > F.col("own.chars_per_token_deviation"))
        | (off("fallback_share") > F.greatest("own.fallback_share_deviation", F.lit(0.01)))
        | (-off("token_entropy") > F.col("own.token_entropy_deviation"))
    )
    own = F.struct(*(c for c in bands.columns if c != "band"))
    by_language = F.broadcast(bands.select(F.col("band").alias("_language"), own.alias("_of_language")))
    by_script = F.broadcast(bands.select(F.col("band").alias("_script"), own.alias("_of_script")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        measured.join(by_language, F.col("lang") == F.col("_language"), "left")
        .join(by_script, F.concat(F.lit("script "), "script") == F.col("_script"), "left")
        .withColumn("own", F.coalesce("_of_language", "_of_script"))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(outside, F.lit(False)))
        .drop("_language", "_of_language", "_script", "_of_script", "own")
    )


def rule_documents(docs: DataFrame, keep: list[str], vocabulary: str | None = None, only_texts: bool = False) -> DataFrame:
    """Judge all ``docs`` against bands of their own; ``keep`` names the columns to carry along.

    The measures are stored in the session's shared folder, so no text is taken
    apart twice.
    """
    stored = new_work_dir(docs.sparkSession, "fertility")
    measure_texts(docs, list(dict.fromkeys([*keep, "lang"])), vocabulary, only_texts).write.parquet(stored)
    measured = docs.sparkSession.read.parquet(stored)
    return judge(measured, fit_bands(measured))


def ruled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, measures and verdict of every document."""
    judged = rule_documents(spark.read.parquet(table_path(sf_dir, "documents")), ["doc_id"])
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "chars_per_token", "fallback_share", "token_entropy")
