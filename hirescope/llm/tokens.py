"""Token ids of whole texts under a word-level BPE vocabulary.

The vocabulary never merges across white space, so a text's ids are its words'
ids in a row. Each task therefore encodes a word once and copies its ids from
then on, which makes encoding several times cheaper than word by word.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa

from hirescope.llm.words import Words, remember, split_words, sum_by_text

VOCABULARY = "word_bpe_49k.json"
#: Words remembered in a Python worker before it starts afresh.
REMEMBERED = 1_000_000


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordEncoder:
    """Encodes texts word by word with ``encode`` (words to ids) and remembers the words' ids."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], remembered: int = REMEMBERED):
        self.encode = encode
        self.remembered = remembered
        self.forget()
        remember(self)

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.ids = np.empty(1 << 16, np.uint32)
        self.start = np.zeros(1, np.int64)

    def _places(self, words: list[str]) -> np.ndarray:
        if len(self.place) > self.remembered:
            self.forget()
        new = [w for w in words if w not in self.place]
        if new:
            coded = self.encode(new)
            lengths = np.fromiter(map(len, coded), np.int64, len(coded))
            used = self.start[-1]
            while used + lengths.sum() > len(self.ids):
                self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
            self.ids[used : used + lengths.sum()] = np.fromiter((i for x in coded for i in x), np.uint32, lengths.sum())
            known = len(self.place)
            self.place.update(zip(new, range(known, known + len(new))))
            self.start = np.concatenate([self.start, used + np.cumsum(lengths)])
        return np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))

    def encode_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and how many each text has."""
        places = self._places(words.distinct.to_pylist())
        first, length = self.start[places][words.codes], np.diff(self.start)[places][words.codes]
        before = np.cumsum(length) - length
        at = np.repeat(first - before, length)
        at += np.arange(len(at))
        return self.ids[at], sum_by_text(length, words.per_text)

    def __call__(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each text followed by the id ``end``, and where each text starts (and the last ends)."""
        ids, counts = self.encode_words(split_words(texts, marks=True))
        ends = np.cumsum(counts)
        return np.insert(ids, ends, np.uint32(end)), np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])


def _byte_characters() -> dict[int, int]:
    """The character that byte-level BPE writes for each byte: itself where visible, else the next from 256."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: b for b in visible} | {b: 256 + i for i, b in enumerate(hidden)}


#: Lower-case letters that no normalisation changes and that never part a word.
PLAIN_LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, [*range(0xDF, 0xF7), *range(0xF8, 0x100)]))


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """The encoder of this Python process for a ``tokenizers`` file, kept from task to task.

    Words of plain letters go straight to the merges, past the normaliser and the
    splitter, which would leave them as they are and take most of the time.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    merges, characters = tokenizer.model, _byte_characters()

    def encode(words: list[str]) -> list[list[int]]:
        plain = [not w.strip(PLAIN_LETTERS) for w in words]
        rest = iter(tokenizer.encode_batch_fast([w for w, p in zip(words, plain) if not p], add_special_tokens=False))
        return [
            [t.id for t in merges.tokenize(w if w.isascii() else w.encode().decode("latin-1").translate(characters))] if p else next(rest).ids
            for w, p in zip(words, plain)
        ]

    return WordEncoder(encode)
