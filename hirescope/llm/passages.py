"""Removal of passages that an earlier document has already, by suffix sorting.

A byte goes if a string of 50 bytes covers it that also starts in a document with a
smaller id. Whether a string is found twice shows in a suffix array: equal strings
stand next to each other. No machine could sort all suffixes of a large corpus, so they
are dealt out such that equal strings meet:

1. In every 50-byte string the 24-byte gram with the least hash is its anchor, so equal
   strings have equal anchors. About every 14th byte is one. Blocks of documents send the
   hashes of their anchors to buckets, which tell them the ones that other blocks have too.
2. Blocks send the text around shared anchors, if no earlier document of the block has the
   same, to the anchor's bucket. Anchors of very many texts would fill one bucket; the
   strings around these are dealt out one by one.
3. Each bucket sorts the suffixes that it got, first by multikey quicksort to a shallow
   depth. Suffixes still tied there share long prefixes, and are ordered by blind tries:
   a node skips all that its suffixes share and branches at their first difference.
   It returns the stretches that a document with a smaller id has too.
4. Blocks cut these stretches out.

The texts are shuffled once, as the blocks read the same exchange each time. Documents
with null or empty text have no bytes. A null id counts as the smallest. Rows with the same id never
take text from each other. Extra columns are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.packed import bucket_of, ddl_of, pack_by, unpack
from hirescope.llm.words import text_starts, texts_of
from hirescope.session import table_path

LEAST, GRAM = 50, 24
#: Gram positions in a string, besides the first.
REACH = LEAST - GRAM
#: Bytes of text in a block, about, and buckets for each block: a bucket sorts several suffixes for each byte that it gets.
BLOCK_BYTES, BUCKETS = 8 << 20, 4
#: Anchors from which the strings around them are dealt out one by one.
CROWDED = 5000
#: Bytes kept for the text around an anchor, and depth of the first sort.
ROOM, SHALLOW = 80, 16
#: Positions handled at once.
AT_ONCE = 1 << 19
NO_ID = np.iinfo(np.int64).min
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)]


def _words(raw: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number, without a copy."""
    return np.ndarray(max(0, len(raw) - 7), "<u8", raw, strides=(1,))


def _mixed(state: np.ndarray, word: np.ndarray, i: int) -> np.ndarray:
    state = (state ^ word) * _ODD[i % 3]
    return state ^ (state >> np.uint64(29))


def _hashed(parts: list[np.ndarray]) -> np.ndarray:
    state = np.zeros(len(parts[0]), np.uint64)
    for i, part in enumerate(parts):
        state = _mixed(state, part, i)
    return state * _ODD[0]


class Texts:
    """The texts of a block in order of their ids, as one row of bytes."""

    def __init__(self, table: pa.Table):
        table = table.select(["doc_id", "text"]).sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = texts_of(table.column("text"))
        self.doc_ids = table.column("doc_id")
        self.ids = self.doc_ids.cast(pa.int64()).fill_null(NO_ID).to_numpy()
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        self.starts = bounds - bounds[0]
        self.raw = np.zeros(self.starts[-1] + ROOM + LEAST, np.uint8)
        self.raw[: self.starts[-1]] = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per anchor: hash of its gram, the first and last string that it stands for, and the text's number."""
        sizes = np.diff(self.starts)
        edge = np.zeros(len(self.raw), np.int8)
        long_enough = sizes >= LEAST
        np.add.at(edge, self.starts[:-1][long_enough], 1)
        np.add.at(edge, self.starts[1:][long_enough] - LEAST + 1, -1)
        words, low, found = _words(self.raw), np.uint64(4 * AT_ONCE - 1), []
        inside = np.cumsum(edge, dtype=np.int8).astype(bool)
        for a in range(0, int(self.starts[-1]), AT_ONCE):
            strings = np.flatnonzero(inside[a : a + AT_ONCE])
            if not len(strings):
                continue
            b = a + int(strings[-1]) + REACH + 1
            hashes = _hashed([words[a + i : b + i] for i in range(0, GRAM, 8)])
            least = (hashes & ~low) | np.arange(b - a, dtype=np.uint64)  # the first of equal grams is the anchor
            for step in (1, 2, 4, 8, REACH + 1 - 16):
                least = np.minimum(least[:-step], least[step:])
            at = (least[strings] & low).astype(np.int64)
            new = np.flatnonzero(np.append(True, np.diff(at) != 0))
            last = np.append(new[1:], len(at)) - 1
            keys = _mixed(hashes[at[new]], _ODD[1], 2)  # anchors have small hashes, which would all go to the first buckets
            found.append((keys * _ODD[1], strings[new] + a, strings[last] + a))
        if not found:
            return np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3
        keys, first, last = map(np.concatenate, zip(*found))
        return keys, first, last, np.searchsorted(self.starts, first, "right") - 1

    def around(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The bytes that strings ``first`` to ``last`` cover, a row for each pair, filled up with zeros."""
        rows = np.stack([_words(self.raw)[first + i] for i in range(0, ROOM, 8)], 1).view(np.uint8)
        rows[np.arange(ROOM) >= (last - first + LEAST)[:, None]] = 0
        return rows


_GRAMS = pa.schema({"bucket": pa.int64(), "block": pa.int64(), "keys": pa.binary(), "times": pa.binary()})
_SHARED = pa.schema({"block": pa.int64(), "keys": pa.binary(), "crowded": pa.binary()})
_ITEMS = pa.schema({"bucket": pa.int64(), "block": pa.int64(), "at": pa.binary(), "ids": pa.binary(), "sizes": pa.binary(), "bytes": pa.binary()})
_SPANS = pa.schema({"block": pa.int64(), "starts": pa.binary(), "ends": pa.binary()})


def _first_and_last(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the number of each, and its first and last value; ``values`` are in order."""
    order = np.argsort(keys, kind="stable")
    edges = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)) if len(keys) else np.empty(0, np.int64)
    ends = np.append(edges[1:], len(keys))
    return keys[order[edges]], ends - edges, values[order[edges]], values[order[ends - 1]]


def send_grams(table: pa.Table, buckets: int) -> pa.Table:
    """Hashes of a block's anchors, and how often the block has each (255 at most), by bucket."""
    keys, _, _, text = Texts(table).anchors()
    keys, times, _, _ = _first_and_last(keys, text)
    short = np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6])
    return pack_by(bucket_of(keys, buckets), "bucket", table.column("block")[0].as_py(), {"keys": short, "times": np.minimum(times, 255).astype(np.uint8)}, _GRAMS)


def share_grams(table: pa.Table, most: int) -> pa.Table:
    """The hashes of a bucket that several blocks have, for each of these blocks; ``crowded`` from ``most`` anchors on."""
    raw, row = unpack(table.column("keys"), "u1")
    keys = np.zeros((len(raw) // 6, 8), np.uint8)
    keys[:, :6] = raw.reshape(-1, 6)
    keys, block = keys.view("<u8").ravel(), table.column("block").to_numpy()[row[::6]]
    times, _ = unpack(table.column("times"), "u1")
    _, place, blocks = np.unique(keys, return_inverse=True, return_counts=True)
    crowded = np.bincount(place, times, len(blocks)) >= most
    kept = np.flatnonzero(blocks[place] > 1)
    kept = kept[np.argsort(block[kept], kind="stable")]
    return pack_by(block[kept], "block", 0, {"keys": keys[kept], "crowded": crowded[place[kept]]}, _SHARED)


def send_items(texts: pa.Table, shared: pa.Table, buckets: int) -> pa.Table:
    """The text around a block's shared anchors, by bucket.

    Text that an earlier document of the block has around the same anchor is a copy;
    it is sent as a finding, without bytes.
    """
    if not texts.num_rows:
        return _ITEMS.empty_table()
    block = Texts(texts)
    keys, first, last, text = block.anchors()
    ids = block.ids[text]
    known, _ = unpack(shared.column("keys"), "<u8")
    crowded, _ = unpack(shared.column("crowded"), "?")
    distinct, _, least, most = _first_and_last(keys, ids)
    low = distinct & np.uint64((1 << 48) - 1)
    sent, many = (least != most) | np.isin(low, known), np.isin(low, known[crowded])
    place = np.searchsorted(distinct, keys)
    spread, kept = np.flatnonzero(many[place]), np.flatnonzero((sent & ~many)[place])
    strings = (last - first + 1)[spread]
    each = np.repeat(first[spread], strings) + np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
    first, last = np.append(first[kept], each), np.append(last[kept], each)
    ids, keys = np.append(ids[kept], np.repeat(ids[spread], strings)), keys[kept]
    order = np.argsort(first, kind="stable")
    found = []
    for part in np.array_split(np.arange(len(first)), len(first) * ROOM // (32 * AT_ONCE) + 1):
        found.append(_hashed([*block.around(first[part], last[part]).view("<u8").T, (last - first)[part].astype(np.uint64)]))
    context = np.concatenate(found)
    keys = np.append(keys, context[len(kept) :])
    first, last, ids, context, keys = (x[order] for x in (first, last, ids, context, keys))
    distinct, _, least, _ = _first_and_last(context, ids)
    copy = ids > least[np.searchsorted(distinct, context)]
    sizes = np.where(copy, 0, last - first + LEAST).astype(np.uint8)
    ends = last + LEAST
    new, old = np.flatnonzero(~copy), np.flatnonzero(copy)
    new = new[np.argsort(bucket_of(keys[new], buckets), kind="stable")]
    number, tables = texts.column("block")[0].as_py(), []
    group = np.cumsum(sizes[new].astype(np.int64)) // (32 * AT_ONCE)
    for part in np.split(new, np.flatnonzero(np.diff(group)) + 1):
        rows = block.around(first[part], last[part])
        offsets = np.append(0, np.cumsum(sizes[part].astype(np.int64)))
        raw = rows[np.arange(ROOM) < sizes[part][:, None]]
        made = pack_by(bucket_of(keys[part], buckets), "bucket", number, {"at": first[part].astype("<u4"), "ids": ids[part], "sizes": sizes[part]}, _ITEMS.remove(5))
        edges = offsets[np.append(0, np.cumsum([len(x) for x in made.column("sizes").to_pylist()], dtype=np.int64))]
        tables.append(made.append_column("bytes", pa.array([raw[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())))
    if len(old):
        starts, ends = _joined(first[old], ends[old])
        own = {"bucket": [number % buckets], "block": [number], "at": [starts.astype("<u4").tobytes()], "ids": [ends.astype("<u4").tobytes()], "sizes": [b""], "bytes": [b""]}
        tables.append(pa.table(own, _ITEMS))
    return pa.concat_tables(tables)


def _joined(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches in order of their starts, joined where they touch."""
    reach = np.maximum.accumulate(ends)
    new = np.append(True, starts[1:] > reach[:-1])
    return starts[new], reach[np.append(np.flatnonzero(new)[1:], len(starts)) - 1]


def sort_suffixes(raw: np.ndarray, starts: np.ndarray, length: int = LEAST) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes at ``starts`` by their first ``length`` bytes, and which differ there from the one before.

    ``raw`` has at least eight bytes more behind each suffix's ``length``.
    """
    words = _words(raw)

    def word(at: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
        """Eight bytes of each suffix as a number that sorts like them; bytes from ``length`` on count as zero."""
        beyond = np.clip(depth + 8 - length, 0, 7).astype(np.uint64) * np.uint64(8)
        return words[starts[at] + depth].byteswap() >> beyond

    order = np.arange(len(starts))
    new = np.zeros(len(starts), bool)
    new[:1] = True

    def split(tied: np.ndarray, group: np.ndarray, key: np.ndarray) -> None:
        """Sort the suffixes at the places ``tied`` by key within their groups."""
        sort = np.lexsort((key, group))
        order[tied] = order[tied][sort]
        new[tied[1:]] |= np.diff(key[sort]) != 0

    def ties() -> tuple[np.ndarray, np.ndarray]:
        """Places of suffixes that are in no order yet, and the first place of each one's group."""
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        heads = np.flatnonzero(new)
        return tied, heads[np.searchsorted(heads, tied, "right") - 1]

    # Multikey quicksort: eight bytes at a time, and only within ties.
    for depth in range(0, SHALLOW, 8):
        tied, head = ties()
        if not len(tied):
            return order, new
        split(tied, head, word(order[tied], depth))
    # Blind tries: all groups grow their next nodes together.
    tied, head = ties()
    skipped = np.full(len(tied), SHALLOW)
    while len(tied):
        depth = np.full(len(tied), length)
        same, at = np.arange(len(tied)), skipped
        while len(same):
            gap = words[starts[order[tied[same]]] + at[same]] ^ words[starts[order[head[same]]] + at[same]]
            apart = gap != 0
            bit = np.log2((gap[apart] & (~gap[apart] + np.uint64(1))).astype(float)).astype(np.int64)
            depth[same[apart]] = np.minimum(at[same[apart]] + bit // 8, length)
            same = same[~apart]
            at = at + 8
            same = same[at[same] < length]
        edges = np.flatnonzero(np.append(True, np.diff(head) != 0))
        node = np.repeat(np.minimum.reduceat(depth, edges), np.diff(np.append(edges, len(head))))
        branching = node < length
        tied, head, node = tied[branching], head[branching], node[branching]
        if not len(tied):
            break
        split(tied, head, word(order[tied], node))
        left, heads = ties()
        place = np.searchsorted(tied, left)
        within = (place < len(tied)) & (tied[np.minimum(place, len(tied) - 1)] == left)
        tied, head, skipped = left[within], heads[within], np.minimum(node[place[within]] + 8, length - 1)
    return order, new


def find_spans(table: pa.Table) -> pa.Table:
    """Stretches around a bucket's anchors that documents with smaller ids have too, by block."""
    empty = np.array([not x for x in table.column("sizes").to_pylist()], bool)
    copies, table = table.filter(pa.array(empty)), table.filter(pa.array(~empty))
    known = [pa.table({"block": copies.column("block"), "starts": copies.column("at"), "ends": copies.column("ids")}, _SPANS)]
    if not table.num_rows:
        return known[0]
    (first, row), (ids, _), (sizes, _) = (unpack(table.column(c), kind) for c, kind in (("at", "<u4"), ("ids", "<i8"), ("sizes", "u1")))
    block, first, sizes = table.column("block").to_numpy()[row], first.astype(np.int64), sizes.astype(np.int64)
    raw = np.zeros((len(first), ROOM), np.uint8)
    raw[np.arange(ROOM) < sizes[:, None]] = unpack(table.column("bytes"), "u1")[0]
    # Equal texts around an anchor are sorted once, under their smallest id.
    keys = _hashed([*raw.view("<u8").T, sizes.astype(np.uint64)])
    _, one, which = np.unique(keys, return_index=True, return_inverse=True)
    least = np.full(len(one), np.iinfo(np.int64).max)
    np.minimum.at(least, which, ids)
    strings = sizes[one] - LEAST + 1
    before = text_starts(strings)
    of = np.repeat(np.arange(len(one)), strings)
    at = of * ROOM + np.arange(len(of)) - before[of]
    order, new = sort_suffixes(np.append(raw[one].ravel(), np.zeros(LEAST, np.uint8)), at)
    edges = np.flatnonzero(new)
    owner = np.empty(len(of), np.int64)
    owner[order] = np.repeat(np.minimum.reduceat(least[of[order]], edges), np.diff(np.append(edges, len(of))))
    found = []
    for part in np.array_split(np.argsort(block, kind="stable"), len(first) // AT_ONCE * 8 + 1):
        strings = sizes[part] - LEAST + 1
        item = np.repeat(part, strings)
        step = np.arange(len(item)) - np.repeat(np.cumsum(strings) - strings, strings)
        taken = owner[before[which[item]] + step] < ids[item]
        fresh = step == 0
        start = np.flatnonzero(taken & (fresh | ~np.append(False, taken[:-1])))
        end = np.flatnonzero(taken & np.append(fresh[1:] | ~taken[1:], True))
        found.append((block[item[start]], first[item[start]] + step[start], first[item[end]] + step[end] + LEAST))
    blocks, starts, ends = map(np.concatenate, zip(*found))
    return pa.concat_tables([*known, pack_by(blocks, "block", 0, {"starts": starts.astype("<u4"), "ends": ends.astype("<u4")}, _SPANS)])


_CUT = "doc_id {}, n_bytes long, spans array<struct<start:long,length:long>>, kept binary"


def cut_spans(texts: pa.Table, spans: pa.Table) -> Iterator[pa.Table]:
    """A block's documents without the stretches, and where these were."""
    block = Texts(texts)
    edge = np.zeros(len(block.raw), np.int32)
    for column, sign in (("starts", 1), ("ends", -1)):
        np.add.at(edge, unpack(spans.column(column), "<u4")[0], sign)
    gone = np.cumsum(edge, dtype=np.int32)[: block.starts[-1]] > 0
    first = np.zeros(len(gone) + 1, bool)
    first[block.starts] = True  # a stretch at the end of a text does not run on into the next
    start = np.flatnonzero(gone & (first[:-1] | ~np.append(False, gone[:-1])))
    end = np.flatnonzero(gone & (first[1:] | ~np.append(gone[1:], False))) + 1
    text = np.searchsorted(block.starts, start, "right") - 1
    found = pa.StructArray.from_arrays([pa.array(start - block.starts[text]), pa.array(end - start)], ["start", "length"])
    offsets = np.searchsorted(text, np.arange(len(block.ids) + 1)).astype(np.int32)
    left = np.append(0, np.cumsum(~gone))[block.starts]
    kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(block.ids), [None, pa.py_buffer(left), pa.py_buffer(block.raw[: len(gone)][~gone])])
    return pa.table({"doc_id": block.doc_ids, "n_bytes": np.diff(block.starts), "spans": pa.ListArray.from_arrays(pa.array(offsets), found), "kept": kept.cast(pa.binary())})


def remove_passages(docs: DataFrame, block_bytes: int = BLOCK_BYTES, crowded: int = CROWDED) -> DataFrame:
    """Documents without the passages of earlier ones: ``doc_id``, ``n_bytes``, ``spans`` and ``kept``.

    ``spans`` are the removed stretches (start and length in the text's UTF-8 bytes), and
    ``kept`` the bytes left, which may begin or end within a character. An anchor that
    ``crowded`` texts have is dealt out string by string.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    buckets = BUCKETS * blocks
    texts = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block")).repartition(blocks, "block")
    by_block = texts.groupBy("block")
    grams = by_block.applyInArrow(lambda t: send_grams(t, buckets), ddl_of(_GRAMS))
    shared = grams.groupBy("bucket").applyInArrow(lambda t: share_grams(t, crowded), ddl_of(_SHARED))
    items = by_block.cogroup(shared.groupBy("block")).applyInArrow(lambda t, s: send_items(t, s, buckets), ddl_of(_ITEMS))
    spans = items.groupBy("bucket").applyInArrow(find_spans, ddl_of(_SPANS))
    return by_block.cogroup(spans.groupBy("block")).applyInArrow(cut_spans, _CUT.format(docs.schema["doc_id"].dataType.simpleString()))


def passage_report(docs: DataFrame) -> DataFrame:
    """Per document: bytes, removed bytes and stretches, and a checksum of what is left."""
    return remove_passages(docs).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def documents_without_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the removal of repeated passages leaves of every document."""
    return passage_report(spark.read.parquet(table_path(sf_dir, "documents")))
