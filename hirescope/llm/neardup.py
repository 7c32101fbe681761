"""Near-duplicate documents with an LSH forest over minhash signatures.

Each document is a set of word shingles. Its signature is cut into short sequences,
one for each tree of the forest. In a tree, documents lie in the order of their
sequences, and a document's candidates are the neighbours with which it shares the
longest prefix: in a crowded region that is a deep one, elsewhere MIN_DEPTH values
are enough. A candidate becomes a link only if the two full sets are similar.

Documents with equal sets count as one until the end, so exact copies cost nothing.
Groups of near copies never form all their pairs: neighbours grow with the documents,
links are confirmed first towards each document's smallest candidate, and pairs that
other links have joined by then are left out. Where a region holds more documents than
neighbours can cover, those that are not yet in one component are then all compared.

Defined cases: a null or empty text has no set and is linked with nothing; so is a
row with a null id, which gets a null component and is kept. Repeated rows are copies
with one id and all kept or all dropped. An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.operators.components import connected_components
from hirescope.llm.words import hash_words, map_texts, split_words, texts_of
from hirescope.session import new_work_dir, table_path

TREES = 40
DEPTH = 6
MIN_DEPTH = 4
SHINGLE_WORDS = 5
MIN_PERCENT = 80
#: Rounds that confirm one link per document, before all that are left are confirmed.
HUB_ROUNDS = 2
#: Nodes of crowded regions that are compared with as many others in one task.
BLOCK_NODES = 2000
#: A set that more than one in so many rows has is crowded: its rows are dealt over SALTS join keys.
CROWDED = 500
SALTS = 256

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingle_hashes(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles in order, and each one's text; shorter texts are one shingle."""
    found = split_words(texts)
    hashes = hash_words(found.distinct)[found.codes]
    text = np.repeat(np.arange(len(texts)), found.per_text)
    key = np.zeros(len(hashes), np.uint64)
    for i in range(words):
        later = np.append(hashes[i:], np.zeros(min(i, len(hashes)), np.uint64))
        later[: len(hashes) - i][text[i:] != text[: len(text) - i]] = 0  # past the end of the text
        key = _mixed(key + _MIX) + later
    length = found.per_text[text]
    position = np.arange(len(text)) - np.repeat(np.cumsum(found.per_text) - found.per_text, found.per_text)
    whole = (position == 0) | (position <= length - words)
    return _mixed(key)[whole], text[whole]


def distinct_shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of up to 65536 texts, text by text, as 48-bit hashes, and how many each has."""
    hashes, text = shingle_hashes(texts, words)
    keys = np.sort((text.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    owner = (keys >> np.uint64(48)).astype(np.int64)
    return keys & np.uint64(2**48 - 1), np.bincount(owner, minlength=len(texts))


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row's bytes as one value."""
    width = rows.shape[1] * rows.itemsize
    return pa.Array.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(rows.tobytes())]).cast(pa.binary())


def sketch(docs: DataFrame, keep: list[str], words: int = SHINGLE_WORDS) -> DataFrame:
    """``keep`` with the set's size, its 128-bit hash ``node`` and its value sequence per tree."""
    factors = np.random.default_rng(7).integers(1, 2**63, TREES * DEPTH, dtype=np.uint64) | np.uint64(1)

    def measure(part: pa.RecordBatch) -> dict[str, np.ndarray | pa.Array]:
        shingles, counts = distinct_shingles(texts_of(part.column("text")), words)
        some = counts > 0
        starts = (np.cumsum(counts) - counts)[some]
        node, signature = np.zeros((len(counts), 2), np.uint64), np.zeros((len(counts), len(factors)), ">u2")
        if len(shingles):
            for i in range(2):
                node[some, i] = np.add.reduceat(_mixed(shingles + np.uint64(i + 1) * _MIX), starts)
            spread = _mixed(shingles)
            for i, factor in enumerate(factors):
                signature[some, i] = np.minimum.reduceat(spread * factor, starts) >> np.uint64(20) & np.uint64(0xFFFF)
        return {"n_shingles": counts, "node": _binary(node), "signature": _binary(signature)}

    return map_texts(docs, measure, "n_shingles long, node binary, signature binary", keep)


def in_trees(nodes: DataFrame, *columns: str) -> DataFrame:
    """Each node once per tree: ``columns``, ``tree``, its ``path`` there and the ``region`` of the first MIN_DEPTH values."""
    width = 2 * DEPTH
    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    path = F.substring("signature", F.col("tree") * width + 1, F.lit(width))
    rows = nodes.select(*columns, "signature", trees.alias("tree")).select(*columns, "tree", path.alias("path"))
    return rows.withColumn("region", F.xxhash64("tree", F.substring("path", 1, 2 * MIN_DEPTH)))


def neighbours(nodes: DataFrame) -> DataFrame:
    """Neighbours ``a`` < ``b`` that share MIN_DEPTH values or more in some tree, and whether their sizes are ``alike``.

    Nodes with one path lie in the same order in each tree, so a large group has few distinct pairs.
    What these leave apart, ``join_crowds`` compares in full.
    """
    order = Window.partitionBy("region").orderBy("path", "node")
    following = [F.lead(F.struct("node", "n_shingles"), distance).over(order) for distance in (1, 2)]
    near = in_trees(nodes, "node", "n_shingles").withColumn("near", F.array(*following))
    found = near.select("node", "n_shingles", F.explode("near").alias("other")).where("other IS NOT NULL")
    alike = F.least("n_shingles", "other.n_shingles") * 100 >= F.greatest("n_shingles", "other.n_shingles") * MIN_PERCENT
    return found.select(F.least("node", "other.node").alias("a"), F.greatest("node", "other.node").alias("b"), alike.alias("alike")).distinct()


def _stored(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - both
    return pairs.join(left, "a").join(right, "b").where(100 * both >= MIN_PERCENT * union).select("a", "b")


def link_nodes(pairs: DataFrame, sets: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root`` of all nodes with a confirmed link."""
    links = None
    for step in range(HUB_ROUNDS + 1):
        chosen = pairs
        if step < HUB_ROUNDS:  # each node's smallest candidate, which its neighbours mostly choose too
            ends = pairs.select(F.col("a").alias("node"), F.col("b").alias("other")).union(pairs.select("b", "a"))
            best = ends.groupBy("node").agg(F.min("other").alias("other"))
            chosen = best.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
            chosen = _stored(chosen, f"{folder}/chosen{step}")
        found = _stored(confirm(chosen, sets), f"{folder}/links{step}")
        links = found if links is None else links.union(found)
        roots = _stored(connected_components(links), f"{folder}/roots{step}")
        if step < HUB_ROUNDS:
            root_a, root_b = (roots.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}")) for end in "ab")
            rest = pairs.join(chosen, ["a", "b"], "left_anti").join(root_a, "a", "left").join(root_b, "b", "left")
            apart = ~F.coalesce(F.col("root_a"), F.col("a")).eqNullSafe(F.coalesce(F.col("root_b"), F.col("b")))
            pairs = _stored(rest.where(apart).select("a", "b"), f"{folder}/pairs{step}")
    return roots


def links_across(part: pa.Table) -> pa.Table:
    """Links between nodes of different components that share a region, in one pair of blocks.

    Only nodes ``outside`` some region's largest component are compared with the others.
    A node needs one link to each component.
    """
    node, outside, block = part.column("node"), part.column("outside").to_numpy(), part.column("block").to_numpy()
    root = np.unique(part.column("root").to_numpy(), return_inverse=True)[1]
    lists = [part.column(c).combine_chunks() for c in ("shingles", "regions")]
    (sizes, in_regions), (shingles, regions) = ([x.value_lengths().to_numpy() for x in lists], [x.flatten().to_numpy() for x in lists])
    distinct, codes = np.unique(shingles, return_inverse=True)
    starts, region_starts = np.cumsum(sizes) - sizes, np.cumsum(in_regions) - in_regions
    order = np.argsort(regions, kind="stable")
    members, in_order = np.repeat(np.arange(len(node)), in_regions)[order], regions[order]
    first, last = (np.searchsorted(in_order, regions, side) for side in ("left", "right"))
    own, links = np.zeros(len(distinct), bool), []
    across, tested = len(np.unique(block)) > 1, np.zeros(len(node), bool)
    for x in np.flatnonzero(outside):
        tested[x] = True
        met = np.zeros(len(node), bool)
        for at in range(region_starts[x], region_starts[x] + in_regions[x]):
            met[members[first[at] : last[at]]] = True
        met &= ~tested & (root != root[x]) & (100 * np.minimum(sizes, sizes[x]) >= MIN_PERCENT * np.maximum(sizes, sizes[x]))
        others = np.flatnonzero(met & (block != block[x]) if across else met)
        if not len(others):
            continue
        mine, length = codes[starts[x] : starts[x] + sizes[x]], sizes[others].astype(np.int64)
        own[mine] = True
        begin = np.cumsum(length) - length
        both = np.add.reduceat(own[codes[np.arange(length.sum()) + np.repeat(starts[others] - begin, length)]], begin, dtype=np.int64)
        own[mine] = False
        similar = others[100 * both >= MIN_PERCENT * (length + sizes[x] - both)]
        links += [(x, y) for y in similar[np.unique(root[similar], return_index=True)[1]]]
    ends = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": node.take(pa.array(ends[:, 0])), "b": node.take(pa.array(ends[:, 1]))})


def join_crowds(nodes: DataFrame, sets: DataFrame, roots: DataFrame, folder: str) -> DataFrame:
    """``roots`` after comparing all nodes that share a region in some tree but no component yet.

    Regions of three nodes or fewer are left out, as all their pairs are neighbours. Nodes
    are dealt into blocks of about BLOCK_NODES, and each pair of blocks that meet in a region
    is a task of its own: no pairs are listed, and no region has to fit into one task.
    """
    placed = nodes.join(sets.select("node"), "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    rows = in_trees(placed, "node", "root").drop("tree", "path")
    parts = rows.groupBy("region", "root").agg(F.count("*").alias("n"))
    regions = parts.groupBy("region").agg(F.max_by("root", F.struct("n", "root")).alias("largest"), F.sum("n").alias("n"), F.count("*").alias("parts"))
    mixed = rows.join(regions.where("n > 3 AND parts > 1").select("region", "largest"), "region")
    mixed = _stored(mixed.select("region", "node", "root", (F.col("root") != F.col("largest")).alias("outside")), f"{folder}/regions")
    blocks = mixed.select("node").distinct().count() // BLOCK_NODES + 1
    dealt = mixed.withColumn("block", F.pmod(F.xxhash64("node"), F.lit(blocks)))
    meeting = dealt.groupBy("region").agg(F.collect_set("block").alias("all"), F.collect_set(F.when(F.col("outside"), F.col("block"))).alias("of_outside"))
    partners = F.array_distinct(F.flatten(F.collect_set(F.when(F.col("outside"), F.col("all")).otherwise(F.col("of_outside")))))
    crowded = dealt.join(meeting, "region").groupBy("node", "root", "block").agg(F.max("outside").alias("outside"), F.collect_set("region").alias("regions"), partners.alias("partners"))
    units = crowded.join(sets, "node").withColumn("partner", F.explode("partners")).drop("partners")
    units = units.withColumns({"low": F.least("block", "partner"), "high": F.greatest("block", "partner")})
    links = units.groupBy("low", "high").applyInArrow(links_across, "a binary, b binary")
    links = _stored(links, f"{folder}/links-across")
    return connected_components(links.union(roots.select("node", "root")))


def join_copies(marked: DataFrame, of_nodes: DataFrame) -> DataFrame:
    """Every row of ``marked`` with its node's ``component_id``, null for rows without a set.

    At most CROWDED sets can be crowded, which bounds the list that is broadcast.
    """
    crowded = F.col("copies") > marked.count() / CROWDED
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))
    many = of_nodes.where(crowded).select("node", F.lit(True).alias("crowded"))
    dealt = marked.join(F.broadcast(many), "node", "left").withColumn(
        "salt", F.when(F.col("crowded") | (F.col("n_shingles") == 0), salt).otherwise(F.lit(0))
    )
    salts = F.when(crowded, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    keyed = of_nodes.select("node", "component_id", F.explode(salts.cast("array<long>")).alias("salt"))
    return dealt.join(keyed.hint("merge"), ["node", "salt"], "left").drop("salt", "crowded")


def group_documents(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    The component is the smallest id that links reach; the row that has it is kept.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "neardup")
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    marked = _stored(sketch(keyed, ["doc_id", "text_key"], words), f"{folder}/sketches")
    real = marked.where("n_shingles > 0 AND doc_id IS NOT NULL")
    of_node = [F.min(F.struct("doc_id", "text_key")).alias("first"), F.min_by("signature", "doc_id").alias("signature"), F.max("n_shingles").alias("n_shingles"), F.count("*").alias("copies")]
    nodes = _stored(real.groupBy("node").agg(*of_node), f"{folder}/nodes")
    near = _stored(neighbours(nodes), f"{folder}/pairs")
    paired = near.select(F.col("a").alias("node")).union(near.select("b")).distinct()
    wanted = nodes.join(paired, "node").select("node", "first.doc_id", "first.text_key")

    def measure(part: pa.RecordBatch) -> dict[str, pa.Array]:
        shingles, counts = distinct_shingles(texts_of(part.column("text")), words)
        return {"shingles": pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), shingles.view(np.int64))}

    texts = keyed.join(wanted, ["doc_id", "text_key"]).select("node", "text")
    full = map_texts(texts, measure, "shingles array<long>", ["node"])
    sets = _stored(full.groupBy("node").agg(F.first("shingles").alias("shingles")), f"{folder}/sets")
    roots = join_crowds(nodes, sets, link_nodes(near.where("alike").select("a", "b"), sets, folder), folder)
    firsts = nodes.select("node", F.col("first.doc_id").alias("doc_id")).join(roots, "node")
    smallest = firsts.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    of_linked = firsts.join(smallest, "root").select("node", "component_id")
    of_nodes = nodes.join(of_linked, "node", "left").select("node", "copies", F.coalesce("component_id", "first.doc_id").alias("component_id"))
    grouped = join_copies(marked, of_nodes)
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id"))
    return grouped.select("doc_id", "text_key", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("component_id").eqNullSafe(F.col("doc_id"))
    )


def grouped_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their two-word shingles."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return group_documents(docs, words=2).drop("text_key")
