"""Text operators against plain computations on small tables, odd rows included."""

from __future__ import annotations

import hashlib
import math
import time
import os
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hirescope.llm import fertility, fingerprints, language, mixing, neardup, packing, ranking, records, suffix_tree, tokens, urls, words
from hirescope.session import dealt_checkpoint, new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def plain_words(text: str | None, lower: bool = True) -> list[bytes]:
    raw = (text or "").encode()
    return (raw.translate(LOWER) if lower else raw).split()


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: words of two languages, near and exact copies, odd texts, repeated rows and null ids."""
    rng = np.random.default_rng(3)
    vocabulary = {"en": [f"{a}{b}" for a in ("th", "an", "wh", "st") for b in ("e", "ing", "er", "ly", "ough")], "fr": [f"{a}{b}" for a in ("qu", "é", "où", "ch") for b in ("e", "eau", "ré", "ux", "ion,")]}
    found = []
    for i in range(60):
        lang = ("en", "fr")[i % 2]
        text = " ".join(rng.choice(vocabulary[lang], int(rng.integers(40, 400))))
        found.append((i, text, lang, f"s{i % 3}", len(text)))
    base = found[0][1].split()
    for i in range(60, 75):  # near copies of the first
        copy = list(base)
        copy[int(rng.integers(len(copy)))] = f"new{i}"
        found.append((i, " ".join(copy), "en", "s0", 1))
    odd = [None, "", "  \n", "word", "Two Words", "à la  carte !", "1234 !!", "a " * 5000, "x" * 20000, "It's <|endoftext|> the 'ſ end.\x1c"]
    found += [(100 + i, t, None, None, None) for i, t in enumerate(odd)]
    return found + [found[3], found[3], (None, "no id here", None, None, None), (7, "same id, other text", "en", "s1", 5)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("extra") for c in ("score", "kept", "node", "template")})
    path = new_work_dir(spark, "test-docs")
    frame.repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def encoded(rows, end):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokens.vocabulary_path())
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, end] for _, t, *_ in rows]


def crc(ids) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_split_words_equals_plain_split():
    texts = ["  a b\t\tc \n", "", None, "É ABC\x0bD e\x1cf  ", " ", "à, x.y"]
    found = words.split_words(words.texts_of(pa.array(texts)))
    names = found.distinct.to_pylist()
    assert [names[c].encode() for c in found.codes] == [w for t in texts for w in plain_words(t)]
    assert found.per_text.tolist() == [len(plain_words(t)) for t in texts]


def test_packing_places_every_id_once(docs, rows):
    found = packing.pack_documents(docs, capacity=256).toPandas()
    expected = Counter()
    for (doc_id, *_), ids in zip(rows, encoded(rows, packing.END_ID)):
        expected.update((doc_id, a, min(256, len(ids) - a), crc(ids[a : a + 256])) for a in range(0, len(ids), 256))
    ids = found["doc_id"].astype(object).where(found["doc_id"].notna(), None)
    assert Counter(zip(ids, found["start"], found["length"], found["ids_crc32"])) == expected
    found = found.sort_values(["sequence_id", "offset"])
    lengths = found.groupby("sequence_id")["length"]
    assert (found["offset"] == lengths.cumsum() - found["length"]).all()
    assert lengths.sum().max() <= 256 and lengths.sum().sum() > 0.9 * 256 * lengths.ngroups


def test_histogram_packing_keeps_counts():
    counts = {2048: 5, 1500: 7, 600: 11, 500: 3, 3: 5000, 1: 1}
    placed = Counter()
    for pattern, n in packing.pack_histogram(counts, 2048):
        assert sum(pattern) <= 2048
        placed.update({length: n * times for length, times in Counter(pattern).items()})
    assert placed == counts


def test_records_read_back_in_order(spark, docs, rows):
    files = records.write_records(docs, new_work_dir(spark, "test-records"))
    found = sorted((r["start"], r["n_tokens"], r["ids_crc32"]) for r in records.read_records(files).collect())
    ordered = sorted(zip(rows, encoded(rows, records.END_ID)), key=lambda x: (x[0][0] is not None, x[0][0] or 0, (x[0][1] is not None, (x[0][1] or "").encode())))
    start, expected = 0, []
    for _, ids in ordered:
        expected.append((start, len(ids), crc(ids)))
        start += len(ids)
    assert found == expected
    first = files.orderBy("part").first()
    assert len(records.record_at(first["path"], first["records"] - 1)[1]) > 0


def test_damaged_record_is_noticed():
    raw = bytearray(records.frame(5, np.arange(9)))
    assert records.read_frame(pa.BufferReader(bytes(raw)))[0] == 5
    raw[20] ^= 1
    with pytest.raises(ValueError):
        records.read_frame(pa.BufferReader(bytes(raw)))


def test_near_duplicates_equal_brute_force(docs, rows):
    found = neardup.group_documents(docs, words=2).where("doc_id <> 7 AND doc_id IS NOT NULL").toPandas()
    sets = {}
    for doc_id, text, *_ in rows:
        if doc_id not in (None, 7):
            w = plain_words(text)
            sets[doc_id] = set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
        if all(group[group[i]] == group[i] for i in group):
            break
    for r in found.itertuples():
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id)


def test_near_duplicates_are_found_in_a_crowd(spark, monkeypatch):
    """Made-up texts that share 76 % of their words, among which each of ten pairs shares 80 %."""
    monkeypatch.setattr(neardup, "BLOCK_NODES", 100)  # so that pairs lie in different blocks, too
    rows = []
    for i in range(300):
        shared = [f"pair{i // 2}word{k}" for k in range(6)] if i < 20 else [f"own{i}word{k}" for k in range(6)]
        rows.append((i, " ".join([f"common{k}" for k in range(190)] + shared + [f"only{i}word{k}" for k in range(24)])))
    found = neardup.group_documents(spark.createDataFrame(rows, "doc_id long, text string"), words=1).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i - i % 2 if i < 20 else i for i in range(300)}


def test_fertility_counts_equal_plain_counts(docs, rows):
    found = fertility.rule_documents(docs.where("doc_id >= 8"), ["doc_id"]).toPandas().set_index("doc_id")
    for doc_id, text, *_ in rows:
        if doc_id is None or doc_id < 8:
            continue
        w, r = plain_words(text, lower=False), found.loc[doc_id]
        windows = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        inside = {i + k for i in range(len(w) - 4) if windows[tuple(w[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if plain_words(x)]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(w), len(inside), len(lines) - len(set(lines)))
        assert r.word_chars == sum(len(x.decode()) for x in w) and r.n_symbols == sum((text or "").count(c) for c in "#*$%&|<>")
        assert r.base_failed == (len(w) < 10 or 100 * len(inside) > 20 * len(w))
        assert not (r.base_failed and r.kept)


def test_languages_are_told_apart(docs):
    found = language.identify(docs, language.learn_languages(docs), ["doc_id", "lang"]).toPandas()
    known = found[found["lang"].notna() & (found["doc_id"] != 7)]
    assert (known["lang"] == known["lang_pred"]).mean() > 0.95
    assert set(found[found["doc_id"].isin([100, 101, 102, 106])]["lang_pred"]) == {language.UNDETERMINED}
    assert found["score"].between(0, 1).all()


def test_suffix_tree_counts_and_probabilities(docs, rows):
    found = suffix_tree.score_documents(docs.withColumn("train", F.coalesce(F.col("doc_id") % 4 != 1, F.lit(True)))).toPandas()
    assert len(found) == len(rows)
    counts = Counter(w for i, t, *_ in rows if i is None or i % 4 != 1 for w in [*plain_words(t), b""])
    total = sum(counts.values())
    by_id = {i: t for i, t, *_ in rows if i != 7}
    for r in found[found["doc_id"].isin(list(filter(None, by_id)))].itertuples():
        w = [*plain_words(by_id[r.doc_id]), b""]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(x in counts for x in w), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in w), rel_tol=1e-9)


def test_suffix_tree_scores_equal_a_plain_tree(docs, rows):
    """Every score against a tree of tuples in one dictionary, in one block and in many."""
    texts = [[*plain_words(t), b""] for i, t, *_ in rows if i is None or i % 4 != 1]
    follow, words = {}, Counter(w for t in texts for w in t)
    for t in texts:
        for at in range(len(t)):
            for back in range(min(at, 9) + 1):
                follow.setdefault(tuple(t[at - back : at]), Counter())[t[at]] += 1
    total, weight, memory = sum(words.values()), suffix_tree.SMOOTHING, {}

    def chance(context: tuple, word: bytes) -> float:
        """After the longest kept part of the context."""
        best = (words[word] + 1) / (total + len(words) + 1)
        for back in range(1, len(context) + 1):
            c = context[-back:]
            if not kept(c):
                break
            n = sum(follow[c].values())
            best = (follow[c][word] + n**weight * best) / (n + n**weight)
        return best

    def tried(c: tuple) -> bool:
        often = sum(follow.get(c, {}).values()) >= suffix_tree.LEAST
        return not c or (often and kept(c[1:]) and tried(c[:-1]))

    def kept(c: tuple) -> bool:
        if c and c not in memory:
            memory[c] = tried(c)
            if memory[c]:
                n, gain = sum(follow[c].values()), 0.0
                for word, times in follow[c].items():
                    shorter = chance(c[1:], word)
                    others = max(n - 1, 1) ** weight
                    gain += times * math.log((times - 1 + others * shorter) / (n - 1 + others) / shorter)
                memory[c] = gain > math.log(n)
        return not c or memory[c]

    by_id = {i: t for i, t, *_ in rows if i != 7}
    train = docs.withColumn("train", F.coalesce(F.col("doc_id") % 4 != 1, F.lit(True)))
    for size in (suffix_tree.BLOCK_BYTES, 9000):
        found = {r["doc_id"]: r["score"] for r in suffix_tree.score_documents(train, size).collect()}
        for i, t in by_id.items():
            if i is not None:
                w = [*plain_words(t), b""]
                expected = sum(math.log10(chance(tuple(w[max(0, at - 9) : at]), w[at])) for at in range(len(w)))
                assert math.isclose(found[i], expected, rel_tol=1e-6), i
    assert any(len(c) > 1 and k for c, k in memory.items())


def test_suffix_tree_answers_take_few_bytes():
    """Made-up words: answers in the order of the questions repeat no keys."""
    words_ = np.random.default_rng(5).zipf(1.3, 60_000) % 20_000
    texts = pa.table({"text": [" ".join(f"w{w}" for w in words_)], "train": [1], "block": [0]})
    none, totals = suffix_tree._ANSWERS.empty_table(), suffix_tree.Totals(60_001, 20_000)
    roots = suffix_tree.answer(suffix_tree.ask(texts, none, 0, totals, 1), 0)
    asked = suffix_tree.ask(texts, roots, 1, totals, 1)
    pairs = len(suffix_tree.unsqueeze(asked.column("grams"), "<u8")[0])
    told = suffix_tree.answer(asked, 1)
    assert pairs > 10_000 and sum(len(x) for x in told.column("counts").to_pylist()) < 2 * pairs
    assert sum(len(x) for c in ("contexts", "sizes", "grams", "times", "expected") for x in asked.column(c).to_pylist()) < 16 * pairs


def test_suffix_tree_asks_in_few_bytes():
    """Made-up words: what a block sends for each pair of words."""
    words_ = np.random.default_rng(6).zipf(1.3, 60_000) % 20_000
    texts = pa.table({"text": [" ".join(f"w{w}" for w in words_)], "train": [1], "block": [0]})
    none, totals = suffix_tree._ANSWERS.empty_table(), suffix_tree.Totals(60_001, 20_000)
    asked = suffix_tree.ask(texts, suffix_tree.answer(suffix_tree.ask(texts, none, 0, totals, 1), 0), 1, totals, 1)
    pairs = len(suffix_tree.unsqueeze(asked.column("grams"), "<u8")[0])
    assert pairs > 10_000 and sum(len(x) for c in ("contexts", "sizes", "grams", "times", "expected") for x in asked.column(c).to_pylist()) < 9 * pairs


def test_suffix_tree_goes_on_from_settled_tokens_and_asks_in_parts():
    """Made-up words: later passes ask the same without the earlier answers, and parts make up the whole."""
    words_ = np.random.default_rng(7).zipf(1.3, 60_000) % 20_000
    texts = pa.table({"text": [" ".join(f"w{w}" for w in part) for part in np.split(words_, 20)], "train": [1] * 20, "block": [0] * 20})
    none, totals = suffix_tree._ANSWERS.empty_table(), suffix_tree.Totals(60_020, 20_000)
    answers = suffix_tree.answer(suffix_tree.ask(texts, none, 0, totals, 1), 0)
    answers = pa.concat_tables([answers, suffix_tree.answer(suffix_tree.ask(texts, answers, 1, totals, 1), 1)])
    whole, settled = suffix_tree.ask(texts, answers, 2, totals, 4), suffix_tree.settle(texts, answers, 2, totals, 4)
    assert whole.num_rows > 2 and suffix_tree.ask(texts, settled, 2, totals, 4).equals(whole)
    parts = pa.concat_tables(suffix_tree.ask(texts, answers, 2, totals, 4, part, 2) for part in range(2))
    assert parts.sort_by("bucket").equals(whole)
    ends = [suffix_tree.follow(texts, told, 2, totals, 4) for told in (answers, settled)]
    assert np.allclose(*(suffix_tree.score_sums(s, s.chance) for s in ends), rtol=1e-12)


def test_suffix_tree_removes_what_its_passes_exchange(spark, docs):
    def exchanged() -> set[str]:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {f for f in files.split("\n") if "shuffle_" in f and f.endswith(".data")}

    before = exchanged()
    suffix_tree.score_documents(docs.withColumn("train", F.lit(True)))
    deadline = time.monotonic() + 20  # executors remove files in the background
    while (left := exchanged() - before) and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not left


def test_dealt_checkpoint_is_grouped_without_a_shuffle(spark):
    rows = dealt_checkpoint(spark.range(100).selectExpr("id", "id % 7 AS part"), 5, "part")
    assert rows.count() == 100
    plan = rows.groupBy("part").applyInArrow(lambda t: t, "id long, part long")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_what_is_made_of_dealt_rows_is_grouped_without_a_shuffle(spark):
    rows = spark.range(100).selectExpr("id", "id % 7 AS part")
    made = dealt_checkpoint(rows, 5, "part", lambda dealt: dealt.groupBy("part").agg(F.sum("id").alias("id")))
    assert made.count() == 7 and made.agg(F.sum("id")).first()[0] == 4950
    plan = made.groupBy("part").applyInArrow(lambda t: t, "part long, id long")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_suffix_tree_deals_its_tokens_once(docs, monkeypatch):
    plans = []

    def noted(*args):
        kept = dealt_checkpoint(*args)
        plans.append(kept.groupBy("block").applyInArrow(lambda t: t, kept.schema)._jdf.queryExecution().executedPlan().toString())
        return kept

    monkeypatch.setattr(suffix_tree, "dealt_checkpoint", noted)
    suffix_tree.score_documents(docs.withColumn("train", F.lit(True)), 9000)
    assert len(plans) == 1 and "Exchange" not in plans[0]


def test_fingerprints_follow_edits(docs, rows):
    found = {r["doc_id"]: r for r in fingerprints.compare_with_next(docs.where("doc_id <> 7 AND doc_id <> 3")).collect()}
    ordered = sorted(((i, t or "") for i, t, *_ in rows if i not in (None, 7, 3)), reverse=True)
    for (i, text), (_, following) in zip(ordered, [*ordered[1:], ordered[0]]):
        edited = text[: len(text) - len(text) // 3] + following[: len(text) // 3]
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and found[i]["n_chars"] == len(text)
    assert found[60]["near_next"] < 0.2 or found[61]["near_next"] > 0.8  # near copies lie side by side
    names = fingerprints.fingerprint_texts(words.texts_of(pa.array(["some text", "", "other", "some text"])))
    assert (names[0] == names[3]).all() and fingerprints.likeness(names[:1], names[1:2])[0] == 0


def test_url_rules_and_templates(spark):
    urls_given = ["https://WWW.example.com/en/1", "http://a.example.com/en/2", "http://a.example.com/de/2", "http://x.net/es/1?q", "http://x.net/en/1", "http://example.com", None, "no scheme"]
    pages = [(i, u, None) for i, u in enumerate(urls_given)]
    pages += [(100 + i, f"http://h.org/{('spam', 'news')[i % 2]}/{i}", 1 - i % 2) for i in range(200)]
    found = {r["page_id"]: r for r in urls.judge_pages(spark.createDataFrame(pages, "page_id long, url string, bad int")).collect()}
    assert [(found[i]["rule"], found[i]["verdict"]) for i in range(8)] == [
        ("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("com/", "allow"), ("net/es/", "block"), *[(None, "allow")] * 4
    ]
    assert (found[6]["host"], found[6]["path"]) == ("", "") and found[0]["host"] == "www.example.com"
    assert {(found[100 + i]["template"], found[100 + i]["verdict"]) for i in range(200)} == {("/spam/*", "block"), ("/news/*", "allow")}


def test_small_and_deep_url_sections_are_judged_by_themselves(spark):
    """Made-up pages: one of 40 sections is bad, and on another host one of two folders at the fifth level."""
    pages = [(i, f"http://wide.org/section{i % 40}/{i}", int(i % 40 == 7)) for i in range(4000)]
    pages += [(5000 + i, f"http://deep.org/a/b/c/d/{('spam', 'news', 'blog', 'wiki')[i % 4]}/{i}", int(i % 4 == 0)) for i in range(400)]
    found = urls.judge_pages(spark.createDataFrame(pages, "page_id long, url string, bad int")).collect()
    assert len(found) == len(pages)
    assert {r["page_id"] for r in found if r["verdict"] == "block"} == {i for i, _, bad in pages if bad}


def test_mixing_gives_shortages_to_siblings_first(spark):
    sizes = {("a", "x"): 100, ("a", "y"): 1000, ("b", "z"): 5000}
    rows = [(i, "w " * 10, d, s) for (d, s), n in sizes.items() for i in range(n // 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, source string")
    mixed = mixing.mix(docs, [F.col("domain"), F.col("source")], share=2000 / 6100)
    got = {(r["domain"], r["source"]): r["count"] * 10 for r in mixed.groupBy("domain", "source").count().collect()}
    assert got == {("a", "x"): 100, ("a", "y"): 900, ("b", "z"): 1000}


def test_ranking_learns_preferences():
    rng = np.random.default_rng(0)
    features, good = rng.normal(size=(500, 5)), np.arange(500) % 4 > 0
    features[good, 2] += 4
    model = ranking.fit_preferences(features, good)
    assert ((model.raw_scores(features) >= model.cut) == good).mean() > 0.95
    assert ranking.fit_preferences(features, np.ones(500, bool)) is None


def test_pipeline_stages_take_odd_and_empty_tables(spark, docs):
    for given in (docs, docs.limit(0)):
        for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
            path = new_work_dir(spark, "test-stage")
            stage(spark, given, "").write.parquet(path)
            made = spark.read.parquet(path)
            assert i == 4 or made.columns == given.columns
            given = made


def test_pipeline_keeps_rows_whatever_their_columns(spark, docs):
    names = ["whole", "end", "_id", "_key", "_place", "row", "n_words", "mix_epoch", "document"]
    given = docs.select("*", *(F.concat(F.lit(f"{name} "), F.col("doc_id")).alias(name) for name in names))
    whole = {repr(r) for r in given.collect()}
    for name, stage in corpus_pipeline.STAGES[:4]:
        path = new_work_dir(spark, "test-stage")
        stage(spark, given, "").write.parquet(path)
        given = spark.read.parquet(path)
        rows = [repr(r) for r in given.collect()]
        assert rows and set(rows) <= whole, name
    assert len(rows) == len(set(rows))


def test_paths_of_any_length_cost_no_extra_passes(spark):
    # Made-up pages: "spam" is bad, other sections are good; one path has 500 segments.
    pages = [(i, f"http://h.org/{('spam', 'news', 'blog')[i % 3]}/{i}", int(i % 3 == 0)) for i in range(90)]
    pages += [(90, "http://h.org/spam" + "/x" * 499, None), (91, "http://h.com/other" + "/y" * 499, None)]
    found = {r["page_id"]: r for r in urls.judge_pages(spark.createDataFrame(pages, "page_id long, url string, bad int")).collect()}
    assert found[90]["template"] == "/spam" + "/*" * 499
    assert found[91]["template"].endswith("/*" * 499)
    assert {r["verdict"] for i, r in found.items() if i % 3 == 0 and i < 90} == {"block"}
    assert {r["verdict"] for i, r in found.items() if i % 3 and i < 90} == {"allow"}


def test_ranking_learns_from_a_bounded_sample(spark):
    # Made-up features: long texts are good, and one bad text in 3000 is of a kind of its own, which a sample could miss.
    columns = ", ".join(f"{f} double" for f in ranking.FEATURES)
    measured = spark.createDataFrame([(i, *[float(i % 2) + 50 * (i == 2998)] * len(ranking.FEATURES)) for i in range(3000)], f"doc_id long, {columns}")
    labels = spark.createDataFrame([(i, i % 2) for i in range(3000)] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = ranking.learn_ranking(measured, labels)
    assert math.isclose(model.mean[0], (1500 + 50) / 3000)
    scores = {r["length"]: r["s"] for r in measured.select("length", ranking.score_column(model).alias("s")).distinct().collect()}
    assert scores[1.0] > ranking.PASS_SCORE > max(scores[0.0], scores[50.0])


def test_record_paths_of_other_stores():
    assert records.arrow_uri("s3a://bucket/a/b.bin") == "s3://bucket/a/b.bin"
    assert records.arrow_uri("dbfs:/a/b.bin") == "/dbfs/a/b.bin"
    assert records.arrow_uri("/tmp/s3a://x") == "/tmp/s3a://x"
