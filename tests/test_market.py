"""Places, openings, open weeks and phrase suggestions against plain computations."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hirescope.operators.cleaning import clean_jobs
from hirescope.operators.components import connected_components
from hirescope.operators.listings import active_phrases
from hirescope.operators.market import open_postings_by_week, posting_survival
from hirescope.operators.openings import distinct_openings
from hirescope.operators.profile import phrase_suggestions, profile_quality
from hirescope.schema import RAW_SCHEMA
from hirescope.sources import tables
from tests.test_io import fresh_dir

FOLDERS = ["sf0.001", "odd"]


def place_of(location: str | None, names: list) -> tuple:
    """City and country by trying every name at every position."""
    found, text = [], (location or "").lower()
    for r in names:
        name = r["name"].lower()
        for at in range(len(text) if name else 0):
            beside = text[at - 1 : at] + text[at + len(name) : at + len(name) + 1] if at else text[len(name) : len(name) + 1]
            if text.startswith(name, at) and not any(c.isalnum() for c in beside):
                found.append((at, -len(name), r["place_id"], r["city"], r["country"]))
    countries = sorted((-at, less, i, country) for at, less, i, city, country in found if city is None)
    cities = sorted(f for f in found if f[3] is not None)
    country = countries[0][3] if countries else cities[0][4] if cities else None
    return next((c[3] for c in cities if c[4] == country), None), country


def words_of(title: str | None) -> frozenset:
    return frozenset(w for w in re.split(r"[^\w]|_", (title or "").lower()) if len(w) > 1)


@pytest.fixture(params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def raw_rows(spark, rows: list[dict]):
    """Raw postings with nulls where a row says nothing."""
    return spark.createDataFrame([[r.get(f.name) for f in RAW_SCHEMA.fields] for r in rows], RAW_SCHEMA)


def openings_of(rows: list, names: list) -> dict:
    """Openings by comparing every two postings of a company and place."""
    groups, parent = defaultdict(list), {r["job_id"]: r["job_id"] for r in rows}
    order = {r["job_id"]: r["ingest_seq"] for r in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    places = {location: place_of(location, names) for location in {r["location"] for r in rows}}
    for r in rows:
        if r["company"] is not None and words_of(r["job_title"]):
            groups[r["company"].lower().rstrip(" "), places[r["location"]]].append((words_of(r["job_title"]), r["job_id"]))
    for group in groups.values():
        alike = {}
        for words, i in group:
            alike.setdefault(words, i)
            parent[root(i)] = root(alike[words])
        for (x, i), (y, j) in itertools.combinations(alike.items(), 2):
            if 5 * len(x & y) >= 4 * len(x | y):
                parent[root(i)] = root(j)
    members = defaultdict(list)
    for i in parent:
        members[root(i)].append(i)
    return {i: (min(m, key=order.get), len(m)) for m in members.values() for i in m}


def test_openings_of_every_posting(spark, folder):
    raw, names = tables.raw_postings(spark, folder), tables.place_names(spark, folder)
    got = {r["job_id"]: (r["opening_id"], r["postings"]) for r in distinct_openings(raw, names, fresh_dir()).collect()}
    firsts = {}
    for r in raw.where("job_id IS NOT NULL").orderBy("ingest_seq").collect():
        firsts.setdefault(r["job_id"], r)
    assert got == openings_of(list(firsts.values()), names.collect())


def test_openings_with_long_titles(spark):
    import random

    draw, rows = random.Random(2), []
    for size in (1, 4, 5, 6, 9, 10, 12, 14, 15, 16, 20, 30):  # made-up titles that differ in a few words
        base = [f"w{k}" for k in range(size)]
        for _ in range(25):
            title = [w for w in base if draw.random() > 0.12] + [f"x{draw.randrange(40)}" for _ in range(draw.randrange(3))]
            rows.append({"job_id": str(len(rows)), "ingest_seq": len(rows), "company": draw.choice(["A", "a  "]), "job_title": " ".join(title), "location": "Berlin"})
    rows += [{"job_id": "n", "ingest_seq": 900, "company": None, "job_title": "w0"}, {"job_id": "e", "ingest_seq": 901, "company": "A", "job_title": "- a"}]
    raw = raw_rows(spark, rows)
    names = spark.createDataFrame([(1, "Berlin", "Berlin", "Germany")], "place_id long, name string, city string, country string")
    got = {r["job_id"]: (r["opening_id"], r["postings"]) for r in distinct_openings(raw, names, fresh_dir()).collect()}
    assert got == openings_of(raw.collect(), names.collect())
    assert got["n"] == ("n", 1) and got["e"] == ("e", 1)


def monday(time: dt.datetime) -> dt.date:
    return time.date() - dt.timedelta(days=time.weekday())


def test_open_postings_week_by_week(spark, folder):
    raw = tables.raw_postings(spark, folder)
    seen, country = defaultdict(list), {r["job_id"]: r["country"] for r in clean_jobs(raw).collect()}
    for r in raw.where("job_id IS NOT NULL").collect():
        seen[r["job_id"]].append(r["scraped_at"])
    want = defaultdict(lambda: [0, 0, 0])
    for job, times in seen.items():
        first, last = monday(min(times)), monday(max(times))
        for k in range((last - first).days // 7 + 1):
            want[first + dt.timedelta(days=7 * k), country[job]][0] += 1
        want[first, country[job]][1] += 1
        want[last, country[job]][2] += 1
    got = {(r["week_start"], r["country"]): list(r)[2:] for r in open_postings_by_week(raw).collect()}
    assert got == want


def test_quiet_weeks_stay_open(spark):
    row = lambda seq, job, day: {"ingest_seq": seq, "job_id": job, "location": "X", "scraped_at": dt.datetime(2026, *day)}
    rows = [row(1, "a", (1, 5)), row(2, "a", (1, 25)), row(3, "b", (3, 2)), row(4, "b", (3, 8))]  # made up
    got = sorted(map(tuple, open_postings_by_week(raw_rows(spark, rows)).collect()))
    assert got == [
        (dt.date(2026, 1, 5), "X", 1, 1, 0), (dt.date(2026, 1, 12), "X", 1, 0, 0), (dt.date(2026, 1, 19), "X", 1, 0, 1), (dt.date(2026, 3, 2), "X", 1, 1, 1),
    ]


def test_survival_by_hand(spark):
    # Made-up sightings: a to d close after 1, 1, 3 and 5 days, e was last seen recently after 3.
    ends = {"a": (1, 2), "b": (1, 2), "c": (1, 4), "d": (2, 7), "e": (57, 60)}
    days = lambda n: dt.datetime(2026, 1, 1) + dt.timedelta(days=n)
    rows = [{"ingest_seq": 2 * i + k, "job_id": job, "location": "Köln", "scraped_at": days(end)} for i, (job, both) in enumerate(ends.items()) for k, end in enumerate(both)]
    names = spark.createDataFrame([(1, "köln", "Cologne", "Germany")], "place_id long, name string, city string, country string")
    got = sorted(map(tuple, posting_survival(raw_rows(spark, rows), names).collect()))
    assert [r[:4] for r in got] == [("Germany", 1, 5, 2), ("Germany", 3, 3, 1), ("Germany", 5, 1, 1)]
    assert [r[4] for r in got] == pytest.approx([3 / 5, 3 / 5 * 2 / 3, 0])


def test_survival_of_every_country(spark, folder):
    raw, names = tables.raw_postings(spark, folder), tables.place_names(spark, folder)
    seen, listed = defaultdict(list), names.collect()
    for r in raw.where("job_id IS NOT NULL").orderBy("ingest_seq").collect():
        seen[r["job_id"]].append((r["scraped_at"], r["location"]))
    newest = max(t for rows in seen.values() for t, _ in rows)
    places = {location: place_of(location, listed)[1] for location in {rows[0][1] for rows in seen.values()}}
    lasted = defaultdict(list)
    for rows in seen.values():
        times = [t for t, _ in rows]
        lasted[places[rows[0][1]]].append(((max(times) - min(times)).days, newest - max(times) > dt.timedelta(days=30)))
    want = {}
    for country, postings in lasted.items():
        share = 1.0
        for days in sorted({d for d, over in postings if over}):
            risk, closed = sum(d >= days for d, _ in postings), sum(over and d == days for d, over in postings)
            share *= 1 - closed / risk
            want[country, days] = (risk, closed, pytest.approx(share))
    assert {(r["country"], r["days"]): tuple(r)[2:] for r in posting_survival(raw, names).collect()} == want


def test_profile_against_reviews(spark, folder):
    jobs, reviews = clean_jobs(tables.raw_postings(spark, folder)), tables.posting_reviews(spark, folder)
    phrases = active_phrases(tables.search_phrases(spark, folder))
    votes = defaultdict(Counter)
    for r in set(map(tuple, reviews.select("job_id", "relevant", *[c for c in reviews.columns if c not in ("job_id", "relevant")]).collect())):
        if r[1] is not None:
            votes[r[0]][r[1]] += 1
    titles = [(r["job_id"], r["title"]) for r in jobs.collect()]
    judged = [(title, votes[i][True] > votes[i][False]) for i, title in titles if i in votes and i is not None]
    matched = lambda title: [i for i, p in phrases if p.split() and title is not None and all(w in title.lower() for w in p.lower().split())]
    relevant_all, want = sum(r for _, r in judged), {}
    for i, phrase in [*phrases, (None, None)]:
        hits = [(r, matched(t)) for t, r in judged if (i in matched(t) if i is not None else matched(t))]
        right = sum(r for r, _ in hits)
        alone = sum(r and (i is None or len(m) == 1) for r, m in hits)
        want[i] = (phrase, len(hits), right, alone, right / len(hits) if hits else None, right / relevant_all if relevant_all else None)
    assert {r["phrase_id"]: tuple(r)[1:] for r in profile_quality(jobs, reviews, phrases).collect()} == want

    pairs = lambda title: set(itertools.combinations(sorted(words_of(title)), 2))
    missed = Counter(p for t, r in judged if r and not matched(t) for p in pairs(t))
    labeled, relevant = Counter(p for t, _ in judged for p in pairs(t)), Counter(p for t, r in judged if r for p in pairs(t))
    everywhere = Counter(p for _, t in titles for p in pairs(t))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in phrase_suggestions(jobs, reviews, [p for _, p in phrases]).collect()}
    assert got == {p: (n, labeled[p], relevant[p], relevant[p] / labeled[p], everywhere[p]) for p, n in missed.items()}


def test_components_find_their_links_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(a):
        seen.add(1)
        return a

    pairs = spark.createDataFrame([(1, 2), (2, 3), (7, 7), (8, 9)], "a long, b long")
    links = pairs.select(F.udf(count, "long")("a").alias("a"), "b")
    assert {tuple(r) for r in connected_components(links).collect()} == {(1, 1), (2, 1), (3, 1), (7, 7), (8, 8), (9, 8)}
    assert seen.value == 4
