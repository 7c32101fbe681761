"""Title search, figures of run ranges, breaks in the feed and field forms against plain computations."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from hirescope.operators import search
from hirescope.operators.cleaning import clean_jobs
from hirescope.operators.listings import active_phrases
from hirescope.operators.quality import field_forms
from hirescope.operators.run_figures import COUNTS, figures_by_months
from hirescope.operators.search import search_titles
from hirescope.plans import jobs as plans
from hirescope.sources import run_summaries, tables
from hirescope.sources.versions import stored_table
from tests.test_io import fresh_dir


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def words_of(text: str) -> list[str]:
    return [w for w in re.split(r"[\W_]+", text.lower()) if w]


def best_titles(rows: list, phrase: str, limit: int) -> list[tuple]:
    """The most relevant titles by scoring every one."""
    words = [words_of(r["title"]) for r in rows]
    mean, holding = sum(map(len, words)) / len(rows), Counter(w for ws in words for w in set(ws))
    found = []
    for r, ws in zip(rows, words):
        parts = [
            math.log(1 + (len(rows) - holding[w] + 0.5) / (holding[w] + 0.5)) * 2.2 * ws.count(w) / (ws.count(w) + 1.2 * (0.25 + 0.75 * len(ws) / mean))
            for w in set(words_of(phrase)) & set(ws)
        ]
        if parts:
            day = r["posted_date"]
            found.append((-round(sum(parts), 6), day is None, -(day - dt.datetime(1970, 1, 1)).total_seconds() if day else 0, r["ingest_seq"], r["job_id"]))
    return [(job_id, -score) for score, _, _, _, job_id in sorted(found)[:limit]]


def test_search_lists_the_same_titles_as_scoring_all(spark, folder):
    place = fresh_dir() + "/index"
    got = defaultdict(dict)
    for r in plans.ranked_search(spark, folder, place).collect():
        got[r["phrase_id"]][r["rank"]] = (r["job_id"], r["score"])
    jobs = [r for r in clean_jobs(tables.raw_postings(spark, folder)).collect() if r["title"] is not None]
    phrases = active_phrases(tables.search_phrases(spark, folder))
    for i, phrase in phrases:
        wanted = best_titles(jobs, phrase, 20)
        assert [got[i][n + 1][0] for n in range(len(got[i]))] == [job_id for job_id, _ in wanted]
        assert [got[i][n + 1][1] for n in range(len(got[i]))] == pytest.approx([s for _, s in wanted], abs=2e-6)
    other = search_titles(stored_table(spark.newSession(), place), [(7, "SENIOR senior engineer"), (8, "--")], 5).orderBy("rank").collect()
    assert [r["job_id"] for r in other] == [job_id for job_id, _ in best_titles(jobs, "senior engineer", 5)]


def test_figures_of_every_range_of_months(spark, folder):
    raw, runs = tables.raw_postings(spark, folder), tables.scrape_runs(spark, folder)
    store, middle = fresh_dir() + "/figures", raw.selectExpr("percentile(run_id, 0.5)").first()[0]
    run_summaries.add_runs(spark, store, raw.where(f"run_id <= {middle}"))
    summaries = run_summaries.add_runs(spark, store, raw)  # runs that are there already count once
    assert summaries.count() == raw.select("run_id").distinct().count()
    months = {r["run_id"]: r["started_at"].date().replace(day=1) for r in runs.collect()}
    rows = [(months[r["run_id"]], r) for r in raw.collect() if r["run_id"] in months]
    got = {(r["from_month"], r["to_month"]): r for r in figures_by_months(summaries, runs).collect()}
    listed = sorted({m for m, _ in rows})
    assert set(got) == {(a, b) for a in listed for b in listed if a <= b}
    for (a, b), r in got.items():
        inside = [x for m, x in rows if a <= m <= b]
        intern = [x["job_id"] for x in inside if any(k in (x["job_title"] or "").lower() for k in ("intern", "praktik"))]
        remote = [x["job_id"] for x in inside if "remote" in f"{x['location']} {x['work_type']}".lower()]
        country = [x["location"].split(", ")[-1] for x in inside if x["location"]]
        exact = [[x["job_id"] for x in inside], intern, remote, [x["company"] for x in inside], country]
        for name, values in zip(COUNTS, exact):
            n = len(set(values) - {None})
            assert abs(r[name] - n) <= max(2, 0.05 * n), (name, a, b)
        numbers = [int(m[0]) for x in inside if (m := re.search("[0-9]+", x["applicant_count"] or ""))]
        assert r["runs"] == len({x["run_id"] for x in inside})
        assert r["avg_applicants"] == pytest.approx(np.mean(numbers) if numbers else 0, abs=0.0501)


def cheapest_cuts(counts: list[int], shortest: int, price: float) -> list[int]:
    """By trying every way to cut."""
    x = np.array(counts, float)
    cut = price * max(1.0, np.mean(np.diff(x) ** 2) / 2) * math.log(len(x))
    tried = []
    for k in range(len(x) // shortest):
        for cuts in itertools.combinations(range(shortest, len(x)), k):
            edges = [0, *cuts, len(x)]
            if all(b - a >= shortest for a, b in zip(edges, edges[1:])):
                tried.append((round(sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + k * cut, 6), k, cuts))
    return list(min(tried)[2])


def test_field_forms(spark, folder):
    raw, wanted = tables.raw_postings(spark, folder), {}
    for r in sorted(raw.collect(), key=lambda r: r["ingest_seq"]):
        values = [(c, r[c]) for c in ("work_type", "posted_at", "applicant_count")] + [("job_insights", v) for v in r["job_insights"] or []]
        for field, value in values:
            form = value if value is None else re.sub("[0-9]", "9", value)
            n, first, last, example = wanted.get((field, form), (0, r["scraped_at"], r["scraped_at"], value))
            wanted[field, form] = (n + 1, min(first, r["scraped_at"]), max(last, r["scraped_at"]), example)
    assert {(r["field"], r["form"]): tuple(r)[2:] for r in field_forms(raw).collect()} == wanted


def test_field_forms_are_counted_without_sorting_all_values(spark, data_root):
    plan = field_forms(tables.raw_postings(spark, os.path.join(data_root, "odd")))._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"\w+Aggregate", plan)[-1] == "HashAggregate"  # the one next to the table


def test_title_index_has_more_files_for_more_titles(spark, data_root, monkeypatch):
    monkeypatch.setattr(search, "FILE_ROWS", 100)
    index = search.title_index(clean_jobs(tables.raw_postings(spark, os.path.join(data_root, "sf0.001"))))
    files = index.rdd.getNumPartitions()
    assert files == index.count() // 100 + 1 > 8
