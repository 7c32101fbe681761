"""Results do not depend on the session time zone; the command line finds every job."""

from __future__ import annotations

import os
import tempfile

import pytest

from hirescope.__main__ import available, main
from hirescope.operators import aggregates as agg
from hirescope.operators import quality as qa
from hirescope.operators import sketches as sk
from hirescope.operators import trends as tr
from hirescope.operators.cleaning import clean_jobs
from hirescope.sources import sinks
from hirescope.sources.tables import raw_postings


def _results(spark, folder):
    raw = raw_postings(spark, folder)
    jobs = clean_jobs(raw)
    out = tempfile.mkdtemp(prefix="hirescope-tz-")
    frames = {
        "trends": agg.posting_trends(jobs),
        "weekly": tr.weekly_country_trend(jobs),
        "stale": qa.stale_postings(raw),
        "latency": sk.scrape_latency_quantiles(raw),
        "csv": sinks.export_clean_csv(jobs, out),
    }
    return {k: sorted(map(tuple, v.collect()), key=repr) for k, v in frames.items()}


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Pacific/Kiritimati"])
def test_results_ignore_session_time_zone(spark, data_root, zone):
    folder = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    base = _results(spark, folder)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        shifted = _results(spark, folder)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert shifted == base


def test_command_line_lists_and_runs_jobs(spark, data_root):
    jobs = available()
    for name in ["country_breakdown", "weekly_refresh", "stream_ingest_postings", "relevance_classifier"]:
        assert name in jobs
    out = os.path.join(tempfile.mkdtemp(prefix="hirescope-cli-"), "result")
    main(["country_breakdown", os.path.join(data_root, "sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0
